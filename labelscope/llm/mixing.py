"""Mixing sources: temperature weights for a target entropy, realised as passes over shuffled documents."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelscope.llm.tables import free_name, read_table, stored

BUCKETS = 1024
STEPS = 4
CUTS = 32


def source_weights(
    spark: SparkSession, totals: DataFrame, target_entropy: float, max_repeats: float, budget_tokens: float | None
) -> DataFrame:
    """``source, tokens, weight, repeats`` from each source's token total.

    Weights are token shares raised to an exponent between 0 (all sources equal) and 1 (as they are), and
    normalised.  The exponent is the largest whose weights reach ``target_entropy`` (a share of the greatest
    possible entropy), or the smallest that repeats no source more than ``max_repeats`` times, if that is
    larger.  The interval is narrowed ``STEPS`` times; each time one aggregate tries ``CUTS`` exponents.
    """
    largest, total, n = totals.where("tokens > 0").agg(F.max("tokens"), F.sum("tokens"), F.count(F.lit(1))).first()
    if not n:
        return totals.select("source", "tokens", F.lit(0.0).alias("weight"), F.lit(1.0).alias("repeats"))
    size = F.log(F.col("tokens") / F.lit(float(largest)))
    sizes = totals.where("tokens > 0").select(size.alias("size"))

    def measures(exponents: list[float]) -> list[tuple]:
        """For each exponent: the sum of the raised shares, the sum behind their entropy, and the largest repeat."""
        raw, e = F.exp(F.col("size") * F.col("e")), F.col("e")
        rows = sizes.withColumn("e", F.explode(F.array(*map(F.lit, exponents)))).groupBy("e").agg(
            F.sum(raw), F.sum(raw * F.col("size") * e), F.max(F.exp(F.col("size") * (e - 1)))
        )
        return [tuple(row)[1:] for row in sorted(rows.collect())]

    def repeats_of_largest(mass: float) -> float:
        """How often the largest source is passed over; without a budget once, so that no document is lost."""
        return 1.0 if budget_tokens is None else budget_tokens / mass / largest

    def acceptable(mass: float, moment: float, ratio: float) -> tuple[bool, bool]:
        entropy = math.log(mass) - moment / mass
        return entropy >= target_entropy * math.log(n) - 1e-12, ratio * repeats_of_largest(mass) <= max_repeats * (1 + 1e-12)

    # Entropy asks for a small exponent, few repeats for a large one: find the bound of each.
    bounds = []
    for rule in (0, 1):
        low, high = 0.0, 1.0
        for _ in range(STEPS):
            if low == high:
                break
            tried = [low + (high - low) * i / CUTS for i in range(CUTS + 1)]
            fine = [acceptable(*row)[rule] for row in measures(tried)]
            if rule == 0:
                at = max((i for i in range(CUTS + 1) if fine[i]), default=0)
                low, high = tried[at], tried[min(at + 1, CUTS)]
            else:
                at = min((i for i in range(CUTS + 1) if fine[i]), default=CUTS)
                low, high = tried[max(at - 1, 0)], tried[at]
        bounds.append(low if rule == 0 else high)
    exponent = max(bounds)
    mass = sizes.agg(F.sum(F.exp(F.col("size") * exponent))).first()[0]
    repeats = F.round(F.exp(size * (exponent - 1)) * repeats_of_largest(mass), 9)
    return totals.select(
        "source", "tokens",
        F.when(F.col("tokens") > 0, F.exp(size * exponent) / mass).otherwise(0.0).alias("weight"),
        F.when(F.col("tokens") > 0, repeats).otherwise(1.0).alias("repeats"),
    )


def _place(number: Column, seed: int) -> Column:
    """A document's place from 0 to 1 in the shuffled order of one pass."""
    key = F.xxhash64(F.lit(seed), number.cast("long"), F.col("doc_id"), F.col("text"))
    return F.shiftrightunsigned(key, 11) / F.lit(float(1 << 53))


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    target_entropy: float = 0.97,
    max_repeats: float = 2.0,
    budget_tokens: float | None = None,
    block_tokens: int = 1_000_000,
    seed: int = 17,
) -> DataFrame:
    """Repeat or thin out documents so that sources reach their target weights.

    ``docs`` has doc_id, text and source; tokens are its words.  Returns all columns of ``docs`` and ``mix``, a
    struct of ``pass_number``, ``block`` and ``place``: sorted by block and place, the rows are a training
    stream in which every block of about ``block_tokens`` has the target weights (see :func:`source_weights`).

    Each source is passed over in a new shuffled order each time.  Its last pass ends where the token budget
    is reached, which the totals of hash ranges show, and within one range the documents themselves.  Without
    ``budget_tokens`` the largest source is passed over once and no document is left out.

    Null sources count as one source.  Texts without words cost nothing and come with each full pass.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+"))
    places = [_place(F.lit(i), seed) for i in range(math.ceil(max_repeats) + 1)]
    measured = stored(spark, docs.select("source", words.alias("tokens"), F.array(*places).alias("places")), "mix-documents")
    totals = stored(spark, measured.groupBy("source").agg(F.sum("tokens").alias("tokens")), "mix-totals")
    weights = stored(spark, source_weights(spark, totals, target_entropy, max_repeats, budget_tokens), "mix-weights")

    full = F.floor("repeats").cast("int")
    goals = weights.select(F.col("source").alias("of"), full.alias("full"), ((F.col("repeats") - full) * F.col("tokens")).alias("goal"))
    last = measured.join(goals, F.col("source").eqNullSafe(F.col("of"))).where("goal > 0").select(
        "of", "goal", "tokens", F.get("places", F.col("full")).alias("place")
    ).withColumn("bucket", F.floor(F.col("place") * BUCKETS))
    in_order = Window.partitionBy("of").orderBy("bucket")
    ranges = (
        last.groupBy("of", "bucket").agg(F.sum("tokens").alias("n"), F.first("goal").alias("goal"))
        .withColumn("before", F.sum("n").over(in_order) - F.col("n"))
        .where("before < goal and before + n >= goal")
        .select(F.col("of").alias("cut_of"), F.col("bucket").alias("cut_bucket"), "before")
    )
    edge = Window.partitionBy("of").orderBy("place")
    cuts = (
        last.join(ranges, F.col("of").eqNullSafe(F.col("cut_of")) & (F.col("bucket") == F.col("cut_bucket")))
        .withColumn("reached", F.col("before") + F.sum("tokens").over(edge))
        .groupBy("of").agg(F.min(F.when(F.col("reached") >= F.col("goal"), F.col("place"))).alias("cut"))
        .withColumnRenamed("of", "cut_of")
    )
    plan = stored(
        spark,
        weights.join(cuts, F.col("source").eqNullSafe(F.col("cut_of")), "left").select(
            F.struct("source", "repeats", full.alias("full"), F.coalesce("cut", F.lit(-1.0)).alias("cut")).alias("plan")
        ),
        "mix-plan",
    )
    budget = weights.agg(F.sum(F.col("tokens") * F.col("repeats"))).first()[0] or 0
    blocks = max(1, round(budget / block_tokens))
    rule, mix, docs_source = free_name(docs, "plan"), free_name(docs, "mix"), docs["source"]
    plan = plan.withColumnRenamed("plan", rule)
    passes = F.transform(
        F.sequence(F.lit(0), F.col(f"{rule}.full")), lambda p: F.struct(p.alias("pass_number"), _place(p, seed).alias("place"))
    )
    due = F.filter(passes, lambda p: (p["pass_number"] < F.col(f"{rule}.full")) | (p["place"] <= F.col(f"{rule}.cut")))
    time = lambda p: (p["pass_number"] + p["place"]) / F.col(f"{rule}.repeats")
    dealt = F.transform(
        due,
        lambda p: F.struct(
            p["pass_number"].alias("pass_number"), F.least(F.floor(time(p) * blocks), F.lit(blocks - 1)).alias("block"), p["place"].alias("place")
        ),
    )
    return docs.join(plan, docs_source.eqNullSafe(plan[rule]["source"])).select(*docs.columns, F.explode(dealt).alias(mix))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's documents as a mixed training stream: ``doc_id, source, pass_number, block, place``."""
    mixed = mix_sources(spark, read_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "source", "mix.*")

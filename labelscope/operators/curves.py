"""Exact score curves (ROC AUC, precision-recall) that parallelise beyond one task per label.

For every distinct score we need the positives and negatives strictly below it.  A
single window ordered by score per label would run in one task per label, so scores
are first cut into ordered buckets at quantiles of the distinct scores; bucket totals
give per-bucket offsets (a small table), and running sums run per (label, bucket).  The
result is exact: buckets only split the work, evenly however the scores are spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EDGE_BITS = 9
QUANTILE_ACCURACY = 10_000


def score_edges(cells: DataFrame, keys: list[str], score: str) -> DataFrame:
    """(keys..., edges): 511 approximate quantiles of the scores of each key, in order."""
    n = 1 << EDGE_BITS
    return cells.groupBy(*keys).agg(
        F.percentile_approx(F.col(score).cast("double"), [i / n for i in range(1, n)], QUANTILE_ACCURACY).alias("edges")
    )


def edges_up_to(score: Column, edges: Column) -> Column:
    """How many of the sorted ``edges`` are at most ``score``, by binary search; null without a score."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(EDGE_BITS))])
    found = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(edges, at + step - 1) <= score, at + step).otherwise(at))
    return F.when(score.isNotNull(), found)


def score_ranks(cells: DataFrame, keys: list[str], score: str = "prob", truth: str = "y") -> DataFrame:
    """Per key and distinct score: pos, neg at that score and pos_below, neg_below strictly below it,
    plus the key totals P and N."""
    distinct = cells.groupBy(*keys, score).agg(
        F.count_if(F.col(truth) == 1).alias("pos"), F.count_if(F.col(truth) != 1).alias("neg")
    )
    # The condition always holds; it asks for both counts, so that this branch reuses the shuffle of the others.
    edges = score_edges(distinct.where(F.col("pos") + F.col("neg") > 0), keys, score)
    distinct = distinct.join(F.broadcast(edges), keys).withColumn("_b", edges_up_to(F.col(score), F.col("edges"))).drop("edges")
    buckets = distinct.groupBy(*keys, "_b").agg(F.sum("pos").alias("bpos"), F.sum("neg").alias("bneg"))
    # At most 513 rows per key: the offsets window is small.
    wk = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    wt = Window.partitionBy(*keys)
    # Cells without a score are below no other, but count in the totals.
    scored = F.col("_b").isNotNull()
    offsets = buckets.select(
        *keys, "_b",
        F.coalesce(F.sum(F.when(scored, F.col("bpos"))).over(wk), F.lit(0)).alias("opos"),
        F.coalesce(F.sum(F.when(scored, F.col("bneg"))).over(wk), F.lit(0)).alias("oneg"),
        F.sum("bpos").over(wt).alias("P"),
        F.sum("bneg").over(wt).alias("N"),
    )
    wb = Window.partitionBy(*keys, "_b").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    within = distinct.select(
        *keys, score, "_b", "pos", "neg",
        F.coalesce(F.sum("pos").over(wb), F.lit(0)).alias("ipos"),
        F.coalesce(F.sum("neg").over(wb), F.lit(0)).alias("ineg"),
    )
    return within.join(offsets, [*keys, "_b"]).select(
        *keys, score, "pos", "neg",
        (F.col("opos") + F.col("ipos")).alias("pos_below"),
        (F.col("oneg") + F.col("ineg")).alias("neg_below"),
        "P", "N",
    )


def roc_auc(cells: DataFrame, keys: list[str], score: str = "prob", truth: str = "y") -> DataFrame:
    """Exact ROC AUC per key, ties counted half; null when a class is missing."""
    ranks = score_ranks(cells, keys, score, truth)
    return ranks.groupBy(*keys).agg(
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("_u"),
        F.first("P").alias("P"), F.first("N").alias("N"),
    ).select(
        *keys,
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_u") / (F.col("P").cast("double") * F.col("N")))
        .alias("roc_auc"),
    )


def pr_curve(cells: DataFrame, keys: list[str], score: str = "prob", truth: str = "y") -> DataFrame:
    """One point per key and distinct score t, predicting score >= t."""
    ranks = score_ranks(cells, keys, score, truth)
    tp = F.col("P") - F.col("pos_below")
    fp = F.col("N") - F.col("neg_below")
    pts = ranks.select(
        *keys, F.col(score).alias("threshold"),
        tp.cast("bigint").alias("true_positive"), fp.cast("bigint").alias("false_positive"),
        F.col("P").cast("bigint").alias("positives"),
    )
    tp, fp, pos = F.col("true_positive"), F.col("false_positive"), F.col("positives")
    precision = (tp / (tp + fp)).cast("double")
    recall = F.when(pos == 0, F.lit(1.0)).otherwise(tp / pos)
    f1 = 2 * precision * recall / F.greatest(precision + recall, F.lit(1e-10))
    return pts.select("*", precision.alias("precision"), recall.alias("recall"), f1.alias("f1"))


def binned_auc(cells: DataFrame, keys: list[str], score: str = "prob", truth: str = "y") -> DataFrame:
    """ROC AUC per key within 0.0012 of the exact value, from about a thousand bins and no sort of the scores.

    The bins lie between neighbouring quantiles of the positives' scores, and every quantile is a bin of its
    own.  Only pairs within a bin between quantiles can be misjudged, by half a pair each; such a bin holds
    at most 1/512 + 2/10,000 of the positives, so all bins together err by half of that.
    """
    edges = score_edges(cells.where(F.col(truth) == 1), keys, score)
    at = edges_up_to(F.col(score), F.col("edges"))
    binned = cells.join(F.broadcast(edges), keys, "left").withColumn("_at", at).select(
        *keys, truth,
        (2 * F.col("_at") + F.coalesce((F.get("edges", F.col("_at") - 1) < F.col(score)).cast("int"), F.lit(1))).alias("bin"),
    )
    hist = binned.groupBy(*keys, "bin").agg(
        F.count_if(F.col(truth) == 1).alias("pos"), F.count_if(F.col(truth) != 1).alias("neg")
    )
    # Cells without a score are below no other, but count in the totals.
    w = Window.partitionBy(*keys).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    scored = F.col("bin").isNotNull()
    ranked = hist.withColumn("neg_below", F.coalesce(F.sum(F.when(scored, F.col("neg"))).over(w), F.lit(0)))
    return ranked.groupBy(*keys).agg(
        F.sum(F.when(scored, F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).otherwise(0.0)).alias("_u"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
    ).select(
        *keys,
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_u") / (F.col("P").cast("double") * F.col("N")))
        .alias("roc_auc"),
    )

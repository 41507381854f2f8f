"""Side-by-side model comparison, result merging, model ordering and chart data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelscope.functions.metrics import ratio_or_null
from labelscope.operators import evaluation as E
from labelscope.operators.errors import partial_misses
from labelscope.spec import LabelSpec

OVERALL_COLUMNS = ("micro_f1", "macro_f1", "weighted_f1", "hamming_loss", "exact_match_accuracy", "macro_roc_auc")


def compare_overall(counts: DataFrame, scored: DataFrame, auc: DataFrame) -> DataFrame:
    """One row per model: F1 averages, Hamming loss, exact match, macro AUC and mean predicted labels."""
    rs = E.row_stats(scored)
    wide = (
        E.f1_averages(counts).join(E.hamming_loss(counts), "model")
        .join(rs, "model").join(E.macro_roc_auc(auc), "model", "left")
    )
    return wide.select("model", *OVERALL_COLUMNS, "average_predicted_labels")


def compare_per_label(counts: DataFrame) -> DataFrame:
    return E.per_label_metrics(counts).select(
        "model", "label", "precision", "recall", "f1", "false_positive", "false_negative"
    )


def compare_paired(scored: DataFrame, models: tuple[str, ...], row_key: list[str], spec: LabelSpec) -> DataFrame:
    """How often two models are right on the same truth rows, for each pair of ``models`` and each label.

    ``row_key`` names a truth row.  If a model scored it several times, every combination counts; these
    follow from the numbers of right and wrong scores per model, so no pair of rows is ever built.
    mcnemar is (a - b)^2 / (a + b) for the rows that only one of the two gets right.
    """
    own = {m: F.col("model") == m for m in models}
    right = [F.element_at("y", k + 1) == F.element_at("pred", k + 1) for k in range(spec.k)]
    per_row = scored.filter(F.col("model").isin(*models)).groupBy(*row_key).agg(*[
        F.struct(F.count_if(own[m]).alias("n"), F.array(*[F.count_if(own[m] & r) for r in right]).alias("right")).alias(f"m{i}")
        for i, m in enumerate(models)])
    pairs = F.array(*[
        F.struct(F.lit(models[i]).alias("model_a"), F.lit(models[j]).alias("model_b"), F.col(f"m{i}").alias("a"), F.col(f"m{j}").alias("b"))
        for i in range(len(models)) for j in range(i + 1, len(models))])
    names = F.array(*[F.lit(lab) for lab in spec.labels])
    cells = per_row.select(F.inline(pairs)).filter((F.col("a.n") > 0) & (F.col("b.n") > 0)).select(
        "model_a", "model_b", F.col("a.n").alias("na"), F.col("b.n").alias("nb"),
        F.inline(F.arrays_zip(names.alias("label"), F.col("a.right").alias("ra"), F.col("b.right").alias("rb"))))
    na, nb, ra, rb = (F.col(c) for c in ("na", "nb", "ra", "rb"))
    counts = cells.groupBy("model_a", "model_b", "label").agg(
        F.sum(ra * rb).alias("both_right"), F.sum(ra * (nb - rb)).alias("only_a_right"),
        F.sum((na - ra) * rb).alias("only_b_right"), F.sum((na - ra) * (nb - rb)).alias("both_wrong"))
    a, b = F.col("only_a_right").cast("double"), F.col("only_b_right").cast("double")
    return counts.withColumn("mcnemar", ratio_or_null((a - b) * (a - b), a + b))


def rare_label_view(df: DataFrame, spec: LabelSpec, column: str = "label") -> DataFrame:
    return df.filter(F.col(column).isin(*spec.rare))


def compare_partial_misses(scored: DataFrame, spec: LabelSpec) -> DataFrame:
    return rare_label_view(partial_misses(scored, spec), spec, "specific_label").select(
        "model", "specific_label", "toxic_caught_count", "partial_miss_count", "partial_miss_rate"
    )


def display_ranks(models: DataFrame, registry: DataFrame) -> DataFrame:
    """(model, display_rank): registered order first, then every other model by name.

    Both inputs hold one row per model, so the ranking window is small.
    """
    reg = F.broadcast(registry.select("model", "display_order"))  # a handful of model rows
    joined = models.select("model").distinct().join(reg, "model", "left")
    w = Window.orderBy(F.col("display_order").asc_nulls_last(), "model")
    return joined.select("model", F.row_number().over(w).cast("int").alias("display_rank"))


def order_models(overall: DataFrame, registry: DataFrame) -> DataFrame:
    """The comparison ordered by the registered model order; unlisted models last, names kept."""
    ranks = display_ranks(overall, registry)
    cols = [c for c in overall.columns if c != "average_predicted_labels"]
    return overall.select(*cols).join(ranks, "model").select(*cols, "display_rank").orderBy("display_rank")


def merge_results(frames: list[DataFrame], keys: list[str]) -> DataFrame:
    """Union tables by column name; on a repeated key the later table wins; keep shared columns.

    Each input must be unique on ``keys``.  The input ordinal decides, not row order.
    """
    shared = [c for c in frames[0].columns if all(c in f.columns for f in frames[1:])]
    tagged = [f.withColumn("_ordinal", F.lit(i)) for i, f in enumerate(frames)]
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
    w = Window.partitionBy(*keys).orderBy(F.desc("_ordinal"))
    return union.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).select(*shared)


def registered_models(registry: DataFrame) -> DataFrame:
    """Models with a display order, as (model, display_rank)."""
    reg = registry.filter(F.col("display_order").isNotNull())
    w = Window.orderBy("display_order", "model")
    return reg.select("model", F.row_number().over(w).cast("int").alias("display_rank"))


def f1_by_model(overall: DataFrame, registry: DataFrame) -> DataFrame:
    """Micro and macro F1 per registered model; models without rows get nulls."""
    return registered_models(registry).join(
        overall.select("model", "micro_f1", "macro_f1"), "model", "left"
    ).select("model", "display_rank", "micro_f1", "macro_f1").orderBy("display_rank")


def metric_matrix(df: DataFrame, column: str, value: str, spec: LabelSpec, registry: DataFrame) -> DataFrame:
    """Model x rare label matrix of ``value`` for the registered models, in display order."""
    rare = list(spec.rare)
    wide = df.filter(F.col(column).isin(*rare)).groupBy("model").pivot(column, rare).agg(F.first(value))
    return registered_models(registry).join(wide, "model", "left").select(
        "model", "display_rank", *[F.col(lab).cast("double").alias(lab) for lab in rare]
    ).orderBy("display_rank")

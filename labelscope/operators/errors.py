"""Error analysis: error rows, label-count groups, partial misses and label pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelscope.functions.labels import array_sum, label_names, label_name, positive_positions
from labelscope.functions.metrics import f1_from_counts, ratio_or_null
from labelscope.spec import LabelSpec


def error_rows(scored: DataFrame, spec: LabelSpec) -> DataFrame:
    """Every false positive and false negative per model and label, with text and label lists."""
    names = F.array(*[F.lit(lab) for lab in spec.labels])
    text = f"{spec.text_col}_original"
    with_lists = scored.select(
        "model", spec.id_col, F.col(text).alias(spec.text_col),
        label_names(F.col("y"), spec).alias("true_labels"),
        label_names(F.col("pred"), spec).alias("predicted_labels"),
        F.posexplode(F.arrays_zip("y", "pred", "prob")).alias("label_pos", "_z"),
    )
    errors = with_lists.filter(F.col("_z.y") != F.col("_z.pred"))
    return errors.select(
        "model", spec.id_col,
        F.element_at(names, F.col("label_pos") + 1).alias("label"),
        F.when(F.col("_z.pred") == 1, "false_positive").otherwise("false_negative").alias("error_type"),
        F.col("_z.prob").alias("prob"),
        spec.text_col, "true_labels", "predicted_labels",
    )


def write_error_files(errors: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write error rows to ``path`` as model=/error_type=/label= folders (parquet, text kept byte for byte).

    Only (model, error type, label) triples with rows get a folder.  Rows are gathered by folder first, and large
    folders split, so the number of files follows the amount of data.
    """
    errors.hint("rebalance", "model", "error_type", "label").write.mode(mode).partitionBy("model", "error_type", "label").parquet(path)


def read_error_files(spark, path: str, spec: LabelSpec) -> DataFrame:
    """The rows that :func:`write_error_files` wrote; none if there were no errors."""
    columns = ("model", spec.id_col, "label", "error_type", "prob", spec.text_col, "true_labels", "predicted_labels")
    schema = ", ".join(f"`{c}` {'double' if c == 'prob' else 'string'}" for c in columns)
    return spark.read.schema(schema).parquet(path).select(*columns)


def _row_counts(scored: DataFrame) -> DataFrame:
    tp = array_sum(F.zip_with("y", "pred", lambda a, b: a * b))
    fp = array_sum(F.zip_with("y", "pred", lambda a, b: (1 - a) * b))
    fn = array_sum(F.zip_with("y", "pred", lambda a, b: a * (1 - b)))
    return scored.select(
        "model", array_sum(F.col("y")).alias("k"), tp.alias("tp"), fp.alias("fp"), fn.alias("fn"),
        (F.col("y") == F.col("pred")).alias("exact"),
    )


def _group_metrics(rows: DataFrame, group) -> DataFrame:
    agg = rows.groupBy("model", group.alias("group")).agg(
        F.count(F.lit(1)).alias("comment_count"),
        F.avg(F.col("exact").cast("double")).alias("exact_match_accuracy"),
        F.sum("tp").alias("tp"), F.sum("fp").alias("fp"), F.sum("fn").alias("fn"),
        F.avg((F.col("fn") > 0).cast("double")).alias("false_negative_comment_rate"),
    )
    has_pos = (F.col("tp") + F.col("fn")) > 0
    return agg.select(
        "model", "group", F.col("comment_count").cast("bigint"), "exact_match_accuracy",
        ratio_or_null(F.col("tp"), F.col("tp") + F.col("fn")).alias("micro_recall"),
        F.when(has_pos, f1_from_counts(F.col("tp"), F.col("fp"), F.col("fn"))).alias("micro_f1"),
        "false_negative_comment_rate",
    )


def group_performance(scored: DataFrame) -> DataFrame:
    """Metrics for comments with zero, one and several true labels; empty groups are absent."""
    group = (
        F.when(F.col("k") == 0, "clean_comments").when(F.col("k") == 1, "single_label_comments")
        .otherwise("multi_label_comments")
    )
    return _group_metrics(_row_counts(scored), group)


def compare_groups(scored: DataFrame) -> DataFrame:
    """group_performance for comments with at least one true label: single_label and multi_label."""
    rows = _row_counts(scored).filter(F.col("k") >= 1)
    return _group_metrics(rows, F.when(F.col("k") == 1, "single_label").otherwise("multi_label"))


def partial_misses(scored: DataFrame, spec: LabelSpec) -> DataFrame:
    """For each non-parent label: pairs with the parent, parent caught, child then missed.

    rate = miss / caught, null when nothing was caught; zero rows are kept.
    """
    p = spec.parent_pos + 1
    aggs = []
    for lab in spec.children:
        i = spec.pos(lab) + 1
        pair = (F.element_at("y", p) == 1) & (F.element_at("y", i) == 1)
        caught = pair & (F.element_at("pred", p) == 1)
        miss = caught & (F.element_at("pred", i) == 0)
        aggs += [F.count_if(pair).alias(f"pair_{i}"), F.count_if(caught).alias(f"caught_{i}"),
                 F.count_if(miss).alias(f"miss_{i}")]
    wide = scored.groupBy("model").agg(*aggs)
    rows = ", ".join(
        f"'{lab}', {str(lab in spec.rare).lower()}, pair_{spec.pos(lab) + 1}, caught_{spec.pos(lab) + 1}, "
        f"miss_{spec.pos(lab) + 1}"
        for lab in spec.children
    )
    long = wide.selectExpr(
        "model",
        f"stack({len(spec.children)}, {rows}) AS (specific_label, is_rare_label, true_pair_count, "
        "toxic_caught_count, partial_miss_count)",
    )
    return long.select(
        "model", "specific_label", "is_rare_label",
        F.col("true_pair_count").cast("bigint"), F.col("toxic_caught_count").cast("bigint"),
        F.col("partial_miss_count").cast("bigint"),
        ratio_or_null(F.col("partial_miss_count"), F.col("toxic_caught_count")).alias("partial_miss_rate"),
    )


def partial_miss_examples(scored: DataFrame, spec: LabelSpec, k: int = 5) -> DataFrame:
    """Per model and child label, the k partial misses with the lowest probability of that label.

    ``row_number`` with a limit is planned as a group limit, so each partition keeps only
    its top k per group before the shuffle.
    """
    p = spec.parent_pos + 1
    children = [(lab, spec.pos(lab) + 1) for lab in spec.children]
    which = F.array(*[
        F.when((F.element_at("y", i) == 1) & (F.element_at("pred", i) == 0), F.struct(F.lit(lab).alias("missed_label"), F.element_at("prob", i).alias("specific_label_probability")))
        for lab, i in children
    ])
    parent_caught = (F.element_at("y", p) == 1) & (F.element_at("pred", p) == 1)
    text = f"{spec.text_col}_original"
    misses = scored.filter(parent_caught).select(
        "model", spec.id_col, F.col(text).alias(spec.text_col),
        label_names(F.col("y"), spec).alias("true_labels"),
        label_names(F.col("pred"), spec).alias("predicted_labels"),
        F.explode(F.filter(which, lambda s: s.isNotNull())).alias("_m"),
    ).select("*", "_m.*").drop("_m")
    w = Window.partitionBy("model", "missed_label").orderBy("specific_label_probability", spec.id_col, spec.text_col)
    ranked = misses.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("model", "missed_label", F.col("rank").cast("int"), spec.id_col,
                         "specific_label_probability", "true_labels", "predicted_labels", spec.text_col)


def cooccurrence_errors(scored: DataFrame, spec: LabelSpec) -> DataFrame:
    """For each truly co-present label pair: count and the shares with both, not both and neither detected.

    Pairs are built inside each row from its true labels only, so there is no self-join and the work does
    not grow with the label set; pairs that never co-occur are absent.
    """
    true = F.transform(positive_positions(F.col("y")), lambda i: F.struct(
        i.alias("label"), F.element_at("pred", i + 1).alias("pred")))
    firsts = scored.select("model", true.alias("true")).select("model", "true", F.explode("true").alias("a"))
    exploded = firsts.select(
        "model", "a", F.explode(F.filter("true", lambda t: t["label"] > F.col("a.label"))).alias("b")
    ).select(
        "model", F.col("a.label").alias("a"), F.col("b.label").alias("b"),
        ((F.col("a.pred") == 1) & (F.col("b.pred") == 1)).alias("both"),
        ((F.col("a.pred") == 0) & (F.col("b.pred") == 0)).alias("neither"),
    )
    agg = exploded.groupBy("model", "a", "b").agg(
        F.count(F.lit(1)).alias("true_cooccurrence_count"),
        F.avg(F.col("both").cast("double")).alias("both_labels_detected_rate"),
        F.avg(F.col("neither").cast("double")).alias("both_labels_missed_rate"),
    )
    # At most K(K-1)/2 rows per model: the ranking window is small.
    w = Window.partitionBy("model").orderBy(F.desc("true_cooccurrence_count"), "a", "b")
    return agg.select(
        "model",
        label_name(F.col("a"), spec).alias("label_a"), label_name(F.col("b"), spec).alias("label_b"),
        F.col("true_cooccurrence_count").cast("bigint"), "both_labels_detected_rate",
        (1 - F.col("both_labels_detected_rate")).alias("at_least_one_label_missed_rate"),
        "both_labels_missed_rate", F.row_number().over(w).cast("int").alias("rank"),
    )


def representative_errors(errors: DataFrame, spec: LabelSpec, k: int = 3) -> DataFrame:
    """Per model and label, the k most confident false positives and the k least confident
    false negatives (group-limited window, ties by id then text)."""
    signed = F.when(F.col("error_type") == "false_positive", -F.col("prob")).otherwise(F.col("prob"))
    w = Window.partitionBy("model", "label", "error_type").orderBy(signed, spec.id_col, spec.text_col)
    ranked = errors.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(
        "model", "label", "error_type", F.col("rank").cast("int"), spec.id_col,
        F.col("prob").alias("predicted_probability"), "true_labels", "predicted_labels", spec.text_col,
    )


LENGTH_BANDS = (("short", 0, 100), ("medium", 100, 500), ("long", 500, None))


def length_band_errors(scored: DataFrame, spec: LabelSpec, bands=LENGTH_BANDS) -> DataFrame:
    """Error rates by length of the cleaned text: per model and band (code points, lower bound
    inclusive), rows, exact match, micro recall and F1 and the share of rows with a missed label."""
    n = F.char_length(F.col(f"{spec.text_col}_clean"))
    band = F.lit(None).cast("string")
    for name, lo, hi in reversed(bands):
        cond = (n >= lo) if hi is None else ((n >= lo) & (n < hi))
        band = F.when(cond, F.lit(name)).otherwise(band)
    with_band = scored.select("model", "y", "pred", band.alias("length_band"))
    tp = array_sum(F.zip_with("y", "pred", lambda a, b: a * b))
    fp = array_sum(F.zip_with("y", "pred", lambda a, b: (1 - a) * b))
    fn = array_sum(F.zip_with("y", "pred", lambda a, b: a * (1 - b)))
    per_row = with_band.select("model", "length_band", tp.alias("tp"), fp.alias("fp"), fn.alias("fn"),
                               (F.col("y") == F.col("pred")).alias("exact"))
    agg = per_row.groupBy("model", "length_band").agg(
        F.count(F.lit(1)).alias("comment_count"),
        F.avg(F.col("exact").cast("double")).alias("exact_match_accuracy"),
        F.sum("tp").alias("tp"), F.sum("fp").alias("fp"), F.sum("fn").alias("fn"),
        F.avg((F.col("fn") > 0).cast("double")).alias("false_negative_comment_rate"),
    )
    has_pos = (F.col("tp") + F.col("fn")) > 0
    return agg.select(
        "model", "length_band", F.col("comment_count").cast("bigint"), "exact_match_accuracy",
        ratio_or_null(F.col("tp"), F.col("tp") + F.col("fn")).alias("micro_recall"),
        F.when(has_pos, f1_from_counts(F.col("tp"), F.col("fp"), F.col("fn"))).alias("micro_f1"),
        "false_negative_comment_rate",
    )

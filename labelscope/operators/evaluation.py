"""Multi-label evaluation, derived from per-label confusion counts wherever possible.

Counts are one grouped aggregate over cells; the averages, Hamming loss and the
report are small projections of it, so the row-level data is scanned once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelscope.functions.labels import array_sum
from labelscope.functions.metrics import f1_from_counts, ratio_or_zero
from labelscope.operators import curves


def confusion_counts(cells: DataFrame) -> DataFrame:
    """(model, label, label_pos, tp, fp, fn, tn)."""
    y, p = F.col("y") == 1, F.col("pred") == 1
    return cells.groupBy("model", "label", "label_pos").agg(
        F.count_if(y & p).alias("tp"), F.count_if(~y & p).alias("fp"),
        F.count_if(y & ~p).alias("fn"), F.count_if(~y & ~p).alias("tn"),
    )


def per_label_metrics(counts: DataFrame) -> DataFrame:
    """Precision, recall, F1, counts, error rates and support; ratios are 0 on a zero denominator."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return counts.select(
        "model", "label", "label_pos",
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, tp + fn).alias("recall"),
        f1_from_counts(tp, fp, fn).alias("f1"),
        tp.cast("bigint").alias("true_positive"), fp.cast("bigint").alias("false_positive"),
        fn.cast("bigint").alias("false_negative"), tn.cast("bigint").alias("true_negative"),
        ratio_or_zero(fp, fp + tn).alias("false_positive_rate"),
        ratio_or_zero(fn, fn + tp).alias("false_negative_rate"),
        (tp + fn).cast("bigint").alias("positive_count_in_validation"),
    )


def label_totals(counts: DataFrame) -> DataFrame:
    """Per model: pooled counts, macro and weighted F1 and Hamming loss."""
    f1 = f1_from_counts(F.col("tp"), F.col("fp"), F.col("fn"))
    support = F.col("tp") + F.col("fn")
    return counts.groupBy("model").agg(
        F.sum("tp").alias("stp"), F.sum("fp").alias("sfp"), F.sum("fn").alias("sfn"),
        F.sum(F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("cells"),
        F.avg(f1).alias("macro_f1"),
        ratio_or_zero(F.sum(f1 * support), F.sum(support)).alias("weighted_f1"),
        F.avg(ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fp"))).alias("macro_precision"),
        F.avg(ratio_or_zero(F.col("tp"), support)).alias("macro_recall"),
        ratio_or_zero(F.sum(ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fp")) * support), F.sum(support))
        .alias("weighted_precision"),
        ratio_or_zero(F.sum(ratio_or_zero(F.col("tp"), support) * support), F.sum(support)).alias("weighted_recall"),
        F.sum(support).alias("support"),
    )


def f1_averages(counts: DataFrame) -> DataFrame:
    t = label_totals(counts)
    return t.select(
        "model", f1_from_counts(F.col("stp"), F.col("sfp"), F.col("sfn")).alias("micro_f1"), "macro_f1", "weighted_f1"
    )


def hamming_loss(counts: DataFrame) -> DataFrame:
    """Share of wrong label cells: sum(fp + fn) / (K x scored rows)."""
    t = label_totals(counts)
    return t.select("model", ratio_or_zero(F.col("sfp") + F.col("sfn"), F.col("cells")).alias("hamming_loss"))


def row_stats(scored: DataFrame) -> DataFrame:
    """Per model: exact match, mean predicted labels and the samples-averaged precision, recall and F1."""
    inter = array_sum(F.zip_with("y", "pred", lambda a, b: a * b))
    ny, npred = array_sum(F.col("y")), array_sum(F.col("pred"))
    return scored.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("y") == F.col("pred")).cast("double")).alias("exact_match_accuracy"),
        F.avg(npred.cast("double")).alias("average_predicted_labels"),
        F.avg(ratio_or_zero(inter, npred)).alias("samples_precision"),
        F.avg(ratio_or_zero(inter, ny)).alias("samples_recall"),
        F.avg(ratio_or_zero(2 * inter, ny + npred)).alias("samples_f1"),
    )


def exact_match(scored: DataFrame) -> DataFrame:
    return row_stats(scored).select("model", "exact_match_accuracy")


def average_predicted_labels(scored: DataFrame) -> DataFrame:
    return row_stats(scored).select("model", "average_predicted_labels")


def classification_report(counts: DataFrame, scored: DataFrame) -> DataFrame:
    """Per model: one row per label, then micro, macro, weighted and samples averages."""
    per = per_label_metrics(counts).select(
        "model", F.col("label").alias("row_name"), "precision", "recall", "f1",
        F.col("positive_count_in_validation").alias("support"), F.col("label_pos").alias("_order"),
    )
    t = label_totals(counts)
    rs = row_stats(scored)
    micro = t.select(
        "model", F.lit("micro avg").alias("row_name"),
        ratio_or_zero(F.col("stp"), F.col("stp") + F.col("sfp")).alias("precision"),
        ratio_or_zero(F.col("stp"), F.col("stp") + F.col("sfn")).alias("recall"),
        f1_from_counts(F.col("stp"), F.col("sfp"), F.col("sfn")).alias("f1"),
        F.col("support").cast("bigint").alias("support"), F.lit(1000).alias("_order"),
    )
    macro = t.select("model", F.lit("macro avg").alias("row_name"), F.col("macro_precision").alias("precision"),
                     F.col("macro_recall").alias("recall"), F.col("macro_f1").alias("f1"),
                     F.col("support").cast("bigint").alias("support"), F.lit(1001).alias("_order"))
    weighted = t.select("model", F.lit("weighted avg").alias("row_name"),
                        F.col("weighted_precision").alias("precision"), F.col("weighted_recall").alias("recall"),
                        F.col("weighted_f1").alias("f1"), F.col("support").cast("bigint").alias("support"),
                        F.lit(1002).alias("_order"))
    samples = rs.join(t.select("model", "support"), "model").select(
        "model", F.lit("samples avg").alias("row_name"), F.col("samples_precision").alias("precision"),
        F.col("samples_recall").alias("recall"), F.col("samples_f1").alias("f1"),
        F.col("support").cast("bigint").alias("support"), F.lit(1003).alias("_order"),
    )
    return reduce(DataFrame.unionByName, [per, micro, macro, weighted, samples])


def roc_auc(cells: DataFrame) -> DataFrame:
    """(model, label, label_pos, roc_auc): exact, ties counted half, null when a class is missing."""
    return curves.roc_auc(cells, ["model", "label", "label_pos"])


def calibration(cells: DataFrame, bins: int = 10) -> DataFrame:
    """(model, label, bin, cell_count, mean_prob, positive_rate) over ``bins`` bins of equal width.

    Bin b holds b / bins <= prob < (b + 1) / bins, the last one also prob = 1.  The limits are compared
    themselves, since a product of prob and bins could round into the next bin.
    """
    limits = F.array(*[F.lit(b / bins) for b in range(1, bins)])
    at = F.size(F.filter(limits, lambda limit: limit <= F.col("prob")))
    return cells.filter(F.col("prob").isNotNull()).groupBy("model", "label", at.alias("bin")).agg(
        F.count(F.lit(1)).alias("cell_count"), F.avg("prob").alias("mean_prob"),
        F.avg(F.col("y").cast("double")).alias("positive_rate"),
    )


def macro_roc_auc(auc: DataFrame) -> DataFrame:
    """Mean of the per-label AUCs; null if any of them is null."""
    return auc.groupBy("model").agg(
        F.when(F.count("roc_auc") == F.count(F.lit(1)), F.avg("roc_auc")).alias("macro_roc_auc")
    )


def micro_roc_auc(cells: DataFrame) -> DataFrame:
    """One AUC per model over all label cells pooled."""
    return curves.roc_auc(cells, ["model"]).withColumnRenamed("roc_auc", "micro_roc_auc")


def overall_metrics(counts: DataFrame, scored: DataFrame, cells: DataFrame, auc: DataFrame | None = None) -> DataFrame:
    """Seven (metric, value) rows per model; ``auc`` is the per-label AUC, if a caller has it already."""
    auc = roc_auc(cells) if auc is None else auc
    wide = (
        f1_averages(counts)
        .join(hamming_loss(counts), "model")
        .join(exact_match(scored), "model")
        .join(micro_roc_auc(cells), "model", "left")
        .join(macro_roc_auc(auc), "model", "left")
    )
    return wide.selectExpr(
        "model",
        "stack(7, 'micro_f1', micro_f1, 'macro_f1', macro_f1, 'weighted_f1', weighted_f1, "
        "'hamming_loss', hamming_loss, 'subset_accuracy_exact_match', exact_match_accuracy, "
        "'micro_roc_auc', micro_roc_auc, 'macro_roc_auc', macro_roc_auc) AS (metric, value)",
    ).select("model", "metric", F.col("value").cast("double"))


def per_label_metrics_extended(counts: DataFrame, auc: DataFrame) -> DataFrame:
    """Per-label metrics with each label's ROC AUC; labels are never dropped by the join."""
    return per_label_metrics(counts).join(
        auc.select("model", "label", "roc_auc"), ["model", "label"], "left"
    )

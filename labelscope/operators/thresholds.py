"""Per-label decision thresholds tuned on a split that never sees validation rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelscope.functions.metrics import f1_from_counts, ratio_or_zero
from labelscope.operators import curves
from labelscope.operators.scores import long_form, output_probs, predict, threshold_array, with_missing_scores
from labelscope.spec import LabelSpec


def tuning_cells(truth_rows: DataFrame, outputs: DataFrame, spec: LabelSpec, model: str = "baseline_inner",
                 split: str = "tuning") -> DataFrame:
    """(label, label_pos, id, y, prob) of one model's outputs on one split, joined to the truth."""
    outs = output_probs(outputs.filter((F.col("model") == model) & (F.col("split") == split)))
    outs = outs.filter(F.col("prob").isNotNull())
    joined = outs.select(spec.id_col, "prob").join(truth_rows.select(spec.id_col, "y"), spec.id_col)
    return long_form(joined, spec, [spec.id_col], ["y", "prob"])


def pr_curve(cells: DataFrame) -> DataFrame:
    """(label, threshold, true_positive, false_positive, precision, recall, f1), one point per distinct score."""
    pts = curves.pr_curve(cells, ["label", "label_pos"])
    return pts.select("label", "label_pos", "threshold", "true_positive", "false_positive", "positives",
                      "precision", "recall", "f1")


def tune_thresholds(points: DataFrame, clip: tuple[float, float] = (0.01, 0.99)) -> DataFrame:
    """Best-F1 threshold per label, lowest on ties, then clipped.

    F1 is compared as the fraction 2tp / (2tp + fp + fn) computed from integer counts,
    so equal fractions are equal doubles and tie exactly.
    """
    fn = F.col("positives") - F.col("true_positive")
    exact = points.withColumn("_f1", f1_from_counts(F.col("true_positive"), F.col("false_positive"), fn))
    best = exact.groupBy("label", "label_pos").agg(
        F.max("_f1").alias("best_f1"),
        F.min_by("threshold", F.struct(-F.col("_f1"), F.col("threshold"))).alias("raw_threshold"),
    )
    return best.select(
        "label", "label_pos", "raw_threshold",
        F.least(F.greatest(F.col("raw_threshold"), F.lit(clip[0])), F.lit(clip[1])).alias("threshold"),
        "best_f1",
    )


def threshold_report(cells: DataFrame, thresholds: DataFrame, default: float = 0.5) -> DataFrame:
    """Precision, recall and F1 at ``default`` and at each label's tuned threshold (0 on zero denominators)."""
    thr = F.broadcast(thresholds.select("label", "threshold"))  # one row per label
    c = cells.join(thr, "label", "left").withColumn("threshold", F.coalesce("threshold", F.lit(default)))
    y = F.col("y") == 1
    d = F.col("prob") >= default
    t = F.col("prob") >= F.col("threshold")
    agg = c.groupBy("label", "label_pos").agg(
        F.first("threshold").alias("selected_threshold"),
        F.count_if(y & d).alias("dtp"), F.count_if(~y & d).alias("dfp"), F.count_if(y & ~d).alias("dfn"),
        F.count_if(y & t).alias("ttp"), F.count_if(~y & t).alias("tfp"), F.count_if(y & ~t).alias("tfn"),
    )

    def prf(p: str) -> list:
        tp, fp, fn = F.col(f"{p}tp"), F.col(f"{p}fp"), F.col(f"{p}fn")
        return [ratio_or_zero(tp, tp + fp), ratio_or_zero(tp, tp + fn), f1_from_counts(tp, fp, fn)]

    dp, dr, df1 = prf("d")
    tp_, tr, tf1 = prf("t")
    return agg.select(
        "label", "label_pos", "selected_threshold",
        dp.alias("default_precision"), dr.alias("default_recall"), df1.alias("default_f1"),
        tp_.alias("tuned_precision"), tr.alias("tuned_recall"), tf1.alias("tuned_f1"),
    )


def apply_label_thresholds(outputs: DataFrame, thresholds: DataFrame | None, spec: LabelSpec,
                           model: str = "baseline", split: str = "validation",
                           name: str = "threshold_tuned") -> DataFrame:
    """(model, id, label, threshold, prob, pred) with pred = prob >= the label's threshold (0.5 if none)."""
    rows = with_missing_scores(output_probs(outputs.filter((F.col("model") == model) & (F.col("split") == split))), spec)
    thr = threshold_array(thresholds, spec)
    rows = rows.withColumn("threshold", thr).withColumn("pred", predict(F.col("prob"), F.col("threshold"), False))
    return long_form(rows, spec, [spec.id_col], ["threshold", "prob", "pred"]).select(
        F.lit(name).alias("model"), spec.id_col, "label", "threshold", "prob", "pred"
    )

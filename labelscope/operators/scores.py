"""Model outputs, thresholds and the two evaluation shapes.

* scored: one row per model and comment, with y, prob and pred arrays in label order.
* cells: one row per model, comment and label (y, pred, prob), from ``posexplode``.

Per-comment questions run on scored rows without a join; per-label ones are one
``groupBy`` on cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelscope.functions.hashing import row_digest
from labelscope.functions.labels import array_sum, label_array
from labelscope.functions.metrics import sigmoid
from labelscope.spec import LabelSpec

# Models whose own decision rule is prob > 0.5 (strict); every other model uses >=.
STRICT_MODELS = ("baseline",)


def with_missing_scores(rows: DataFrame, spec: LabelSpec) -> DataFrame:
    """``rows`` with one null per label in ``prob`` where a model left no score."""
    return rows.withColumn("prob", F.coalesce("prob", F.array_repeat(F.lit(None).cast("double"), spec.k)))


def output_probs(outputs: DataFrame) -> DataFrame:
    """Distinct model output rows with ``prob``: the stored probabilities, or the sigmoid of
    the logits where no probabilities are stored."""
    return outputs.dropDuplicates().withColumn(
        "prob",
        F.coalesce(F.col("probs"), F.transform(F.col("logits"), lambda z: sigmoid(z))),
    )


def predict(prob: Column, threshold, strict: Column | bool, missing: int | None = 0) -> Column:
    """0/1 predictions per element: prob > t when ``strict`` else prob >= t, ``missing`` without a prob.

    ``threshold`` is a number or an array column of per-label thresholds.
    """
    def rule(p, t):
        above = F.when(F.lit(strict) if isinstance(strict, bool) else strict, p > t).otherwise(p >= t)
        return F.when(p.isNull(), F.lit(missing).cast("int")).otherwise(above.cast("int"))

    if isinstance(threshold, Column):
        return F.zip_with(prob, threshold, rule)
    return F.transform(prob, lambda p: rule(p, F.lit(float(threshold))))


def is_strict(model: Column, strict_models=STRICT_MODELS) -> Column:
    return model.isin(*strict_models)


def long_form(df: DataFrame, spec: LabelSpec, keep: list[str], arrays: list[str]) -> DataFrame:
    """One row per input row and label: keep columns, label, label_pos and one element of each array.

    Rows whose arrays are null still give one row per label, with null elements.
    """
    names = F.array(*[F.lit(lab) for lab in spec.labels])
    exploded = df.select(*keep, *arrays, F.explode(F.sequence(F.lit(0), F.lit(spec.k - 1))).alias("label_pos"))
    return exploded.select(
        *keep,
        F.element_at(names, F.col("label_pos") + 1).alias("label"),
        F.col("label_pos").cast("int"),
        *[F.try_element_at(F.col(a), F.col("label_pos") + 1).alias(a) for a in arrays],
    )


def apply_threshold(outputs: DataFrame, spec: LabelSpec, t: float = 0.5, split: str = "validation",
                    strict_models=STRICT_MODELS) -> DataFrame:
    """(model, comment_id, label, label_pos, prob, pred) with one cut-off for every label."""
    rows = with_missing_scores(output_probs(outputs.filter(F.col("split") == split)), spec)
    rows = rows.withColumn("pred", predict(F.col("prob"), t, is_strict(F.col("model"), strict_models)))
    return long_form(rows, spec, ["model", spec.id_col], ["prob", "pred"]).select(
        "model", spec.id_col, "label", "label_pos", "prob", "pred"
    )


def logits_to_scores(outputs: DataFrame, spec: LabelSpec) -> DataFrame:
    """Sigmoid probabilities (double precision) and >= 0.5 predictions of rows that carry logits."""
    rows = outputs.filter(F.col("logits").isNotNull()).dropDuplicates()
    probs = F.transform(F.col("logits"), lambda z: F.when(z.isNull(), F.lit(None)).otherwise(sigmoid(z)))
    return rows.select("model", "split", spec.id_col, probs.alias("probs")).withColumn(
        "preds", predict(F.col("probs"), 0.5, False, missing=None)
    )


def truth(ingested: DataFrame, spec: LabelSpec) -> DataFrame:
    """Distinct ingested rows as (id, row_digest, cleaned text, original text, y).

    Rows are told apart by their digest, so the texts cross the shuffle only for queries that use them.
    The cleaned text follows from the original one and is left out of it.
    """
    return ingested.withColumn("row_digest", row_digest(ingested.drop(f"{spec.text_col}_clean"))).dropDuplicates([spec.id_col, "row_digest"]).select(
        spec.id_col,
        "row_digest",
        f"{spec.text_col}_clean",
        f"{spec.text_col}_original",
        label_array(spec).alias("y"),
    )


def threshold_array(thresholds: DataFrame | None, spec: LabelSpec, default: float = 0.5) -> Column:
    """Per-label thresholds as an array literal in label order; labels without one keep ``default``.

    The threshold table has one row per label, so it is collected to the driver; a label with
    two different thresholds raises ValueError.
    """
    values = {lab: default for lab in spec.labels}
    if thresholds is not None:
        known = thresholds.filter(F.col("label").isin(*spec.labels) & F.col("threshold").isNotNull())
        for r in known.groupBy("label").agg(F.min("threshold").alias("t"), F.max("threshold").alias("high")).collect():
            if r["t"] != r["high"]:
                raise ValueError(f"label {r['label']!r} has several thresholds, from {r['t']} to {r['high']}")
            values[r["label"]] = float(r["t"])
    return F.array(*[F.lit(values[lab]) for lab in spec.labels])


def stack_models(truth_rows: DataFrame, outputs: DataFrame, spec: LabelSpec,
                 thresholds: DataFrame | None = None, tuned_from: str = "baseline",
                 tuned_name: str = "threshold_tuned", split: str = "validation",
                 strict_models=STRICT_MODELS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Scored rows of every validation model against the truth.

    Each output row pairs with every truth row of its id; outputs without one are dropped.
    A row without a score stays, with null probabilities and predictions of 0.
    With ``thresholds``, model ``tuned_name`` repeats the ``tuned_from`` rows with per-label
    cut-offs (prob >= threshold).  Columns: model, id, cleaned and original text, y, prob, pred, and
    those of the truth named in ``keep``.
    """
    outs = with_missing_scores(output_probs(outputs.filter(F.col("split") == split)), spec)
    joined = outs.select("model", spec.id_col, "prob").join(truth_rows, spec.id_col)
    base = joined.withColumn("pred", predict(F.col("prob"), 0.5, is_strict(F.col("model"), strict_models)))
    if thresholds is None:
        scored = base
    else:
        tuned = joined.filter(F.col("model") == tuned_from).withColumn("model", F.lit(tuned_name))
        tuned = tuned.withColumn("pred", predict(F.col("prob"), threshold_array(thresholds, spec), False))
        scored = base.unionByName(tuned)
    return scored.select(
        "model", spec.id_col, f"{spec.text_col}_clean", f"{spec.text_col}_original", "y", "prob", "pred", *keep
    )


def scored_from_probabilities(probs: DataFrame, truth_rows: DataFrame, spec: LabelSpec,
                              thresholds: DataFrame | None = None, strict: bool = False) -> DataFrame:
    """Scored rows from (model, id, prob array) of our own models joined to the truth."""
    joined = probs.join(truth_rows, spec.id_col)
    thr = threshold_array(thresholds, spec) if thresholds is not None else 0.5
    return joined.withColumn("pred", predict(F.col("prob"), thr, strict)).select(
        "model", spec.id_col, f"{spec.text_col}_clean", f"{spec.text_col}_original", "y", "prob", "pred"
    )


def cells(scored: DataFrame, spec: LabelSpec) -> DataFrame:
    """(model, id, label, label_pos, y, pred, prob): one row per scored row and label."""
    return long_form(scored, spec, ["model", spec.id_col], ["y", "pred", "prob"])


def prediction_table(scored: DataFrame, spec: LabelSpec) -> DataFrame:
    """Text, then truth, prediction and probability per label, label counts and multi-label flags."""
    per_label = []
    for i, lab in enumerate(spec.labels):
        per_label += [
            F.element_at("y", i + 1).cast("int").alias(f"true_{lab}"),
            F.element_at("pred", i + 1).cast("int").alias(f"pred_{lab}"),
            F.element_at("prob", i + 1).cast("double").alias(f"prob_{lab}"),
        ]
    nt, npred = array_sum(F.col("y")), array_sum(F.col("pred"))
    return scored.select(
        "model", spec.id_col, F.col(f"{spec.text_col}_original").alias(spec.text_col), *per_label,
        nt.cast("int").alias("num_true_labels"), npred.cast("int").alias("num_pred_labels"),
        (nt >= 2).alias("is_true_multilabel"), (npred >= 2).alias("is_pred_multilabel"),
    )

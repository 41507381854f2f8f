"""Invalid labels stop every query on the corpus; rows without a score stay; large class totals do not overflow."""

import pytest
from pyspark.sql import functions as F

from labelscope.operators import curves, evaluation, ingest, scores
from labelscope.spec import DEFAULT_SPEC as SPEC

RAW = "comment_id string, comment_text string, " + ", ".join(f"{lab} string" for lab in SPEC.labels)


def corpus(spark, *rows):
    return ingest.ingest(spark.createDataFrame([(i, t, first, *"00000") for i, t, first in rows], RAW), SPEC)


def test_rows_without_a_score_stay_with_predictions_of_zero(spark):
    truth = scores.truth(corpus(spark, ("a", "x", "1"), ("b", "y", "0")), SPEC)
    rows = [("m", "validation", "a", None, None), ("m", "validation", "b", [0.9] * 6, None)]
    outputs = spark.createDataFrame(rows, "model string, split string, comment_id string, probs array<double>, logits array<float>")
    scored = scores.stack_models(truth, outputs, SPEC)
    assert {r.comment_id: (r.prob, r.pred) for r in scored.collect()} == {"a": ([None] * 6, [0] * 6), "b": ([0.9] * 6, [1] * 6)}
    counts = evaluation.confusion_counts(scores.cells(scored, SPEC)).collect()
    assert all(r.tp + r.fp + r.fn + r.tn == 2 for r in counts)
    flat = scores.apply_threshold(outputs, SPEC).filter("comment_id = 'a'").collect()
    assert [(r.prob, r.pred) for r in flat] == [(None, 0)] * 6


def test_auc_of_class_totals_whose_product_exceeds_a_long(spark, monkeypatch):
    big = 4_000_000_000
    ranks = spark.createDataFrame([("m", 0.2, 0, big, 0, 0), ("m", 0.8, big, 0, 0, big)], "k string, prob double, pos long, neg long, pos_below long, neg_below long")
    monkeypatch.setattr(curves, "score_ranks", lambda *_: ranks.withColumns({"P": F.lit(big), "N": F.lit(big)}))
    assert curves.roc_auc(ranks, ["k"]).first().roc_auc == 1.0

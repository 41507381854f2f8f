"""Approximate queries against exact values; model jobs against direct computation and held-out data."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from labelscope.operators import split
from labelscope.plans import approx, corpus, streams, training


def test_approx_quartiles_rank_error(spark, sf001):
    got = {r["stat"]: r for r in approx.approx_text_length_quantiles(spark, sf001).collect()}
    lengths = corpus.text_lengths(spark, sf001).select("text_length", "word_count").toPandas()
    n = len(lengths)
    for col in ("text_length", "word_count"):
        values = np.sort(lengths[col].to_numpy())
        for stat, p in (("25%", 0.25), ("50%", 0.5), ("75%", 0.75)):
            v = got[stat][col]
            assert v in set(values.tolist())
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_approx_distinct_texts(spark, sf001):
    row = approx.approx_duplicate_texts(spark, sf001).collect()[0]
    ing = corpus.ingested(spark, sf001)[1]
    exact = ing.select("comment_text_clean").distinct().count()
    assert row["rows"] == ing.count()
    assert abs(row["distinct_texts"] - exact) <= 0.02 * exact
    assert row["duplicate_texts"] == row["rows"] - row["distinct_texts"]


def test_stream_scores_equal_batch_scores(spark, sf0001, tmp_path):
    streamed = streams.stream_score_comments(spark, sf0001, out=str(tmp_path / "s"))
    batch = training.score_comments(spark, sf0001, out=str(tmp_path / "b")).filter(F.col("model") == "baseline")
    spec, ing = corpus.ingested(spark, sf0001)
    single = ing.groupBy("comment_id").agg(F.count_distinct("comment_text_clean").alias("texts")).filter("texts = 1")
    b = {(r["comment_id"], r["label"]): r["prob"] for r in batch.join(single, "comment_id").collect()}
    s = streamed.join(single, "comment_id").collect()
    checked = 0
    for r in s:
        for k, lab in enumerate(spec.labels):
            if (r["comment_id"], lab) in b:
                assert r["probs"][k] == pytest.approx(b[(r["comment_id"], lab)], abs=1e-9)
                assert r["preds"][k] == int(r["probs"][k] > 0.5)
                checked += 1
    assert checked > 0
    assert streamed.count() == ing.count()

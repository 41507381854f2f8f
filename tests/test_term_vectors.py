"""TF-IDF vectors are built where a document's texts are.  The rows are made up for the test."""

import pytest

from labelscope.operators import text_model

IDF = [("red", 0, 1.5), ("car", 1, 1.0), ("red car", 4, 2.0), ("été", 2, 1.0)]


def test_text_vectors_need_no_shuffle(spark):
    idf = spark.createDataFrame(IDF, "term string, term_index int, idf double")
    texts = spark.createDataFrame([("a", "car red"), ("b", "nothing known")], "key string, text string")
    vectors = text_model.text_vectors(texts, "text", "key", idf)
    assert "Exchange" not in vectors._jdf.queryExecution().executedPlan().toString()
    got = {r["key"]: (r["indices"], r["values"]) for r in vectors.collect()}
    norm = (1.5 ** 2 + 1.0) ** 0.5
    assert got == {"a": ([0, 1], pytest.approx([1.5 / norm, 1.0 / norm])), "b": ([], [])}

"""Term counting and the vocabulary cut-off on small made-up inputs."""

import pytest
from pyspark.sql import functions as F

from labelscope.functions.text import terms, with_term_counts
from labelscope.operators import split
from labelscope.plans.corpus import ingested


def test_terms_and_counts(spark):
    # Made-up text for the test.
    df = spark.createDataFrame([("Ab ab, a CD_1 ab",), ("",)], "t string")
    got = with_term_counts(df.select(terms(F.col("t")).alias("terms")), "terms", "tc").collect()
    assert got[0]["terms"] == ["ab", "ab", "cd_1", "ab", "ab ab", "ab cd_1", "cd_1 ab"]
    assert {r["term"]: r["n"] for r in got[0]["tc"]} == {"ab": 3, "ab ab": 1, "ab cd_1": 1, "cd_1": 1, "cd_1 ab": 1}
    assert got[1]["terms"] == [] and got[1]["tc"] == []

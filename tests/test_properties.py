"""Properties of the evaluation operators on random scored rows."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from labelscope.operators import errors as A
from labelscope.operators import evaluation as E
from labelscope.operators import scores as S
from labelscope.spec import LabelSpec

SPEC = LabelSpec(labels=("a", "b", "c"), parent="a", rare=("c",))

row = st.tuples(st.lists(st.integers(0, 1), min_size=3, max_size=3),
                st.lists(st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.5, 0.7, 0.9, 1.0]), min_size=3, max_size=3))


def scored_frame(spark, rows, partitions=1):
    data = [("m", str(i), "t", "t", y, p) for i, (y, p) in enumerate(rows)]
    df = spark.createDataFrame(data, "model string, comment_id string, comment_text_clean string, "
                                     "comment_text_original string, y array<int>, prob array<double>")
    return df.repartition(partitions).withColumn("pred", S.predict(F.col("prob"), 0.5, False))


@settings(max_examples=8, deadline=None)
@given(st.lists(row, min_size=1, max_size=25))
def test_counts_partial_misses_and_partitioning(spark, rows):
    scored = scored_frame(spark, rows)
    counts = E.confusion_counts(S.cells(scored, SPEC)).collect()
    assert all(r["tp"] + r["fp"] + r["fn"] + r["tn"] == len(rows) for r in counts)
    for r in A.partial_misses(scored, SPEC).collect():
        assert r["partial_miss_count"] <= r["toxic_caught_count"] <= r["true_pair_count"]
    again = E.confusion_counts(S.cells(scored_frame(spark, rows, partitions=3), SPEC))
    assert sorted(map(tuple, counts)) == sorted(map(tuple, again.collect()))


@settings(max_examples=8, deadline=None)
@given(st.lists(row, min_size=2, max_size=25))
def test_auc_survives_monotone_rescaling(spark, rows):
    scored = scored_frame(spark, rows)
    squashed = scored.withColumn("prob", F.transform("prob", lambda p: p * p * 0.5 + 0.1))
    a = {r["label"]: r["roc_auc"] for r in E.roc_auc(S.cells(scored, SPEC)).collect()}
    b = {r["label"]: r["roc_auc"] for r in E.roc_auc(S.cells(squashed, SPEC)).collect()}
    for k in a:
        assert (a[k] is None and b[k] is None) or np.isclose(a[k], b[k])

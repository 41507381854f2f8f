"""Label pairs over a label set of 500 made-up labels, against plain counts."""
from itertools import combinations

from pyspark.sql import functions as F

from labelscope.operators import errors
from labelscope.spec import LabelSpec

SPEC = LabelSpec(labels=tuple(f"label_{i}" for i in range(500)))
ROWS = [[0, 499], [5, 7, 499], [], [5, 7], [3], [0, 5, 7, 300]]


def frame(spark):
    rows = spark.createDataFrame([(r,) for r in ROWS], "found array<int>").coalesce(1)
    return rows.select(*[F.array_contains("found", i).cast("int").alias(lab) for i, lab in enumerate(SPEC.labels)])


def test_detected_pairs(spark):
    def cells(found):
        return [int(i in found) for i in range(SPEC.k)]

    # The model finds only label 5, and both labels of the first row.
    scored = spark.createDataFrame(
        [("m", cells(r), cells(r if i == 0 else [5])) for i, r in enumerate(ROWS)], "model string, y array<int>, pred array<int>")
    got = {(r["label_a"], r["label_b"]): r for r in errors.cooccurrence_errors(scored, SPEC).collect()}
    assert len(got) == len({pair for r in ROWS for pair in combinations(r, 2)})
    first, second = got["label_0", "label_499"], got["label_7", "label_499"]
    assert (first["true_cooccurrence_count"], first["both_labels_detected_rate"], first["both_labels_missed_rate"]) == (1, 1, 0)
    assert (second["both_labels_detected_rate"], second["both_labels_missed_rate"]) == (0, 1)
    assert got["label_5", "label_7"]["both_labels_missed_rate"] == 0

"""The split by exact size against sorting all rows."""

import hashlib
import random
from collections import Counter

from labelscope.operators.split import exact_holdout_split
from labelscope.plans import corpus
from labelscope.spec import LabelSpec

SPEC = LabelSpec(labels=("a", "b"), id_col="id", text_col="text")


def sorted_split(rows):
    """How often each row is on each side: {(*row, is_validation): count}."""
    key = lambda r: (int(hashlib.md5(f"42:{r[0]}".encode()).hexdigest()[:8], 16), r[0], r[1].encode(), r[2:])
    return Counter((*r, i < -(-len(rows) // 5)) for i, r in enumerate(sorted(rows, key=key)))


def test_equals_sorting(spark):
    draw = random.Random(1)
    many = [(f"id{draw.randrange(300)}", draw.choice(["x", "é", "😀", "ｘ"]), draw.randrange(2), draw.randrange(2)) for _ in range(1001)]
    one_id = [("same", draw.choice("abc"), draw.randrange(2), 0) for _ in range(500)]
    for rows in (many, one_id, many[:100] + one_id, [("r", "t", 1, 1)] * 333, many[:1], []):
        df = spark.createDataFrame(rows, "id string, text_clean string, a int, b int").repartition(7)
        assert Counter(map(tuple, exact_holdout_split(df, SPEC).collect())) == sorted_split(rows)


def test_stored_comments(spark, sf0001):
    got = corpus.exact_holdout_split(spark, sf0001)
    rows = [tuple(r) for r in got.drop("is_validation").collect()]
    assert Counter(map(tuple, got.collect())) == sorted_split(rows)
    assert len(rows) == corpus.ingest_comments(spark, sf0001).count()

"""Spans of texts with thousands of matches: found, surrounded and replaced as plain Python does; texts are made up."""

import random
import re

from pyspark.sql import functions as F

from labelscope.llm.spans import SPANS, match_spans, replaced, surroundings


def test_thousands_of_matches(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices(["12", "7", "é", "😀", "ab", " "], k=n)) for n in (255, 3000, 40_000)] + ["", "5", "9" * 50_000]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string").withColumn(
        "spans", match_spans(F.col("text"), "[0-9]++", "number"))
    for r in df.withColumn("near", surroundings(F.col("text"), F.col("spans"), 5)).collect():
        assert [(s.start, s.end, s.value) for s in r.spans] == [(*m.span(), m[0]) for m in re.finditer("[0-9]+", r.text)]
        padded = f" {r.text} "
        assert [(n.at, n.window) for n in r.near] == [
            (max(s.start - 5, 0), padded[max(s.start - 5, 0):max(s.start - 5, 0) + s.end - s.start + 10]) for s in r.spans]


def test_thousands_of_overlapping_spans_are_replaced(spark):
    rng = random.Random(9)
    text = "".join(rng.choices("abcé😀 ", k=30_000))
    starts = sorted(rng.choices(range(29_000), k=2500))
    spans = [(s, s + rng.choice([1, 4, 30, 900] if i % 200 == 0 else [1, 4]), "x", str(i)) for i, s in enumerate(starts)]
    want, at = [], 0
    for start, end, _, value in spans:
        if start >= at:
            want += [text[at:start], f"<{value}>"]
        at = max(at, end)
    df = spark.createDataFrame([(text, spans), (text, []), (None, [])], f"text string, spans {SPANS}")
    got = df.select(replaced(F.col("text"), F.col("spans"), lambda s: F.concat(F.lit("<"), s["value"], F.lit(">")))).collect()
    assert [r[0] for r in got] == ["".join(want) + text[at:], text, None]

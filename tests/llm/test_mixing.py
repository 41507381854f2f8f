"""Mixing: weights reach their target, budgets are kept, and nothing is lost by default; texts are made up."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from labelscope.llm.mixing import mix_sources, source_weights

SCHEMA = "doc_id long, text string, source string, plan string"


def make_docs(spark):
    sizes = {"big": 1200, "middle": 400, "small": 150, None: 90, "tiny": 40}
    rows = [(len(s or "") * 10_000 + i, "w " * (i % 7 + 1), s, "x") for s, n in sizes.items() for i in range(n)]
    return spark.createDataFrame([*rows, (1, None, "empty", "x"), (2, "", "big", "x")], SCHEMA).repartition(6)


def entropy(tokens):
    total = sum(tokens.values())
    return -sum(n / total * math.log(n / total) for n in tokens.values() if n) / math.log(sum(n > 0 for n in tokens.values()))


def tokens_by_source(rows):
    tokens = Counter()
    for r in rows:
        tokens[r.source] += len((r.text or "").split())
    return tokens


@pytest.mark.parametrize("target, limit", [(0.9, 50.0), (1.0, 2.0)])
def test_target_entropy_or_repeat_limit(spark, target, limit):
    docs = make_docs(spark)
    mixed = mix_sources(spark, docs, target, limit, block_tokens=500)
    assert mixed.columns == [*docs.columns, "mix"]
    got, before = mixed.collect(), docs.collect()
    times = Counter((r.doc_id, r.source) for r in got)
    assert times.keys() == {(r.doc_id, r.source) for r in before}
    assert max(times.values()) <= math.ceil(limit)
    tokens, old = tokens_by_source(got), tokens_by_source(before)
    assert tokens["big"] == old["big"]
    if limit > 2:
        assert abs(entropy(tokens) - target) < 0.005
    else:
        assert max(tokens[s] / old[s] for s in old if old[s]) == pytest.approx(2, abs=0.05) and entropy(tokens) > entropy(old)
    blocks = Counter(r.mix.block for r in got)
    assert max(blocks) == round(sum(tokens.values()) / 500) - 1 and len(blocks) == max(blocks) + 1


def test_budget_is_kept(spark):
    got = mix_sources(spark, make_docs(spark), 0.9, 50.0, budget_tokens=3000).collect()
    assert abs(sum(tokens_by_source(got).values()) - 3000) <= 7 * 5
    assert len({(r.doc_id, r.source, r.mix.pass_number) for r in got}) == len(got)


def test_weights_add_up_and_empty_tables(spark):
    totals = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 0)], "source string, tokens long")
    rows = source_weights(spark, totals, 0.8, 100.0, None).collect()
    assert sum(r.weight for r in rows) == pytest.approx(1)
    even = spark.createDataFrame([("a", 10), ("b", 10)], "source string, tokens long")
    assert {(r.weight, r.repeats) for r in source_weights(spark, even, 0.9, 2.0, None).collect()} == {(0.5, 1.0)}
    assert mix_sources(spark, make_docs(spark).where(F.lit(False))).collect() == []

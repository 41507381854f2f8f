"""Embedding operators against brute force over small made-up vectors."""

import numpy as np
import pytest

from labelscope.llm.neighbours import embedding_neighbours, nearest_neighbours
from labelscope.llm.vector_dedup import embedding_near_duplicates, vector_near_duplicates

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def components(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {i: find(i) for i in ids}


def usable(v):
    return v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)


def links_by_force(rows, min_cosine):
    """Counts and components from all pairs of (id, vector, label)."""
    good = [(i, np.asarray(v, np.float32).astype(float), lab) for i, v, lab in rows if usable(v) and lab is not None]
    pairs = [
        (a, b)
        for x, (a, u, s) in enumerate(good)
        for b, v, t in good[:x]
        if s == t and len(u) == len(v) and u @ v / np.sqrt((u @ u) * (v @ v)) >= min_cosine
    ]
    count = {i: sum(i in p for p in pairs) for i, _, _ in rows}
    return count, components([i for i, _, _ in rows], pairs)


@pytest.fixture(scope="module")
def rows():
    """Groups of close, equal and chained vectors among random ones, and odd ones."""
    rng = np.random.default_rng(3)
    made = []
    for group in range(40):
        centre = rng.standard_normal(16)
        made += [(centre + rng.standard_normal(16) * 0.08 * (i % 3)).tolist() for i in range(8)]
    made += [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None] * 8, [float("inf")] * 16, [1.0, 2.0], [2.0, 4.0]]
    labels = [None if i % 37 == 5 else i // 16 % 3 for i in range(len(made))]
    return [(i * 5, v, lab) for i, (v, lab) in enumerate(zip(made, labels))]


def test_near_duplicates_equal_brute_force(spark, rows):
    df = spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA).repartition(5)
    got = {r.vec_id: r for r in vector_near_duplicates(spark, df).collect()}
    count, component = links_by_force(rows, 0.98)
    assert {i: r.n_links for i, r in got.items()} == count
    assert {i: r.component_id for i, r in got.items()} == component
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    assert max(count.values()) > 3


def test_near_duplicates_of_stored_embeddings(spark, sf001):
    stored = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    count, component = links_by_force([tuple(r) for r in stored], 0.98)
    got = embedding_near_duplicates(spark, sf001).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (count[i], component[i]) for i in count}


def test_a_bucket_larger_than_one_part_keeps_every_link(spark, monkeypatch):
    from labelscope.llm import vector_dedup

    cells = vector_dedup.bounded_cells
    monkeypatch.setattr(vector_dedup, "bounded_cells", lambda rows, bucket, id_col: cells(rows, bucket, id_col, part_rows=7))
    rng = np.random.default_rng(5)
    rows = [(i, (np.ones(8) + rng.standard_normal(8) * 0.01).tolist(), 1) for i in range(60)]
    got = vector_near_duplicates(spark, spark.createDataFrame([(*r, "") for r in rows], SCHEMA)).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(59, 0)}


def test_repeated_ids_and_empty_tables(spark):
    repeated = spark.createDataFrame([(1, [1.0, 0.0], 1, ""), (1, [1.0, 0.0], 1, ""), (None, [1.0, 0.0], 1, "")], SCHEMA)
    assert [tuple(r) for r in vector_near_duplicates(spark, repeated).collect()] == [(1, 0, 1, True)]
    assert nearest_neighbours(spark, repeated, repeated).collect() == []
    empty = repeated.where("false")
    assert vector_near_duplicates(spark, empty).collect() == []
    assert nearest_neighbours(spark, empty, empty).collect() == []


def nearest_by_force(rows, query_ids, k):
    good = [(i, np.asarray(v, np.float32).astype(float)) for i, v in rows if usable(v)]
    out = {}
    for q, u in good:
        if q in query_ids:
            scored = sorted((-float((u * v).sum()), i) for i, v in good if i != q and len(u) == len(v))
            out[q] = [(i, -s) for s, i in scored[:k]]
    return out


def check_nearest(got, want):
    lists = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        lists.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(lists[r.query_id])
    assert lists.keys() == {q for q, v in want.items() if v}
    for q, found in lists.items():
        assert [i for i, _ in found] == [i for i, _ in want[q]]
        assert np.allclose([s for _, s in found], [s for _, s in want[q]], rtol=0, atol=1e-12)


@pytest.mark.parametrize("blocks", [(4096, 16384), (7, 50)])
def test_neighbours_equal_brute_force(spark, rows, blocks):
    df = spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA).repartition(3)
    got = nearest_neighbours(spark, df, df.where("vec_id % 20 = 0"), 6, *blocks).collect()
    check_nearest(got, nearest_by_force([r[:2] for r in rows], {i for i, _, _ in rows if i % 20 == 0}, 6))


def test_neighbours_of_stored_embeddings(spark, sf001):
    stored = [tuple(r) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding").collect()]
    want = nearest_by_force(stored, {i for i, _ in stored if i % 20 == 0}, 20)
    check_nearest(embedding_neighbours(spark, sf001).collect(), want)

"""Nearest neighbours by inner product: int8 tiles with error bounds, float recomputation, heaps."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelscope.llm.tables import read_table, stored
from labelscope.llm.vectors import matrix, one_row_per_id, usable

STRIP_QUERIES = 256


def nearest_neighbours(
    spark: SparkSession,
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    query_block: int = 4096,
    vector_block: int = 16384,
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, its own row left out.

    Both tables have vec_id and embedding; other columns are ignored.  Returns ``query_id, rank`` (from 1),
    ``vec_id, score``, nearest first, ties to the smaller id; a query with fewer candidates gets them all.

    Queries and vectors are cut into blocks by a hash of their id, and each pair of blocks is one tile.
    In a tile, products of int8 codes give every inner product up to a bound on its rounding error.  Pairs
    whose upper bound reaches the k-th best so far are recomputed in double precision and kept in a heap for
    each query.  No pair that belongs to the result can be lost, so the result is exact.

    Vectors that are null, zero or hold null or non-finite components take no part, nor do rows without an id;
    of repeated ids the smallest vector counts.  Vectors meet only queries of their own length.
    """
    vectors, queries = (
        stored(
            spark,
            one_row_per_id(df.where(usable("embedding")), "vec_id", ["embedding"]).withColumn("dim", F.size("embedding")),
            name,
        )
        for df, name in ((vectors, "neighbour-vectors"), (queries, "neighbour-queries"))
    )
    n_vectors, n_queries = (max(1, -(-df.count() // block)) for df, block in ((vectors, vector_block), (queries, query_block)))

    def tiles(df: DataFrame, own: str, n_own: int, other: str, n_other: int, is_vector: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
        return df.select(
            "dim", F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int").alias(own), "vec_id", "embedding",
            F.lit(is_vector).alias("is_vector"), every.alias(other),
        )

    tile = ["dim", "query_part", "vector_part"]
    placed = tiles(queries, "query_part", n_queries, "vector_part", n_vectors, 0).unionByName(
        tiles(vectors, "vector_part", n_vectors, "query_part", n_queries, 1)
    )
    best = (
        placed.repartition(*tile)
        .sortWithinPartitions(*tile, "is_vector")
        .mapInArrow(_search(tile, k), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _search(tile: list[str], k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, block = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.column_stack([batch.column(c).to_numpy() for c in (*tile, "is_vector")])
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                if tuple(keys[start][:-1]) != key:
                    if block is not None:
                        yield from block.result()
                    key, block = tuple(keys[start][:-1]), _Block(k)
                rows = batch.slice(start, end - start)
                ids, values = rows.column("vec_id").to_numpy(), matrix(rows.column("embedding"))
                block.search(ids, values) if keys[start][-1] else block.add(ids, values)
        if block is not None:
            yield from block.result()

    return run


class _Block:
    """The queries of one tile with a heap each; candidates arrive in batches."""

    def __init__(self, k: int):
        self.k = k
        self.ids: list[np.ndarray] = []
        self.values: list[np.ndarray] = []
        self.heaps: list[list[tuple[float, int]]] = []

    def add(self, ids: np.ndarray, values: np.ndarray) -> None:
        self.ids.append(ids)
        self.values.append(values)
        self.heaps.extend([] for _ in ids)

    def search(self, ids: np.ndarray, values: np.ndarray) -> None:
        if not self.heaps:
            return
        if len(self.ids) > 1:
            self.ids, self.values = [np.concatenate(self.ids)], [np.concatenate(self.values)]
        query_ids, queries = self.ids[0], self.values[0]
        codes, scale, size, error = _quantised(values)
        for start in range(0, len(query_ids), STRIP_QUERIES):
            part = slice(start, start + STRIP_QUERIES)
            q_codes, q_scale, q_size, q_error = _quantised(queries[part])
            near = (q_codes @ codes.T).astype(np.float64) * q_scale[:, None] * scale[None, :]
            slack = q_size[:, None] * error[None, :] + q_error[:, None] * (size + error)[None, :]
            slack += 1e-9 * (q_size + q_error)[:, None] * (size + error)[None, :]
            own = query_ids[part, None] == ids[None, :]
            low = np.where(own, -np.inf, near - slack)
            floor = np.array([h[0][0] if len(h) == self.k else -np.inf for h in self.heaps[part]])
            if len(ids) > self.k:
                floor = np.maximum(floor, np.partition(low, -self.k, axis=1)[:, -self.k])
            rows, columns = np.nonzero((near + slack >= floor[:, None]) & ~own)
            for first in range(0, len(rows), 100_000):
                r, c = rows[first:first + 100_000], columns[first:first + 100_000]
                scores = (queries[start + r] * values[c]).sum(axis=1)
                for row, item in zip(r.tolist(), zip(scores.tolist(), (-ids[c]).tolist())):
                    heap = self.heaps[start + row]
                    if len(heap) < self.k:
                        heapq.heappush(heap, item)
                    elif item > heap[0]:
                        heapq.heapreplace(heap, item)

    def result(self) -> Iterator[pa.RecordBatch]:
        rows = [(q, -i, s) for q, heap in zip(np.concatenate(self.ids or [[]]), self.heaps) for s, i in heap]
        if rows:
            columns = zip(*rows)
            kinds = (pa.int64(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds)], names=["query_id", "vec_id", "score"]
            )


def _quantised(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Int8 codes, their scale, the length of the coded vector and the length of what rounding lost.

    The codes are held as floats: products of int8 values sum exactly there, in single precision up to
    1,000 components and in double precision beyond, and matrix products of floats are fast.
    """
    scale = np.abs(values).max(axis=1) / 127
    codes = np.rint(values / scale[:, None])
    coded = codes * scale[:, None]
    size, error = (np.sqrt((x * x).sum(axis=1)) for x in (coded, values - coded))
    return codes.astype(np.float32 if values.shape[1] <= 1000 else np.float64), scale, size, error


def embedding_neighbours(spark: SparkSession, folder: str, query_every: int = 20) -> DataFrame:
    """The 20 nearest vectors of every id divisible by ``query_every``, over all rows of the embeddings."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(spark, vectors, vectors.where(F.col("vec_id") % query_every == 0))

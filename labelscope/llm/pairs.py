"""Pair search inside buckets: bounded cells, linked rows and connected components.

Rows that share a bucket are compared with each other.  A bucket of any size is cut into
parts, and every pair of parts is one cell, so no task ever holds more than two parts.
Cells report one line for each linked row instead of one for each pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscope.llm.tables import stored

PART_ROWS = 2048
STRIP_ROWS = 128


def bounded_cells(rows: DataFrame, bucket: Sequence[str], id_col: str, part_rows: int = PART_ROWS) -> DataFrame:
    """Deal the rows of every bucket that holds two or more into cells of two parts at most.

    Adds ``part`` (the row's own part) and ``low``, ``high`` (the parts that meet in the cell).
    """
    sizes = rows.groupBy(*bucket).agg(F.count(F.lit(1)).alias("bucket_rows")).where("bucket_rows > 1")
    parts = F.ceil(F.col("bucket_rows") / F.lit(part_rows)).cast("long")
    return (
        rows.join(sizes, list(bucket))
        .withColumn("part", F.pmod(F.xxhash64(id_col), parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .withColumn("low", F.least("part", "other"))
        .withColumn("high", F.greatest("part", "other"))
        .drop("bucket_rows", "other")
    )


def over_cells(placed: DataFrame, bucket: Sequence[str], unpack: Callable, match: Callable, schema: str) -> DataFrame:
    """Run ``match`` on every cell.  ``unpack`` turns an Arrow batch into row-aligned numpy arrays,
    ``match`` takes those of one cell and returns columns for ``schema`` or None."""
    cell = [*bucket, "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        for arrays in _cells(batches, cell, unpack):
            columns = match(*arrays)
            if columns is not None:
                found.append(columns)
            if len(found) >= 2000:
                yield _batch(found, names)
                found = []
        if found:
            yield _batch(found, names)

    names = [field.split()[0] for field in schema.split(",")]
    # A fixed number of partitions: cells are small to ship but long to compare, so they must not be merged.
    n = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(n, *cell).sortWithinPartitions(*cell).mapInArrow(run, schema)


def _batch(found: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=names)


def _cells(batches: Iterator[pa.RecordBatch], cell: list[str], unpack: Callable) -> Iterator[tuple]:
    """The arrays of one cell after the other; a cell may span batches."""
    held: tuple | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in cell])
        arrays = (keys, *unpack(batch))
        if held is not None:
            arrays = tuple(np.concatenate(pair) for pair in zip(held, arrays))
        keys = arrays[0]
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1)]
        for start, end in zip(cuts, cuts[1:]):
            yield tuple(a[start:end] for a in arrays[1:])
        held = tuple(a[cuts[-1]:] for a in arrays)
    if held is not None:
        yield held[1:]


def link_rows(ids: np.ndarray, part: np.ndarray, weight: np.ndarray, links: Callable) -> tuple | None:
    """Links among the rows of one cell: (ids, summed weights of linked rows, smallest id reachable).

    ``links(start, end)`` gives the boolean matrix of rows start..end against all rows.  In a cell of
    two parts only pairs across the parts count, since each part also meets itself in its own cell.
    Rows without a link are left out.
    """
    n = len(ids)
    order = np.arange(n)
    across = part[0] != part[-1] or (part != part[0]).any()
    total, group = np.zeros(n), order.copy()
    linked = np.zeros(n, dtype=bool)
    for start in range(0, n, STRIP_ROWS):
        end = min(start + STRIP_ROWS, n)
        hit = links(start, end)
        hit &= order[None, :] > order[start:end, None]
        if across:
            hit &= part[None, :] != part[start:end, None]
        rows = np.flatnonzero(hit.any(axis=1))
        if not len(rows):
            continue
        counts = hit[rows].astype(np.float64)
        total[start + rows] += counts @ weight
        total += weight[start + rows] @ counts
        linked[start + rows] = True
        linked |= hit.any(axis=0)
        for row in rows:
            groups = np.append(group[hit[row]], group[start + row])
            if groups.min() != groups.max():
                joined = np.zeros(n, dtype=bool)
                joined[groups] = True
                group[joined[group]] = groups.min()
    if not linked.any():
        return None
    smallest = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(smallest, group, ids)
    return ids[linked], total[linked].astype(np.int64), smallest[group][linked]


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Smallest id reachable from every id that ``edges`` (a, b) names: rows (id, component).

    Alternates two star steps: each node hands its larger neighbours, then its smaller ones, to the
    smallest node it knows.  Every step is a grouped minimum and a join, and its edges are written to
    the shared folder, until a step changes nothing.
    """
    edges = (
        edges.where("a is not null and b is not null and a <> b")
        .select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent"))
        .distinct()
    )
    edges, state = stored(spark, edges, "components"), None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("child", "parent"))).first()
        if now == state or now[0] == 0:
            return edges.select(F.col("child").alias("id"), F.col("parent").alias("component")).unionByName(
                edges.select(F.col("parent").alias("id"), F.col("parent").alias("component")).distinct()
            )
        state = now
        known = edges.select(F.col("child").alias("parent"), F.col("parent").alias("near")).unionByName(
            edges.select("parent", F.col("parent").alias("near"))
        )
        large = edges.join(known.groupBy("parent").agg(F.min("near").alias("near")), "parent").select(
            "child", F.col("near").alias("parent")
        )
        nearest = large.groupBy("child").agg(F.min("parent").alias("near"))
        small = large.join(nearest, "child").select(
            F.explode(
                F.array(
                    F.struct(F.col("child"), F.col("near").alias("parent")),
                    F.struct(F.col("parent").alias("child"), F.col("near").alias("parent")),
                )
            ).alias("edge")
        )
        edges = stored(spark, small.select("edge.*").where("child <> parent").distinct(), "components")

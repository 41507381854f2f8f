"""Near-duplicate embeddings: random-hyperplane sign hashing, exact cosine check, connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscope.llm.pairs import bounded_cells, connected_components, link_rows, over_cells
from labelscope.llm.tables import read_table, stored
from labelscope.llm.vectors import matrix, one_row_per_id, usable

BUCKET = ["label", "dim", "hash_table", "code"]


def vector_near_duplicates(
    spark: SparkSession, vectors: DataFrame, min_cosine: float = 0.98, tables: int = 32, bits: int = 16, seed: int = 7
) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``min_cosine``.

    ``vectors`` has vec_id, label and embedding; other columns are ignored.  Returns one row for each id:
    ``vec_id, n_links`` (other vectors linked directly), ``component_id`` (smallest id reachable) and
    ``kept`` (the component's smallest id).

    Each of ``tables`` hash tables codes a vector by the side it takes of ``bits`` random hyperplanes; pairs
    that share a code are checked by cosine in double precision.  At a cosine of 0.98 two vectors share at
    least one of 32 16-bit codes with a chance of 0.999999.  A pair counts in the first table it shares only.
    Equal vectors are searched once and counted as often as they occur.

    A vector that is null, zero or holds null or non-finite components, or that has no label, links with
    nothing.  Rows without an id are left out; of repeated ids the smallest (label, embedding) stays.
    """
    rows = one_row_per_id(vectors, "vec_id", ["label", "embedding"])
    copy_key = F.sha2(F.concat_ws("|", F.col("label").cast("string"), F.col("embedding").cast("string")), 256)
    keyed = stored(
        spark,
        rows.withColumn("copy_key", F.when(usable("embedding") & F.col("label").isNotNull(), copy_key)),
        "vector-keys",
    )
    distinct = (
        keyed.where("copy_key is not null")
        .groupBy("copy_key")
        .agg(F.min(F.struct("vec_id", "label", "embedding")).alias("first"), F.count(F.lit(1)).alias("copies"))
        .select("copy_key", "first.*", "copies", F.size("first.embedding").alias("dim"))
    )
    coded = stored(spark, _with_codes(distinct, tables, bits, seed), "vector-codes")
    slots = coded.select("vec_id", "label", "dim", F.posexplode("codes").alias("hash_table", "code"))
    placed = bounded_cells(slots, BUCKET, "vec_id").join(
        coded.select("vec_id", "embedding", "copies", "codes"), "vec_id"
    )
    found = stored(
        spark, over_cells(placed, BUCKET, _unpack, _matcher(min_cosine), "id long, links long, root long"), "vector-links"
    )
    components = connected_components(spark, found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = (
        coded.select("copy_key", F.col("vec_id").alias("id"), "copies")
        .join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(components, "id", "left")
        .select(
            "copy_key",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "vec_id")
    return keyed.join(classes, "copy_key", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def _with_codes(vectors: DataFrame, tables: int, bits: int, seed: int) -> DataFrame:
    """Add ``codes``: for each hash table the signs of ``bits`` projections, as one integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        powers = 1 << np.arange(bits)
        for batch in batches:
            codes = np.zeros((batch.num_rows, tables), dtype=np.int32)
            dims = batch.column("dim").to_numpy()
            for dim in np.unique(dims):
                if dim not in planes:
                    planes[dim] = np.random.default_rng([seed, dim]).standard_normal((dim, tables * bits))
                rows = np.flatnonzero(dims == dim)
                values = matrix(batch.column("embedding").take(pa.array(rows)))
                codes[rows] = ((values @ planes[dim]) >= 0).reshape(len(rows), tables, bits) @ powers
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(0, codes.size + 1, tables, dtype=np.int32)), pa.array(codes.reshape(-1))
            )
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "codes"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema.fields)
    return vectors.mapInArrow(run, f"{schema}, codes array<int>")


def _unpack(batch: pa.RecordBatch) -> tuple:
    """Row-aligned arrays; vectors stay lists until a cell is known, since their lengths may differ."""
    offsets = batch.column("embedding").offsets.to_numpy()
    flat = batch.column("embedding").values.to_numpy(zero_copy_only=False)
    vectors = np.empty(batch.num_rows, dtype=object)
    for i in range(batch.num_rows):
        vectors[i] = flat[offsets[i]:offsets[i + 1]]
    numbers = (batch.column(c).to_numpy() for c in ("vec_id", "part", "copies", "hash_table"))
    return (*numbers, matrix(batch.column("codes"), np.int32), vectors)


def _matcher(min_cosine: float):
    def match(ids, part, copies, hash_table, codes, vectors):
        values = np.stack(vectors).astype(np.float64)
        unit = values / np.sqrt((values * values).sum(axis=1))[:, None]

        def links(start: int, end: int) -> np.ndarray:
            hit = unit[start:end] @ unit.T >= min_cosine
            for earlier in range(hash_table[0]):
                if not hit.any():
                    break
                hit &= codes[start:end, earlier, None] != codes[None, :, earlier]
            return hit

        return link_rows(ids, part, copies.astype(np.float64), links)

    return match


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups among all rows of the folder's embeddings."""
    return vector_near_duplicates(spark, read_table(spark, folder, "embeddings"))

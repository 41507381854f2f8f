"""SimHash near-duplicates: word-shingle fingerprints, pivot distance tables, connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelscope.llm.pairs import bounded_cells, connected_components, link_rows, over_cells
from labelscope.llm.tables import free_name, read_table, stored

BITS = 64
HASH_SEED = 42
HASH_CHUNK = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of a UTF-8 text.

    A-Z are lower-cased and words end at ASCII white space.  Every run of ``shingle_words`` words (the whole
    text, if it is shorter) is hashed with XXH64; a bit is set if more than half of the hashes set it.
    A text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n = len(words) - width + 1
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, n, HASH_CHUNK):
        end = min(start + HASH_CHUNK, n)
        runs = zip(*(words[start + i:end + i] for i in range(width)))
        hashes = np.fromiter((digest(b" ".join(run), HASH_SEED) for run in runs), dtype="<u8", count=end - start)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long, the 64 bits as two's complement) of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(t.as_py() or b"", shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, fingerprint long"
    )


def simhash_near_duplicates(
    spark: SparkSession, docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, pivots: int = 24, seed: int = 11
) -> DataFrame:
    """Link documents whose fingerprints differ in at most ``max_bits`` bits.

    ``docs`` has doc_id and text; other columns are ignored.  Returns one row for each row of ``docs``:
    ``doc_id, fingerprint`` (16 hex digits) and ``component_id`` (smallest doc_id reachable over links).

    Equal fingerprints are searched once.  The 64 bits are cut into ``max_bits + 1`` blocks; fingerprints
    within reach agree on a block, so only those that share one meet.  For each fingerprint its distances
    to ``pivots`` reference fingerprints are known.  By the triangle inequality two fingerprints differ in at
    least as many bits as any of these distances does, so most pairs fall there; the rest are verified bit
    by bit.  No link is lost.

    A null text counts as empty.  A row without a doc_id gets its group's component but never names it.
    """
    codes = stored(spark, fingerprints(docs, shingle_words), "fingerprints")
    distinct = codes.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    edges = [0, *(BITS * (i + 1) // (max_bits + 1) for i in range(max_bits + 1))]
    blocks = [
        F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1)) if high - low < BITS else F.col("fingerprint")
        for low, high in zip(edges, edges[1:])
    ]
    slots = distinct.where("id is not null").select(
        "id", "fingerprint", F.posexplode(F.array(*blocks)).alias("block", "value")
    )
    bucket = ["block", "value"]
    found = over_cells(
        bounded_cells(slots, bucket, "id"), bucket, _unpack, _matcher(max_bits, pivots, seed), "id long, links long, root long"
    )
    components = connected_components(spark, found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = distinct.join(components, "id", "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return codes.join(classes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def _unpack(batch: pa.RecordBatch) -> tuple:
    return tuple(batch.column(c).to_numpy() for c in ("id", "part", "fingerprint"))


def _matcher(max_bits: int, pivots: int, seed: int):
    references = np.random.default_rng(seed).integers(0, 2**64, size=pivots, dtype=np.uint64)

    def match(ids, part, codes):
        codes = codes.view(np.uint64)
        distances = np.bitwise_count(codes[:, None] ^ references[None, :]).astype(np.int8)

        def links(start: int, end: int) -> np.ndarray:
            near = np.ones((end - start, len(ids)), dtype=bool)
            for pivot in distances.T:
                near &= np.abs(pivot[start:end, None] - pivot[None, :]) <= max_bits
            rows, columns = np.nonzero(near)
            near[rows, columns] = np.bitwise_count(codes[start + rows] ^ codes[columns]) <= max_bits
            return near

        return link_rows(ids, part, np.ones(len(ids)), links)

    return match


def keep_one_per_group(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document left of each near-duplicate group: the one with the smallest doc_id.

    All columns stay as they are.  Of rows that repeat a doc_id one stays; rows without a doc_id all stay.
    """
    groups = simhash_near_duplicates(spark, docs, **options)
    keepers = stored(spark, groups.where("doc_id = component_id").select("doc_id").distinct(), "group-keepers")
    copy = free_name(docs, "copy_number")
    named = (
        docs.join(keepers, "doc_id", "left_semi")
        .withColumn(copy, F.row_number().over(Window.partitionBy("doc_id").orderBy(F.col("text").asc_nulls_last())))
        .where(F.col(copy) == 1)
        .drop(copy)
    )
    return named.select(*docs.columns).unionByName(docs.where("doc_id is null"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups among all documents of the folder."""
    return simhash_near_duplicates(spark, read_table(spark, folder, "documents"))

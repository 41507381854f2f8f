"""Packing tokenised documents into fixed-length sequences: dominance reduction, then best fit.

Item lengths are whole numbers up to the capacity, so the packing is decided on the number of items
of each length.  That table has at most ``capacity`` rows however many documents there are; the
documents are then dealt to the planned places in parallel.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelscope.llm.tables import read_table, stored

CAPACITY = 2048
END_OF_DOCUMENT = 0
RANK_SHARDS = 64

# How the byte-level vocabulary splits a text into words before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# White space as the tokenizer sees it, in runs longer than its pattern can look past.
LONG_RUN = 100_000
LONG_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_RUN)


class ByteTokenizer:
    """The tokenizer of a rank file (base64 token and rank per line).  Special tokens in a text are ordinary text."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.words, self.blanks = (
            tiktoken.Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
            for pattern in (SPLIT_PATTERN, r"\s+")
        )

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text.  Very long runs of white space are one word each, but for a last blank that
        belongs to what follows; they are encoded apart, since the split pattern would overflow on them."""
        ids: list[int] = []
        at = 0
        for run in LONG_BLANKS.finditer(text) if len(text) >= LONG_RUN else ():
            end = run.end() if run.end() == len(text) else run.end() - 1
            ids += self.words.encode_ordinary(text[at:run.start()]) + self.blanks.encode_ordinary(text[run.start():end])
            at = end
        return ids + self.words.encode_ordinary(text[at:])


def pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise whole texts, end each with id 0, and cut what is longer than ``capacity``.

    Only a document's first piece may be shorter than ``capacity``.  Returns ``doc_id, piece, start, length,
    ids_crc32``; the checksum covers the piece's ids as little-endian unsigned 32-bit numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(tokenizer_path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*tokenizer.encode(text.as_py() or ""), END_OF_DOCUMENT], dtype="<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                rows += [
                    (doc_id, i, start, end - start, zlib.crc32(ids[start:end].tobytes()))
                    for i, (start, end) in enumerate(zip(cuts, cuts[1:]))
                ]
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


@dataclass
class Bins:
    """``count`` sequences of equal content: (length, how many of it) in order, with ``room`` left."""

    count: int
    room: int
    items: tuple[tuple[int, int], ...]


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> list[Bins]:
    """Pack ``counts`` (items by length) into few sequences.

    Reduction: take the longest item.  If nothing fits beside it, or its longest partner fills the sequence,
    or no two of the shortest items fit beside it together, then the item with its longest partner dominates
    every other sequence that could hold the item: some best packing contains it.  Such sequences are fixed,
    the instance shrinks, and the next longest item is tried.  What remains is packed by best fit, longest
    items first: each goes where it leaves the least room.
    """
    left = {size: n for size, n in counts.items() if n}
    fixed: list[Bins] = []
    before = None
    while before != len(fixed):
        before = len(fixed)
        for size in sorted(left, reverse=True):
            while left[size] and (found := _dominating(left, size, capacity)):
                for length, each in found.items:
                    left[length] -= each * found.count
                fixed.append(found)
    return fixed + _best_fit({s: n for s, n in left.items() if n}, capacity)


def _dominating(left: dict[int, int], size: int, capacity: int) -> Bins | None:
    """The sequences that hold items of length ``size`` in some best packing of ``left``, if a rule names them.

    Using them up only removes partners, so the rule holds for as many as there are.
    """
    room = capacity - size
    partners = {s: n - (s == size) for s, n in left.items() if s <= room and n > (s == size)}
    if not partners:
        return Bins(left[size], room, ((size, 1),))
    best, least = max(partners), min(partners)
    second = least if partners[least] > 1 else min((s for s in partners if s > least), default=capacity)
    if best < room and least + second <= room:
        return None
    if best == size:
        return Bins(left[size] // 2, room - best, ((size, 2),))
    return Bins(min(left[size], left[best]), room - best, ((size, 1), (best, 1)))


def _best_fit(counts: dict[int, int], capacity: int) -> list[Bins]:
    """Best fit by decreasing length; sequences of equal content are handled together."""
    by_room: dict[int, list[Bins]] = defaultdict(list)
    for size in sorted(counts, reverse=True):
        n = counts[size]
        while n:
            room = min((r for r, bins in by_room.items() if r >= size and bins), default=None)
            if room is None:
                bins = Bins(-(-n // (capacity // size)), capacity, ())
            else:
                bins = by_room[room].pop()
            each = min(bins.room // size, n)
            used = min(bins.count, n // each)
            if used < bins.count:
                by_room[bins.room].append(Bins(bins.count - used, bins.room, bins.items)) if bins.items else None
            filled = Bins(used, bins.room - each * size, (*bins.items, (size, each)))
            by_room[filled.room].append(filled)
            n -= used * each
    return [b for bins in by_room.values() for b in bins]


def _places(plan: list[Bins]) -> dict[str, np.ndarray]:
    """The plan as runs of places: the items of one length, by rank, go through the runs of that length."""
    runs, sequence, ranks = [], 0, defaultdict(int)
    for bins in plan:
        offset = 0
        for size, each in bins.items:
            runs.append((size, ranks[size], each, sequence, offset))
            ranks[size] += each * bins.count
            offset += size * each
        sequence += bins.count
    table = np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)
    return dict(zip(("size", "rank", "each", "sequence", "offset"), table.T))


def ranked_by_length(items: DataFrame) -> DataFrame:
    """Add ``rank``: the place of each item, from 0, among those of its length.

    Each length is dealt to ``RANK_SHARDS`` shards that are numbered apart, so a very common length does not
    meet in one task.
    """
    sharded = items.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(RANK_SHARDS)).cast("int"))
    before = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sharded.groupBy("length", "shard")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("length", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    )
    own = Window.partitionBy("length", "shard").orderBy("doc_id", "piece", "ids_crc32")
    return (
        sharded.withColumn("place", F.row_number().over(own))
        .join(offsets, ["length", "shard"])
        .withColumn("rank", F.col("before") + F.col("place") - 1)
        .drop("shard", "place", "before")
    )


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as the plan finds.

    ``docs`` has doc_id and text; other columns are ignored.  Returns the columns of :func:`pieces` with
    ``sequence_id`` and ``offset`` (the piece's place in its sequence, gapless from 0).  A null or empty text
    is one token long.  Repeated rows, and rows without a doc_id, are packed like any other.
    """
    cut = stored(spark, pieces(docs, tokenizer_path, capacity), "pieces")
    counts = {r["length"]: r["n"] for r in cut.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = _places(plan_packing(counts, capacity))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = places["rank"].max(initial=0) + 1
        starts = places["size"] * span + places["rank"]
        for batch in batches:
            size, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(starts, size * span + np.minimum(rank, span - 1), side="right") - 1
            row, place = np.divmod(rank - places["rank"][at], places["each"][at])
            sequence, offset = places["sequence"][at] + row, places["offset"][at] + place * size
            kept = [batch.column(c) for c in names[:-2]]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)], names=names)

    names = [*cut.columns, "sequence_id", "offset"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in cut.schema.fields)
    return ranked_by_length(cut).mapInArrow(run, f"{schema}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """All documents of the folder, packed into sequences of 2,048 tokens.

    ``tokenizer_folder`` holds ``byte_bpe_50k.tiktoken``; it defaults to the environment's TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(spark, read_table(spark, folder, "documents"), path)

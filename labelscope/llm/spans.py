"""Spans of pattern matches as column expressions: positions in code points, end exclusive."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,kind:string,value:string>"
SPANS = f"array<{SPAN}>"

# Folding a list copies what it has gathered at every step, and cutting a text counts characters from its start.
# Both are done in pieces of these sizes, so that texts with very many spans take no quadratic time.
BATCH_SPANS = 256
CHUNK_CHARS = 1 << 14


def no_spans() -> Column:
    return F.array().cast(SPANS)


def make_span(start: Column, end: Column, kind: str, value: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), value.alias("value"))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def in_batches(items: Column) -> Column:
    return F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(items) - 1, F.lit(0)), F.lit(BATCH_SPANS)),
        lambda first: F.slice(items, first + 1, BATCH_SPANS),
    )


def match_spans(text: Column, pattern: str, kind: str, keep: Callable[[Column], Column] | None = None) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` for which ``keep`` (match text) holds.

    The pieces between matches and the matches themselves alternate, so their lengths add up to positions:
    first within each batch of pieces, then from batch to batch.
    """

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["gap"])
        end = begin + F.length(piece["match"])
        kept = piece["match"].isNotNull() & (keep(piece["match"]) if keep else F.lit(True))
        new = F.when(kept, F.array(make_span(begin, end, kind, piece["match"]))).otherwise(no_spans())
        return F.struct(F.coalesce(end, begin).alias("at"), F.concat(state["found"], new).alias("found"))

    def join(state: Column, batch: Column) -> Column:
        moved = F.transform(
            batch["found"], lambda s: make_span(s["start"] + state["at"], s["end"] + state["at"], kind, s["value"])
        )
        return F.struct((state["at"] + batch["at"]).alias("at"), F.concat(state["found"], F.array(moved)).alias("found"))

    def positions(pieces: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), no_spans().alias("found"))
        whole = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("found"))
        batches = F.transform(in_batches(pieces), lambda batch: F.aggregate(batch, start, step))
        return F.flatten(F.aggregate(batches, whole, join)["found"])

    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match")
    )
    return F.when(text.rlike(pattern), bound(pieces, positions)).otherwise(no_spans())


def surroundings(text: Column, spans: Column, reach: int) -> Column:
    """For each span ``window``, the text from ``reach`` characters before to as many after it, and ``at``, where that
    begins.  Positions count from a blank that is put before the text; another follows it."""

    def cut(padded: Column, chunks: Column) -> Column:
        def window(s: Column) -> Column:
            at, length = F.greatest(s["start"] - reach, F.lit(0)), s["end"] - s["start"] + 2 * reach
            chunk = F.get(chunks, F.floor(at / CHUNK_CHARS).cast("int"))
            near = F.when(length <= CHUNK_CHARS, F.substring(chunk, at % CHUNK_CHARS + 1, length))
            return F.struct(at.alias("at"), near.otherwise(F.substring(padded, at + 1, length)).alias("window"))

        return F.transform(spans, window)

    def chunks(padded: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.length(padded), F.lit(CHUNK_CHARS))
        return F.transform(firsts, lambda first: F.substring(padded, first, F.lit(2 * CHUNK_CHARS)))

    windows = bound(F.concat(F.lit(" "), text, F.lit(" ")), lambda padded: bound(chunks(padded), lambda c: cut(padded, c)))
    return F.when(F.size(spans) > 0, windows).otherwise(F.array().cast("array<struct<at:int,window:string>>"))


def in_order(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort by start, then by the place of the kind in ``kinds``, then by end."""
    rank = F.create_map(*(F.lit(x) for i, kind in enumerate(kinds) for x in (kind, i)))
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("a"), rank[s["kind"]].alias("b"), s["end"].alias("c"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda s: s["span"])


def written(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def replaced(text: Column, spans: Column, mark: Callable[[Column], Column]) -> Column:
    """``text`` with every span, in order of start, replaced by ``mark(span)``; overlapping spans share one mark."""

    def rewritten(batch: Column, base: Column, part: Column) -> Column:
        """``part``, the text from ``base`` to the last end in the batch, with the batch's spans replaced."""

        def step(state: Column, span: Column) -> Column:
            begin = span["start"] - base
            before = F.substring(part, state["at"] + 1, begin - state["at"])
            return F.struct(
                F.greatest(state["at"], span["end"] - base).alias("at"),
                F.when(begin >= state["at"], F.concat(state["out"], before, mark(span))).otherwise(state["out"]).alias("out"),
            )

        return F.aggregate(batch, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step)["out"]

    def join(state: Column, batch: Column) -> Column:
        end = F.greatest(state["at"], F.array_max(F.transform(batch, lambda s: s["end"])))
        part = F.substring(text, state["at"] + 1, end - state["at"])
        new = bound(part, lambda p: rewritten(batch, state["at"], p))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(new)).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    whole = lambda s: F.concat(F.array_join(s["out"], ""), F.substring(text, s["at"] + 1, F.length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(in_batches(spans), start, join, whole))

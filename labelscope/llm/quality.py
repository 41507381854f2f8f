"""Document quality: boosted trees over statistics of the whole text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscope.llm.boosting import BoostedTrees, fit
from labelscope.llm.tables import free_name, read_table

# Byte classes: 0 other ASCII, 1 lower case, 2 upper case, 3 digit, 4 blank, 5 line end, 6 sentence mark, 7 beyond ASCII.
BYTE_CLASS = np.zeros(256, dtype=np.uint8)
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n", b".,;:?"), 1):
    BYTE_CLASS[list(_bytes)] = _kind
BYTE_CLASS[128:] = 7


def text_statistics(text: bytes) -> list[float]:
    """Length, character mix, word shape and repetition of one whole UTF-8 text."""
    codes = np.frombuffer(text, dtype=np.uint8)
    classes = BYTE_CLASS[codes]
    share = np.bincount(classes, minlength=8) / max(1, len(codes))
    words, lines = text.lower().split(), [line for line in text.split(b"\n") if line.strip()]
    n = max(1, len(words))
    counts = Counter(words)
    pairs = len(set(zip(words, words[1:])))
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    marks = classes == 0
    return [
        np.log1p(len(codes)), np.log1p(len(words)), *share,
        lengths.mean() if len(words) else 0.0, lengths.std() if len(words) else 0.0, float(lengths.max(initial=0)),
        len(counts) / n, max(counts.values(), default=0) / n, sum(c == 1 for c in counts.values()) / n,
        pairs / max(1, len(words) - 1), len(set(lines)) / max(1, len(lines)), n / max(1, len(lines)),
        float((marks[1:] & (codes[1:] == codes[:-1])).sum()) / n,
        sum(w.isalpha() or w[:-1].isalpha() for w in words) / n,
    ]


N_STATISTICS = len(text_statistics(b""))


def _statistics(texts: pa.Array) -> np.ndarray:
    return np.array([text_statistics(t.as_py() or b"") for t in texts]).reshape(-1, N_STATISTICS)


def is_held_out(doc_id: str | Column = "doc_id") -> Column:
    """True for the third of the ids that training never sees: crc32 of the id as text, modulo 3, is 1."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 50_000) -> BoostedTrees:
    """Learn ``labels.quality`` (0 or 1) from the texts of documents that are not held out.

    At most ``max_rows`` labelled documents are used, those with the smallest hash of their id; only their
    statistics reach the driver.  Other label values are ignored; a repeated id counts with its lower label.
    """
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out())
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _statistics(batch.column(2))
            flat = pa.ListArray.from_arrays(
                pa.array(np.arange(0, values.size + 1, N_STATISTICS, dtype=np.int32)), pa.array(values.reshape(-1))
            )
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), flat], names=["doc_id", "quality", "stats"])

    # The chosen rows are max_rows at most, so they may be sent to every executor.
    rows = (
        docs.select("doc_id", F.col("text").cast("binary").alias("text"))
        .join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text")
        .mapInArrow(run, "doc_id long, quality int, stats array<double>").toArrow().sort_by("doc_id")
    )
    stats = rows.column("stats").combine_chunks()
    flat = stats.values.to_numpy() if rows.num_rows else np.zeros(0)
    return fit(flat.reshape(-1, N_STATISTICS), rows.column("quality").to_numpy().astype(float))


def quality_score(model: BoostedTrees, text: str = "text") -> Column:
    """Score from 0 to 1 of each whole text, higher for better ones; a null text counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(_statistics(texts)))

    return score(F.col(text).cast("binary"))


def score_documents(docs: DataFrame, labels: DataFrame, max_rows: int = 50_000) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``; predicted is 1 from a score of 0.5.

    Without any usable label every score is 0.5.  Labels and other columns of ``docs`` are no inputs.
    """
    model = fit_quality(docs, labels, max_rows)
    return docs.select(F.col("doc_id"), is_held_out().alias("held_out"), quality_score(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame, max_rows: int = 50_000) -> DataFrame:
    """The rows of ``docs`` whose text scores 0.5 or more, with their columns as they are."""
    score = free_name(docs, "quality_score")
    scored = docs.withColumn(score, quality_score(fit_quality(docs, labels, max_rows)))
    return scored.where(F.col(score) >= 0.5).drop(score)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents of the folder, learned from its labels."""
    return score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))

"""Spelling variants: words one edit apart, found over a reduced alphabet, and the form each of them goes back to."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscope.llm.tables import read_table, stored

LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 5
MIN_COUNT = 3
FORM_RATIO = 2
# One run in so many loses a letter, so that a corpus of clean texts holds misspellings with known answers.
DAMAGE = 97

SYMBOLS = 8
# Reduced words are numbers: the sum of value(symbol) * BASE^position, modulo 2^64.  BASE is odd and has an inverse.
BASE = 0x9E3779B97F4A7C15
VALUES = np.random.default_rng(11).integers(1, 1 << 63, SYMBOLS, dtype=np.uint64)
# Neighbours made at once.
CHUNK = 1 << 20


def damaged_runs(docs: DataFrame) -> DataFrame:
    """``word``: the letter runs of every text that can give a word, a few of them with one letter taken out.

    Only A-Z are lower-cased.  Which runs lose a letter, and which letter, follows from a checksum of doc_id and run.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{MIN_LENGTH},}}+"), F.lit(0))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    # The built-in lower-casing is faster, but right only where no other capital letter can occur.
    lower = lambda run: F.when(run.rlike(r"[À-Þ]"), F.translate(run, capitals, capitals.lower())).otherwise(F.lower(run))
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    found = docs.select(doc_id.alias("doc_id"), F.explode(runs).alias("run")).select("doc_id", lower(F.col("run")).alias("run"))
    found = found.select("run", F.crc32(F.concat("doc_id", F.lit(":"), "run")).alias("h"))
    at = (F.col("h") % F.length("run")).cast("int")
    cut = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    return found.select(F.when(F.col("h") % DAMAGE == 0, cut).otherwise(F.col("run")).alias("word"))


def reduced(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The words with their letters hashed to symbols: (places in ``words``, symbols), words of one length at a time."""
    texts = words.to_pylist()
    lengths = np.array([len(t) for t in texts])
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        rows = max(1, CHUNK // (int(length) * 2 * SYMBOLS))
        for start in range(0, len(places), rows):
            some = places[start:start + rows]
            points = np.frombuffer("".join(texts[i] for i in some).encode("utf-32-le"), dtype="<u4")
            yield some, (points % SYMBOLS).reshape(len(some), length)


def prefix_sums(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(BASE^0 .. BASE^length, the numbers of each word's beginnings of 0 .. length symbols)."""
    powers = np.ones(symbols.shape[1] + 1, dtype=np.uint64)
    np.multiply.accumulate(np.full(symbols.shape[1], BASE, dtype=np.uint64), out=powers[1:])
    sums = np.zeros((len(symbols), len(powers)), dtype=np.uint64)
    np.cumsum(VALUES[symbols] * powers[:-1], axis=1, out=sums[:, 1:])
    return powers, sums


def neighbourhood(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row of ``symbols``, number) of every different word of symbols that one deletion or one replacement by a higher
    symbol makes, and of the word itself.

    Insertions and replacements by a lower symbol undo these edits.  Over all words, both ends of an edit would name
    the same pairs, so one of them does.
    """
    powers, sums = prefix_sums(symbols)
    row = np.arange(len(symbols))
    whole, inverse = sums[:, -1:], np.uint64(pow(BASE, -1, 1 << 64))
    found = [(row, whole[:, 0])]
    # In a run of equal symbols it does not matter which one goes: take the last.
    last = np.ones(symbols.shape, dtype=bool)
    last[:, :-1] = symbols[:, 1:] != symbols[:, :-1]
    shorter = sums[:, :-1] + (whole - sums[:, 1:]) * inverse
    found.append((np.nonzero(last)[0], shorter[last]))
    for symbol in range(1, SYMBOLS):
        lower = symbols < symbol
        replaced = whole + (VALUES[symbol] - VALUES[symbols]) * powers[:-1]
        found.append((np.nonzero(lower)[0], replaced[lower]))
    return np.concatenate([r for r, _ in found]), np.concatenate([k for _, k in found])


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n`` for every two words of ``words`` (id, word, n) that are exactly one edit apart, both ways.

    Letters are hashed to ``SYMBOLS`` symbols.  Words one edit apart are then at most one edit apart, so joining the
    neighbourhoods of all words with the reduced vocabulary misses none; the edit distance of the words decides.
    The many neighbours carry the word's id only, as words can be of any length.
    """

    def reduced_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, symbols in reduced(batch.column("word")):
                yield with_keys(batch, places, prefix_sums(symbols)[1][:, -1], np.zeros(len(places), bool))

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, symbols in reduced(batch.column("word")):
                rows, keys = neighbourhood(symbols)
                yield with_keys(batch, places[rows], keys, np.arange(len(rows)) < len(symbols))

    def with_keys(batch: pa.RecordBatch, places: np.ndarray, keys: np.ndarray, own: np.ndarray) -> pa.RecordBatch:
        columns = [batch.column("id").take(pa.array(places)), pa.array(keys.view(np.int64)), pa.array(own)]
        return pa.RecordBatch.from_arrays(columns, names=["id", "key", "own"])

    some, schema = words.select("id", "word"), "id long, key long, own boolean"
    reduced_vocabulary = some.mapInArrow(reduced_words, schema).select("key", F.col("id").alias("near_id"))
    pairs = some.mapInArrow(neighbours, schema).join(reduced_vocabulary, "key").where("not own or id < near_id")
    near = words.select(F.col("id").alias("near_id"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    both = pairs.select("id", "near_id").join(words, "id").join(near, "near_id").where(F.levenshtein("word", "near", 1) == 1)
    ways = F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )
    return both.select(F.inline(ways))


def last_forms(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """``word, root`` for every word of ``forms`` (word, form): where following forms from word to word ends.

    Each pass looks up the word reached so far, and so doubles the number of forms followed.  A form occurs at least
    twice as often as its word, so there are no circles and few passes.
    """
    reached = stored(spark, forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        moved = stored(spark, moved, "spelling-roots")
        if moved.where("moved").isEmpty():
            return reached
        reached = moved.drop("moved")


def spelling_variants(spark: SparkSession, docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """The words of ``docs`` (doc_id, text) with the form each is a variant of: ``word, form, root, n, n_near, form_n``.

    Words are runs of letters (see :func:`damaged_runs`) of five or more characters that occur ``min_count`` times.
    Two are near if one inserted, deleted or replaced character turns one into the other; ``n_near`` counts a word's
    near words.  Its ``form`` is the most frequent of them (of equals the first in code-point order), if that occurs
    at least twice as often; else it is null, like ``form_n``, the form's count.  ``root`` is the last form reached by
    going from form to form, or the word itself.

    Null and empty texts have no words; repeated rows count again; a null doc_id is taken as the empty string.
    Without words the result is empty.  Other columns are ignored.
    """
    words = damaged_runs(docs).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = words.where((F.length("word") >= MIN_LENGTH) & (F.col("n") >= min_count))
    words = stored(spark, words.withColumn("id", F.monotonically_increasing_id()), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = -F.col("best.rank") >= FORM_RATIO * F.col("n")
    near = stored(
        spark,
        near.select("word", "n_near", F.when(is_form, F.col("best.form")).alias("form"), F.when(is_form, -F.col("best.rank")).alias("form_n")),
        "spelling-forms",
    )
    roots = last_forms(spark, near.where("form is not null"))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n"
    )


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """The spelling variants in all documents of the folder."""
    return spelling_variants(spark, read_table(spark, folder, "documents"))

"""Text expressions: whitespace cleaning, lengths, word tokens and term counts."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelscope.spec import TOKEN_PATTERN, WHITESPACE_CLASS


def clean_whitespace(text: Column) -> Column:
    """Collapse each whitespace run to one space and trim; case and punctuation stay."""
    return F.trim(F.regexp_replace(text, F.lit(WHITESPACE_CLASS + "+"), F.lit(" ")))


def code_points(text: Column) -> Column:
    """Number of Unicode code points (an emoji counts once)."""
    return F.char_length(text)


def word_count(clean_text: Column) -> Column:
    """Number of maximal runs of non-space characters; 0 for empty text."""
    return F.regexp_count(clean_text, F.lit("[^ ]+"))


def tokens(clean_text: Column) -> Column:
    """Lower-cased word tokens: runs of two or more letters, digits or underscores."""
    return F.regexp_extract_all(F.lower(clean_text), F.lit(TOKEN_PATTERN), 0)


ASCII_TOKENS = re.compile("[a-z0-9_]{2,}")


def token_source(clean_text: Column) -> Column:
    """A text in the form that ``split_tokens`` takes, without line breaks.

    ASCII text is only lower-cased, as Python finds its tokens much faster than a Spark expression; any other
    text becomes its tokens, joined by blanks.
    """
    plain = F.replace(F.lower(clean_text), F.lit("\n"), F.lit(" "))
    is_ascii = F.octet_length(clean_text) == F.char_length(clean_text)
    return F.when(is_ascii, plain).otherwise(F.array_join(tokens(clean_text), " "))


def split_tokens(source: str) -> list[str]:
    """The ``tokens`` of a text, from its ``token_source``."""
    return ASCII_TOKENS.findall(source) if source.isascii() else source.split(" ")


def unigrams_and_bigrams(toks: Column) -> Column:
    """The tokens followed by every pair of adjacent tokens joined by one space.

    The token array is bound once as a lambda variable, so it is computed once per row.
    """
    def expand(t: Column) -> Column:
        n = F.greatest(F.size(t) - 1, F.lit(0))
        bigrams = F.zip_with(F.slice(t, 1, n), F.slice(t, 2, n), lambda a, b: F.concat(a, F.lit(" "), b))
        return F.concat(t, bigrams)

    return F.element_at(F.transform(F.array(toks), expand), 1)


def terms(clean_text: Column) -> Column:
    """Word unigrams and bigrams of a cleaned text, in text order."""
    return unigrams_and_bigrams(tokens(clean_text))


# Run starts and lengths of a sorted array ``s``: one struct(term, n) per distinct value.
_RUNS = (
    "transform(array(CASE WHEN size(s) = 0 THEN array() ELSE filter(sequence(0, size(s) - 1), "
    "i -> CASE WHEN i = 0 THEN true ELSE s[i] != s[i - 1] END) END), st -> "
    "transform(st, (p, j) -> named_struct('term', s[p], 'n', "
    "CAST((CASE WHEN j + 1 < size(st) THEN st[j + 1] ELSE size(s) END) - p AS BIGINT))))[0]"
)


def with_term_counts(df: DataFrame, terms_col: str, out: str) -> DataFrame:
    """Add ``out``: array<struct<term, n>> with each distinct term of ``terms_col`` and its count.

    Counting happens inside the row (sort, then run lengths), so no shuffle is needed.
    The sorted array and the run starts are bound as lambda variables, so each is
    computed once per row however the optimizer merges projections.
    """
    return df.withColumn(out, F.expr(f"transform(array(sort_array(`{terms_col}`)), s -> {_RUNS})[0]"))

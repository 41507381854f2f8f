"""Hashes of keys and rows: the same in every run and partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unit_hash(key: Column, prefix: str) -> Column:
    """First 8 hex digits of md5(prefix || ':' || key) as an integer, divided by 2^32."""
    digest = F.md5(F.concat(F.lit(f"{prefix}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def row_digest(df: DataFrame) -> Column:
    """SHA-256 over all columns of a row of plain values and lists of them: equal for equal rows only, nulls included.

    Every value is preceded by its length, so neighbouring values cannot run into each other.
    """

    def sized(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    parts = []
    for name, kind in df.dtypes:
        if kind.startswith("array<"):
            parts.append(sized(F.array_join(F.transform(name, sized), "")))
        else:
            parts.append(sized(F.unix_micros(name) if kind == "timestamp" else F.col(name)))
    return F.sha2(F.concat(*parts), 256)

"""Approximate aggregates with bounded error: one pass, bounded state, no global sort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelscope.operators import curves


def approx_quartiles(lengths: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """25%, 50% and 75% of text_length and word_count, each a value of the data whose rank is
    within n / accuracy of the exact rank (Greenwald-Khanna summaries merged across partitions)."""
    ps = [0.25, 0.5, 0.75]
    row = lengths.agg(
        F.percentile_approx(F.col("text_length").cast("double"), ps, accuracy).alias("t"),
        F.percentile_approx(F.col("word_count").cast("double"), ps, accuracy).alias("w"),
    )
    return row.selectExpr("stack(3, '25%', t[0], w[0], '50%', t[1], w[1], '75%', t[2], w[2]) AS (stat, text_length, word_count)")


def approx_roc_auc(cells: DataFrame) -> DataFrame:
    """Per model and label AUC from bins between score quantiles, within 0.0012 of the exact value."""
    return curves.binned_auc(cells, ["model", "label"])


def approx_duplicate_texts(ingested: DataFrame, text_col: str, rsd: float = 0.004) -> DataFrame:
    """Exact row count, HyperLogLog++ estimate of distinct texts, and their difference."""
    row = ingested.agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(F.col(text_col), rsd).alias("d"))
    return row.select(F.col("rows").cast("bigint"), F.col("d").cast("bigint").alias("distinct_texts"),
                      (F.col("rows") - F.col("d")).cast("bigint").alias("duplicate_texts"))

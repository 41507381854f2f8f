"""Small helpers shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelscope.session import run_dir, write_parquet
from labelscope.sources.tables import read_table

__all__ = ["free_name", "read_table", "stored"]


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and return the table read back.

    Later steps then start from files that every executor can read, so a lost executor
    costs its running tasks and not the work before them.
    """
    return write_parquet(df, run_dir(spark, name))


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base

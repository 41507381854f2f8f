"""Reading embedding columns: which vectors count, and their values as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """True where the vector is not null, not zero, and holds finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def one_row_per_id(df: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """One row for each id that is not null; of repeated ids the smallest row in column order stays."""
    row = F.min(F.struct(*columns)).alias("row")
    return df.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(row).select(id_col, "row.*")


def matrix(column: pa.Array, kind: type = np.float64) -> np.ndarray:
    """A list column whose rows have one length, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)

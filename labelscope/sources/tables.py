"""Reading the corpus tables from a folder of parquet files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from labelscope.spec import DEFAULT_SPEC, LabelSpec


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_label_spec(spark: SparkSession, folder: str) -> LabelSpec:
    """The label set of the folder's label catalog, or the default set if it has none."""
    try:
        catalog = read_table(spark, folder, "label_catalog")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return DEFAULT_SPEC
    return LabelSpec.from_catalog(catalog)

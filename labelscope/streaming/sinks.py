"""Stream sources and exactly-once micro-batch sinks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def table_stream(spark: SparkSession, folder: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet table ``name`` of ``folder``: a folder of part files or one file."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def commit_batch(df: DataFrame, target: str, batch_id: int) -> None:
    """Write one micro-batch exactly once into ``target/batch_id=<id>``.

    The batch is written to a staging folder and renamed into place; a batch whose
    folder already exists was committed by an earlier attempt and is skipped, so a
    restart that replays a batch neither loses nor repeats rows.  Staging folders
    start with '_' and are never read.
    """
    spark = df.sparkSession
    final = f"{target.rstrip('/')}/batch_id={batch_id}"
    fs, final_path = _fs(spark, final)
    if fs.exists(final_path):
        return
    staging = f"{target.rstrip('/')}/_staging/{batch_id}-{uuid.uuid4().hex}"
    df.write.parquet(staging)
    _, staging_path = _fs(spark, staging)
    fs.mkdirs(final_path.getParent())
    if not fs.rename(staging_path, final_path) and not fs.exists(final_path):
        raise RuntimeError(f"could not commit micro-batch {batch_id} into {final}")


def committed_batches(spark: SparkSession, target: str) -> list[int]:
    fs, p = _fs(spark, target)
    if not fs.exists(p):
        return []
    ids = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("batch_id="):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def read_batches(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """All committed micro-batches of ``target``."""
    if not committed_batches(spark, target):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", target).parquet(f"{target.rstrip('/')}/batch_id=*")


def read_latest_batch(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The last committed micro-batch of ``target`` (for tables rewritten whole each batch)."""
    ids = committed_batches(spark, target)
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{target.rstrip('/')}/batch_id={ids[-1]}")

"""Seeded hash splits: holdout, inner tuning split and the fixed debug sample.

A comment id falls on a side by the hash of the id alone, so the split needs no shuffle,
is the same for every run and partitioning, and adding rows never moves an existing id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelscope.functions.hashing import unit_hash
from labelscope.session import run_dir, write_parquet
from labelscope.spec import SPLIT_SEED, TUNING_SALT, LabelSpec


def holdout_prefix(seed: int = SPLIT_SEED) -> str:
    return str(seed)


def tuning_prefix(seed: int = SPLIT_SEED, salt: str = TUNING_SALT) -> str:
    return f"{seed}:{salt}"


def with_holdout(df: DataFrame, spec: LabelSpec, test_size: float = 0.2, seed: int = SPLIT_SEED) -> DataFrame:
    """Add is_validation to every row (a narrow projection, no shuffle)."""
    return df.withColumn("is_validation", unit_hash(F.col(spec.id_col), holdout_prefix(seed)) < test_size)


def holdout_split(ingested: DataFrame, spec: LabelSpec, test_size: float = 0.2, seed: int = SPLIT_SEED) -> DataFrame:
    """One row per distinct comment id with is_validation."""
    return with_holdout(ingested.select(spec.id_col).distinct(), spec, test_size, seed)


def exact_holdout_split(ingested: DataFrame, spec: LabelSpec, parts: int = 5, seed: int = SPLIT_SEED) -> DataFrame:
    """Every row with is_validation, true for exactly one row in ``parts``, rounded up: the first rows by split hash,
    id, cleaned text and labels.

    Two histograms of the hash, of its upper and its lower half, find the value at which the rows are cut; rows below
    it are validation.  Only rows with that very value are sorted, and written in order, so that a row's place follows
    from its file.  Rows that are equal in all sort keys are spread over files like others.
    """
    spark = ingested.sparkSession
    keys = [spec.id_col, f"{spec.text_col}_clean", *spec.labels]
    number = (unit_hash(F.col(spec.id_col), holdout_prefix(seed)) * 4294967296).cast("long")
    rows = ingested.select(*keys, number.alias("_h"))
    hashes = write_parquet(rows.groupBy("_h").agg(F.count(F.lit(1)).alias("n")), run_dir(spark, "split-hashes"))
    due = -(-(hashes.agg(F.sum("n")).first()[0] or 0) // parts)
    cut, before = 0, 0
    for step in (1 << 16, 1):
        within = hashes.where((F.col("_h") >= cut) & (F.col("_h") < cut + (step << 16)))
        counts = within.groupBy((F.floor(F.col("_h") / step) * step).alias("low")).agg(F.sum("n").alias("n"))
        for low, n in sorted(counts.collect()):  # at most 65,536 rows
            cut = low
            if before + n >= due:
                break
            before += n
    edge = rows.where(F.col("_h") == cut).withColumn("_tie", F.monotonically_increasing_id()).orderBy(*keys, "_tie")
    edge = write_parquet(edge, run_dir(spark, "split-edge")).select(*keys, F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    number_of_file = F.regexp_extract("_file", r"part-(\d+)", 1).cast("long")
    # One row per file: a small running sum.
    in_order = Window.orderBy(number_of_file).rowsBetween(Window.unboundedPreceding, -1)
    files = edge.groupBy("_file").agg(F.count(F.lit(1)).alias("n")).select("_file", F.coalesce(F.sum("n").over(in_order), F.lit(0)).alias("_first"))
    placed = edge.join(files, "_file").select(*keys, (F.col("_first") + F.col("_row") < due - before).alias("is_validation"))
    return rows.where(F.col("_h") != cut).select(*keys, (F.col("_h") < cut).alias("is_validation")).unionByName(placed)


def split_sizes(ingested: DataFrame, spec: LabelSpec, test_size: float = 0.2, seed: int = SPLIT_SEED) -> DataFrame:
    """Rows and distinct ids per side: (side, row_count, id_count)."""
    return (
        with_holdout(ingested.select(spec.id_col), spec, test_size, seed)
        .groupBy(F.when(F.col("is_validation"), "validation").otherwise("train").alias("side"))
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(spec.id_col).alias("id_count"))
    )


def training_rows(ingested: DataFrame, spec: LabelSpec, test_size: float = 0.2, seed: int = SPLIT_SEED) -> DataFrame:
    return with_holdout(ingested, spec, test_size, seed).filter(~F.col("is_validation")).drop("is_validation")


def validation_rows(ingested: DataFrame, spec: LabelSpec, test_size: float = 0.2, seed: int = SPLIT_SEED) -> DataFrame:
    return with_holdout(ingested, spec, test_size, seed).filter(F.col("is_validation")).drop("is_validation")


def with_tuning(df: DataFrame, spec: LabelSpec, test_size: float = 0.2, seed: int = SPLIT_SEED,
                salt: str = TUNING_SALT) -> DataFrame:
    """Add is_tuning; the salt keeps the inner split independent of the holdout."""
    return df.withColumn("is_tuning", unit_hash(F.col(spec.id_col), tuning_prefix(seed, salt)) < test_size)


def tuning_split(ingested: DataFrame, spec: LabelSpec, test_size: float = 0.2, seed: int = SPLIT_SEED) -> DataFrame:
    """One row per distinct training id with is_tuning; validation ids never appear."""
    train_ids = training_rows(ingested.select(spec.id_col), spec, seed=seed).distinct()
    return with_tuning(train_ids, spec, test_size, seed)


def head_sample(ingested: DataFrame, spec: LabelSpec, n_train: int = 3000, n_validation: int = 1000,
                seed: int = SPLIT_SEED) -> DataFrame:
    """The first rows of each side in hashed order, for a quick debug run.

    Rows are ordered by the split hash, then id and cleaned text.  Each side is an
    ``orderBy().limit()`` (every partition keeps its own top rows before the merge), so no
    side is ever gathered whole; the rank is numbered over the kept rows only.
    """
    clean = f"{spec.text_col}_clean"
    h = unit_hash(F.col(spec.id_col), holdout_prefix(seed))
    df = ingested.withColumn("_h", h).withColumn(
        "side", F.when(F.col("_h") < 0.2, "validation").otherwise("train")
    )
    order = ["_h", spec.id_col, clean, *spec.labels]
    train = df.filter(F.col("side") == "train").orderBy(*order).limit(n_train)
    valid = df.filter(F.col("side") == "validation").orderBy(*order).limit(n_validation)
    # At most n_train + n_validation rows: the ranking window is small.
    w = Window.partitionBy("side").orderBy(*order)
    ranked = train.unionByName(valid).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.select(spec.id_col, clean, *spec.labels, "side", "rank")

"""Validation and cleaning of the raw labelled corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscope.functions.text import clean_whitespace
from labelscope.spec import NA_STRINGS, LabelSpec


def missing_columns(df: DataFrame, spec: LabelSpec) -> list[str]:
    return [c for c in spec.required if c not in df.columns]


def require_columns(df: DataFrame, spec: LabelSpec) -> None:
    """Raise ValueError naming every absent required column (exact, case-sensitive names)."""
    absent = missing_columns(df, spec)
    if absent:
        raise ValueError(f"missing required columns: {', '.join(absent)}")


def required_columns(spark: SparkSession, df: DataFrame, spec: LabelSpec) -> DataFrame:
    """One row per required column: (column, position, is_present)."""
    present = set(df.columns)
    rows = [(c, i + 1, c in present) for i, c in enumerate(spec.required)]
    return spark.createDataFrame(rows, "column string, position int, is_present boolean")


def is_missing(c) -> F.Column:
    """Null, or exactly one of the strings CSV readers treat as missing."""
    return c.isNull() | c.isin(*NA_STRINGS)


def map_missing(df: DataFrame, spec: LabelSpec) -> DataFrame:
    """Turn missing-value strings into null in the required string columns."""
    cols = []
    for name, dtype in df.dtypes:
        c = F.col(name)
        if name in spec.required and dtype == "string":
            c = F.when(c.isin(*NA_STRINGS), F.lit(None).cast("string")).otherwise(c).alias(name)
        cols.append(c)
    return df.select(*cols)


def missing_values(df: DataFrame, spec: LabelSpec) -> DataFrame:
    """Missing cells per required column of the raw corpus: (column, missing_count).

    One aggregation pass; columns without a missing cell appear with 0.
    """
    aggs = [F.count_if(is_missing(F.col(c))).alias(f"m{i}") for i, c in enumerate(spec.required)]
    stacked = ", ".join(f"'{c}', m{i}" for i, c in enumerate(spec.required))
    return df.agg(*aggs).selectExpr(
        f"stack({len(spec.required)}, {stacked}) AS (column, missing_count)"
    ).select("column", F.col("missing_count").cast("bigint"))


def drop_incomplete(df: DataFrame, spec: LabelSpec) -> DataFrame:
    """Drop rows with a null in any required column."""
    return df.na.drop(subset=list(spec.required))


def label_number(cell) -> F.Column:
    """The number that a label cell reads as, or null.  Type suffixes and hexadecimal numbers, as in ``1D``, are no numbers."""
    text = cell.cast("string")
    return F.when(text.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"), text.try_cast("double"))


def _label_cells(df: DataFrame, spec: LabelSpec) -> DataFrame:
    """Long form (label, label_pos, raw) of the label cells."""
    cells = F.array(
        *[
            F.struct(F.lit(lab).alias("label"), F.lit(i).alias("label_pos"), F.col(lab).cast("string").alias("raw"))
            for i, lab in enumerate(spec.labels)
        ]
    )
    return df.select(F.inline(cells))


def label_domain(complete: DataFrame, spec: LabelSpec) -> DataFrame:
    """Distinct numeric values per label: (label, label_pos, value, is_valid, row_count).

    "1" and "1.0" are the same value; a cell that is not a number has value null.
    Input: rows after missing strings are mapped to null and incomplete rows dropped.
    """
    return (
        _label_cells(complete, spec)
        .withColumn("value", label_number(F.col("raw")))
        .groupBy("label", "label_pos", "value")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("is_valid", F.coalesce(F.col("value").isin(0.0, 1.0), F.lit(False)))
        .select("label", F.col("label_pos").cast("int"), "value", "is_valid", "row_count")
    )


def raise_on_invalid_labels(domain: DataFrame) -> None:
    """Raise ValueError naming the first invalid (label, value) of a label domain."""
    bad = domain.filter(~F.col("is_valid")).orderBy("label_pos", "value").limit(1).collect()
    if bad:
        raise ValueError(f"label {bad[0]['label']!r} has invalid value {bad[0]['value']!r}; expected 0 or 1")


def label_value(name: str) -> F.Column:
    """The label cell as int, null unless it is 0 or 1."""
    value = label_number(F.col(name))
    return F.when(value.isin(0.0, 1.0), value.cast("int"))


def complete_and_valid(spec: LabelSpec) -> F.Column:
    """Row filter: false if a required cell is null; otherwise true, or an error naming label and value.

    As part of the filter the check holds for every query on the corpus, also where it needs no label.
    """
    rule = F.when(F.greatest(*(F.col(c).isNull() for c in spec.required)), F.lit(False))
    for lab in spec.labels:
        value = label_number(F.col(lab))
        message = F.concat(F.lit(f"label {lab} has invalid value '"), F.col(lab).cast("string"), F.lit("'"))
        rule = rule.when(~F.coalesce(value.isin(0.0, 1.0), F.lit(False)), F.raise_error(message).cast("boolean"))
    return rule.otherwise(F.lit(True))


def ingest(raw: DataFrame, spec: LabelSpec, check_labels: bool = True) -> DataFrame:
    """The ingested corpus: missing strings to null, incomplete rows dropped, labels checked
    and cast to int, text kept as ``<text>_original`` and cleaned into ``<text>_clean``.

    Repeated rows, repeated ids and error-token texts stay.  Extra columns pass through.
    The label check is part of the plan: the job that runs it fails on a value other than 0 or 1.
    With ``check_labels=False`` an invalid label becomes null instead (for audits that report first).
    """
    require_columns(raw, spec)
    mapped = map_missing(raw, spec)
    complete = mapped.filter(complete_and_valid(spec)) if check_labels else drop_incomplete(mapped, spec)
    text = F.col(spec.text_col)
    extra = [c for c in complete.columns if c not in spec.required]
    return complete.select(
        F.col(spec.id_col),
        text.alias(f"{spec.text_col}_original"),
        clean_whitespace(text).alias(f"{spec.text_col}_clean"),
        *[label_value(lab).alias(lab) for lab in spec.labels],
        *extra,
    )

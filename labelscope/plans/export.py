"""Writing the evaluation's result tables as CSV for readers outside Spark, checked by reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscope.functions.hashing import row_digest
from labelscope.operators import compare as C
from labelscope.operators import errors as A
from labelscope.operators import evaluation as E
from labelscope.operators import scores as S
from labelscope.operators import thresholds as T
from labelscope.plans import evaluation as EV
from labelscope.session import run_dir, write_parquet
from labelscope.sources.csv import read_exact_csv, write_exact_csv
from labelscope.sources.tables import read_table


def result_tables(spark: SparkSession, folder: str, out: str) -> dict[str, DataFrame]:
    """The thirteen result tables of the stored models, all from scored rows and counts written once."""
    ev = EV.load(spark, folder)
    spec = ev.spec
    tuning = write_parquet(ev.tuning_cells(), f"{out}/tuning_cells")
    thresholds = write_parquet(T.tune_thresholds(T.pr_curve(tuning)), f"{out}/thresholds")
    scored = write_parquet(ev.scored(thresholds), f"{out}/scored")
    cells = S.cells(scored, spec)
    counts = write_parquet(E.confusion_counts(cells), f"{out}/confusion_counts")
    auc = write_parquet(E.roc_auc(cells), f"{out}/roc_auc")
    compared = [df.filter(F.col("model").isin(*EV.COMPARED_MODELS)) for df in (scored, counts, auc)]
    tables = EV.comparison_tables(compared[0], spec, *compared[1:])
    classical = {k: write_parquet(v, f"{out}/classical_{k}") for k, v in tables.items()}
    merged = EV.merge_tables(classical, EV.neural_tables(classical))["overall"]
    return {
        "prediction_table": S.prediction_table(scored, spec),
        "threshold_report": T.threshold_report(tuning, thresholds).drop("label_pos"),
        "per_label_metrics_extended": E.per_label_metrics_extended(counts, auc).drop("label_pos"),
        "overall_metrics": E.overall_metrics(counts, scored, cells, auc),
        "classification_report": E.classification_report(counts, scored).drop("_order"),
        "group_performance": A.group_performance(scored),
        "partial_misses": A.partial_misses(scored, spec),
        "cooccurrence_errors": A.cooccurrence_errors(scored, spec),
        "compare_overall": classical["overall"],
        "compare_per_label": classical["per_label"],
        "compare_groups": classical["groups"],
        "compare_partial_misses": classical["partial_misses"],
        "merge_results": C.order_models(merged, read_table(spark, folder, "model_registry")),
    }


def write_checked_csv(table: DataFrame, path: str) -> DataFrame:
    """Write ``table`` as headered CSV and return it read back; ValueError if any row differs.

    Rows are compared by digest, repeats included.
    """
    write_exact_csv(table, path)
    back = read_exact_csv(table.sparkSession, path, table.schema)
    signed = [df.select(row_digest(df).alias("digest"), F.lit(sign).alias("n")) for df, sign in ((table, 1), (back, -1))]
    if not signed[0].unionByName(signed[1]).groupBy("digest").agg(F.sum("n").alias("n")).filter("n <> 0").isEmpty():
        raise ValueError(f"the table under {path} reads back differently")
    return back


def export_results_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write every result table as CSV under a new run folder; one row per table: (table_name, row_count, column_names)."""
    out = run_dir(spark, "export_results")
    rows = []
    for name, table in result_tables(spark, folder, f"{out}/work").items():
        fixed = write_parquet(table, f"{out}/work/results/{name}")  # one result to write and to compare with
        back = write_checked_csv(fixed, f"{out}/{name}")
        rows.append((name, back.count(), ",".join(back.columns)))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_names string")

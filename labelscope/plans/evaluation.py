"""Jobs that evaluate stored model outputs against the ingested corpus."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscope.operators import compare as C
from labelscope.operators import errors as A
from labelscope.operators import evaluation as E
from labelscope.operators import scores as S
from labelscope.operators import thresholds as T
from labelscope.plans.corpus import ingested
from labelscope.session import run_dir, write_parquet
from labelscope.sources.csv import write_exact_csv
from labelscope.sources.results import read_results, read_results_csv
from labelscope.sources.tables import read_table
from labelscope.spec import LabelSpec

# The models compared side by side, and the inner model whose tuning-split scores set thresholds.
COMPARED_MODELS = ("baseline", "threshold_tuned", "class_weight_balanced", "distilbert")
NEURAL_MODELS = ("distilbert",)
INNER_MODEL = "baseline_inner"


@dataclass
class Evaluation:
    """Inputs shared by the evaluation jobs."""

    spec: LabelSpec
    truth: DataFrame
    outputs: DataFrame

    def tuning_cells(self) -> DataFrame:
        return T.tuning_cells(self.truth, self.outputs, self.spec, model=INNER_MODEL)

    def thresholds(self) -> DataFrame:
        return T.tune_thresholds(T.pr_curve(self.tuning_cells()))

    def scored(self, thresholds: DataFrame | None = None, tuned: bool = True) -> DataFrame:
        thr = thresholds if thresholds is not None else (self.thresholds() if tuned else None)
        return S.stack_models(self.truth, self.outputs, self.spec, thresholds=thr)


def load(spark: SparkSession, folder: str) -> Evaluation:
    spec, ing = ingested(spark, folder)
    return Evaluation(spec, S.truth(ing, spec), read_table(spark, folder, "model_outputs"))


def stack_models(spark: SparkSession, folder: str) -> DataFrame:
    ev = load(spark, folder)
    return ev.scored().select("model", ev.spec.id_col, f"{ev.spec.text_col}_clean", "y", "prob", "pred")


def apply_threshold(spark: SparkSession, folder: str) -> DataFrame:
    ev = load(spark, folder)
    return S.apply_threshold(ev.outputs, ev.spec)


def logits_to_scores(spark: SparkSession, folder: str) -> DataFrame:
    ev = load(spark, folder)
    return S.logits_to_scores(ev.outputs, ev.spec)


def prediction_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the wide prediction table as one folder per model and return it."""
    ev = load(spark, folder)
    out = out or run_dir(spark, "predictions")
    table = S.prediction_table(ev.scored(), ev.spec)
    return write_parquet(table, f"{out}/predictions", partition_by=["model"]).select(*table.columns)


def pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    ev = load(spark, folder)
    return T.pr_curve(ev.tuning_cells()).select(
        "label", "threshold", "true_positive", "false_positive", "precision", "recall", "f1"
    )


def tune_thresholds(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Tune and write the threshold table for later runs."""
    ev = load(spark, folder)
    out = out or run_dir(spark, "thresholds")
    thr = write_parquet(ev.thresholds(), f"{out}/thresholds")
    return thr.select("label", "raw_threshold", "threshold", "best_f1")


def threshold_report(spark: SparkSession, folder: str) -> DataFrame:
    ev = load(spark, folder)
    cells = ev.tuning_cells()
    return T.threshold_report(cells, T.tune_thresholds(T.pr_curve(cells))).drop("label_pos")


def apply_label_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    ev = load(spark, folder)
    return T.apply_label_thresholds(ev.outputs, ev.thresholds(), ev.spec)


def _metrics(spark: SparkSession, folder: str):
    ev = load(spark, folder)
    scored = ev.scored()
    cells = S.cells(scored, ev.spec)
    return ev, scored, cells


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    _, _, cells = _metrics(spark, folder)
    return E.confusion_counts(cells).select(
        "model", "label", "label_pos", *[F.col(c).cast("bigint") for c in ("tp", "fp", "fn", "tn")]
    )


def per_label_metrics(spark: SparkSession, folder: str) -> DataFrame:
    _, _, cells = _metrics(spark, folder)
    return E.per_label_metrics(E.confusion_counts(cells)).drop("label_pos")


def f1_averages(spark: SparkSession, folder: str) -> DataFrame:
    _, _, cells = _metrics(spark, folder)
    return E.f1_averages(E.confusion_counts(cells))


def hamming_loss(spark: SparkSession, folder: str) -> DataFrame:
    _, _, cells = _metrics(spark, folder)
    return E.hamming_loss(E.confusion_counts(cells))


def exact_match(spark: SparkSession, folder: str) -> DataFrame:
    _, scored, _ = _metrics(spark, folder)
    return E.exact_match(scored)


def average_predicted_labels(spark: SparkSession, folder: str) -> DataFrame:
    _, scored, _ = _metrics(spark, folder)
    return E.average_predicted_labels(scored)


def classification_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the report per model and return it."""
    _, scored, cells = _metrics(spark, folder)
    out = out or run_dir(spark, "classification_report")
    report = E.classification_report(E.confusion_counts(cells), scored)
    written = write_parquet(report, f"{out}/classification_report", partition_by=["model"])
    return written.select("model", "row_name", "precision", "recall", "f1", F.col("support").cast("bigint"))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    _, _, cells = _metrics(spark, folder)
    return E.roc_auc(cells).select("model", "label", "roc_auc")


def macro_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    _, _, cells = _metrics(spark, folder)
    return E.macro_roc_auc(E.roc_auc(cells))


def micro_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    _, _, cells = _metrics(spark, folder)
    return E.micro_roc_auc(cells)


def overall_metrics(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    _, scored, cells = _metrics(spark, folder)
    out = out or run_dir(spark, "overall_metrics")
    return write_parquet(E.overall_metrics(E.confusion_counts(cells), scored, cells), f"{out}/overall_metrics")


def per_label_metrics_extended(spark: SparkSession, folder: str) -> DataFrame:
    _, _, cells = _metrics(spark, folder)
    return E.per_label_metrics_extended(E.confusion_counts(cells), E.roc_auc(cells)).drop("label_pos")


def error_rows(spark: SparkSession, folder: str) -> DataFrame:
    ev, scored, _ = _metrics(spark, folder)
    return A.error_rows(scored, ev.spec)


def write_error_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write error rows partitioned by model, error type and label, and read them back."""
    ev, scored, _ = _metrics(spark, folder)
    out = out or run_dir(spark, "error_files")
    path = f"{out}/errors"
    A.write_error_files(A.error_rows(scored, ev.spec), path, mode="overwrite")  # a folder of this run
    return A.read_error_files(spark, path, ev.spec)


def group_performance(spark: SparkSession, folder: str) -> DataFrame:
    _, scored, _ = _metrics(spark, folder)
    return A.group_performance(scored)


def length_band_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Error rates of every stored model by cleaned-text length band."""
    ev, scored, _ = _metrics(spark, folder)
    return A.length_band_errors(scored, ev.spec)


def partial_misses(spark: SparkSession, folder: str) -> DataFrame:
    ev, scored, _ = _metrics(spark, folder)
    return A.partial_misses(scored, ev.spec)


def partial_miss_examples(spark: SparkSession, folder: str) -> DataFrame:
    ev, scored, _ = _metrics(spark, folder)
    return A.partial_miss_examples(scored, ev.spec)


def cooccurrence_errors(spark: SparkSession, folder: str) -> DataFrame:
    ev, scored, _ = _metrics(spark, folder)
    return A.cooccurrence_errors(scored, ev.spec)


def representative_errors(spark: SparkSession, folder: str) -> DataFrame:
    ev, scored, _ = _metrics(spark, folder)
    return A.representative_errors(A.error_rows(scored, ev.spec), ev.spec)


def _compared(spark: SparkSession, folder: str):
    ev, scored, _ = _metrics(spark, folder)
    scored = scored.filter(F.col("model").isin(*COMPARED_MODELS))
    return ev, scored, S.cells(scored, ev.spec)


def calibration_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted probabilities against observed positive rates of every model with probabilities of its own."""
    ev = load(spark, folder)
    scored = ev.scored(tuned=False).filter(F.col("model").isin(*COMPARED_MODELS))
    return E.calibration(S.cells(scored, ev.spec))


def compare_models_paired(spark: SparkSession, folder: str) -> DataFrame:
    """For each pair of models and label, whether one is right more often on the same comments."""
    ev = load(spark, folder)
    scored = S.stack_models(ev.truth, ev.outputs, ev.spec, thresholds=ev.thresholds(), keep=("row_digest",))
    return C.compare_paired(scored, COMPARED_MODELS, [ev.spec.id_col, "row_digest"], ev.spec)


def compare_overall(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    _, scored, cells = _compared(spark, folder)
    table = C.compare_overall(E.confusion_counts(cells), scored, E.roc_auc(cells))
    return write_parquet(table, f"{out or run_dir(spark, 'compare_overall')}/compare_overall")


def compare_per_label(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    _, _, cells = _compared(spark, folder)
    table = C.compare_per_label(E.confusion_counts(cells))
    return write_parquet(table, f"{out or run_dir(spark, 'compare_per_label')}/compare_per_label")


def compare_groups(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    _, scored, _ = _compared(spark, folder)
    return write_parquet(A.compare_groups(scored), f"{out or run_dir(spark, 'compare_groups')}/compare_groups")


def compare_partial_misses(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    ev, scored, _ = _compared(spark, folder)
    table = C.compare_partial_misses(scored, ev.spec)
    return write_parquet(table, f"{out or run_dir(spark, 'compare_partial_misses')}/compare_partial_misses")


def rare_label_comparison(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    ev, _, cells = _compared(spark, folder)
    table = C.rare_label_view(C.compare_per_label(E.confusion_counts(cells)), ev.spec)
    return write_parquet(table, f"{out or run_dir(spark, 'rare_label_comparison')}/rare_label_comparison")


def order_models(spark: SparkSession, folder: str) -> DataFrame:
    registry = read_table(spark, folder, "model_registry")
    return C.order_models(compare_overall(spark, folder), registry)


def f1_by_model(spark: SparkSession, folder: str) -> DataFrame:
    registry = read_table(spark, folder, "model_registry")
    return C.f1_by_model(compare_overall(spark, folder), registry)


def rare_recall_matrix(spark: SparkSession, folder: str) -> DataFrame:
    ev, _, cells = _compared(spark, folder)
    registry = read_table(spark, folder, "model_registry")
    return C.metric_matrix(C.compare_per_label(E.confusion_counts(cells)), "label", "recall", ev.spec, registry)


def rare_miss_rate_matrix(spark: SparkSession, folder: str) -> DataFrame:
    ev, scored, _ = _compared(spark, folder)
    registry = read_table(spark, folder, "model_registry")
    return C.metric_matrix(C.compare_partial_misses(scored, ev.spec), "specific_label", "partial_miss_rate",
                           ev.spec, registry)


def comparison_tables(scored: DataFrame, spec: LabelSpec, counts: DataFrame | None = None,
                      auc: DataFrame | None = None) -> dict[str, DataFrame]:
    """The four comparison tables of a set of scored models.

    ``counts`` and ``auc`` are their confusion counts and per-label AUC, if a caller has them already.
    """
    cells = S.cells(scored, spec)
    counts = E.confusion_counts(cells) if counts is None else counts
    auc = E.roc_auc(cells) if auc is None else auc
    return {
        "overall": C.compare_overall(counts, scored, auc),
        "per_label": C.compare_per_label(counts),
        "groups": A.compare_groups(scored),
        "partial_misses": C.compare_partial_misses(scored, spec),
    }


def neural_columns(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Comparison tables as neural runs report them: no mean predicted labels, no false-negative share per group."""
    return tables | {
        "overall": tables["overall"].drop("average_predicted_labels"),
        "groups": tables["groups"].drop("false_negative_comment_rate"),
    }


def neural_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The neural models' part of comparison tables that hold every model."""
    return neural_columns({k: v.filter(F.col("model").isin(*NEURAL_MODELS)) for k, v in tables.items()})


MERGE_KEYS = {
    "overall": ["model"],
    "per_label": ["model", "label"],
    "groups": ["model", "group"],
    "partial_misses": ["model", "specific_label"],
}


def merge_tables(classical: dict[str, DataFrame], neural: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: C.merge_results([classical[name], neural[name]], keys) for name, keys in MERGE_KEYS.items()}


def merge_results(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge the comparison over all models with the neural variant for the neural models;
    write the four merged tables and return the ordered overall comparison."""
    ev, scored, _ = _compared(spark, folder)
    registry = read_table(spark, folder, "model_registry")
    out = out or run_dir(spark, "merged")
    scored = write_parquet(scored, f"{out}/scored")
    classical = {k: write_parquet(v, f"{out}/classical_{k}") for k, v in comparison_tables(scored, ev.spec).items()}
    merged = merge_tables(classical, neural_tables(classical))
    written = {k: write_parquet(v, f"{out}/merged_{k}") for k, v in merged.items()}
    return C.order_models(written["overall"], registry)


def evaluate_scored(scored: DataFrame, spec: LabelSpec, registry: DataFrame, out: str) -> dict[str, DataFrame]:
    """Write every evaluation, error and comparison table of a set of scored stored models."""
    scored = write_parquet(scored, f"{out}/scored")
    cells = S.cells(scored, spec)
    counts = write_parquet(E.confusion_counts(cells), f"{out}/confusion_counts")
    auc = write_parquet(E.roc_auc(cells), f"{out}/roc_auc")
    write_parquet(S.prediction_table(scored, spec), f"{out}/predictions", partition_by=["model"])
    write_parquet(E.per_label_metrics(counts), f"{out}/per_label_metrics")
    write_parquet(E.per_label_metrics_extended(counts, auc), f"{out}/per_label_metrics_extended")
    write_parquet(E.overall_metrics(counts, scored, cells, auc), f"{out}/overall_metrics")
    write_parquet(E.classification_report(counts, scored), f"{out}/classification_report", partition_by=["model"])
    A.write_error_files(A.error_rows(scored, spec), f"{out}/errors")
    write_parquet(A.group_performance(scored), f"{out}/group_performance")
    write_parquet(A.partial_misses(scored, spec), f"{out}/partial_misses")
    write_parquet(A.cooccurrence_errors(scored, spec), f"{out}/cooccurrence_errors")
    compared = [df.filter(F.col("model").isin(*COMPARED_MODELS)) for df in (scored, counts, auc)]
    tables = comparison_tables(compared[0], spec, *compared[1:])
    classical = {k: write_parquet(v, f"{out}/saved/classical_{k}") for k, v in tables.items()}
    neural = {k: write_parquet(v, f"{out}/saved/neural_{k}") for k, v in neural_tables(classical).items()}
    saved = {f"classical_{k}": v for k, v in classical.items()} | {f"neural_{k}": v for k, v in neural.items()}
    return merge_saved(saved, spec, registry, out)


def merge_saved(saved: dict[str, DataFrame], spec: LabelSpec, registry: DataFrame, out: str) -> dict[str, DataFrame]:
    """Merge classical and neural tables, write the merged tables and the three chart matrices."""
    classical = {k: saved[f"classical_{k}"] for k in MERGE_KEYS}
    neural = {k: saved[f"neural_{k}"] for k in MERGE_KEYS}
    merged = {k: write_parquet(v, f"{out}/merged_{k}") for k, v in merge_tables(classical, neural).items()}
    write_parquet(C.f1_by_model(merged["overall"], registry), f"{out}/chart_f1_by_model")
    write_parquet(C.metric_matrix(merged["per_label"], "label", "recall", spec, registry), f"{out}/chart_rare_recall")
    write_parquet(C.metric_matrix(merged["partial_misses"], "specific_label", "partial_miss_rate", spec, registry),
                  f"{out}/chart_rare_miss_rate")
    merged["ordered_overall"] = C.order_models(merged["overall"], registry)
    return merged


def evaluate_model_outputs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Thresholds, scored table, metrics, error analysis and the merged, ordered comparison."""
    ev = load(spark, folder)
    registry = read_table(spark, folder, "model_registry")
    out = out or run_dir(spark, "evaluate")
    cells = ev.tuning_cells()
    thresholds = write_parquet(T.tune_thresholds(T.pr_curve(cells)), f"{out}/thresholds")
    write_parquet(T.threshold_report(cells, thresholds), f"{out}/threshold_report")
    merged = evaluate_scored(ev.scored(thresholds), ev.spec, registry, out)
    return merged["ordered_overall"]


def resume_comparison(spark: SparkSession, saved_folder: str, spec: LabelSpec, registry: DataFrame,
                      out: str | None = None) -> DataFrame:
    """Merge saved classical and neural tables without recomputing any model output.

    Raises FileNotFoundError naming the first missing table before anything is written.
    """
    saved = read_results(spark, saved_folder)
    out = out or run_dir(spark, "resume")
    return merge_saved(saved, spec, registry, out)["ordered_overall"]


def resume_from_csv(spark: SparkSession, saved_folder: str, spec: LabelSpec, out: str | None = None) -> DataFrame:
    """Merge classical and neural tables saved as CSV, write the merged ones as CSV, and return each of their numbers:
    (table_name, model, item, metric, value).  ``item`` is the label or group that a row is about, or ``all``.

    Raises FileNotFoundError naming the first missing table before anything is written.
    """
    saved = read_results_csv(spark, saved_folder)
    out = out or run_dir(spark, "resume-csv")
    merged = merge_tables({k: saved[f"classical_{k}"] for k in MERGE_KEYS}, {k: saved[f"neural_{k}"] for k in MERGE_KEYS})
    merged["rare_labels"] = C.rare_label_view(merged["per_label"], spec)
    names = {"overall": "overall", "per_label": "per_label", "groups": "group", "partial_misses": "partial_miss", "rare_labels": "rare_label"}
    numbers = []
    for key, name in names.items():
        table = write_parquet(merged[key], f"{out}/tables/{name}")
        write_exact_csv(table, f"{out}/csv/{name}")
        item = next((F.col(c) for c, kind in table.dtypes if kind == "string" and c != "model"), F.lit("all"))
        metrics = [c for c, kind in table.dtypes if kind != "string"]
        cells = F.array(*(F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in metrics))
        numbers.append(table.select(F.lit(name).alias("table_name"), "model", item.alias("item"), F.inline(cells)))
    return reduce(DataFrame.unionByName, numbers)

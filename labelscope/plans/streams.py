"""Streaming jobs as (spark, folder) entry points, each with fresh target and checkpoint folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelscope.operators import split
from labelscope.operators import ingest as I
from labelscope.operators import scores as S
from labelscope.operators.text_model import is_saved, load_model
from labelscope.plans.corpus import load_corpus
from labelscope.plans.training import fit_saved_model
from labelscope.session import run_dir, write_parquet
from labelscope.streaming import jobs


def stream_ingest_comments(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    spec, _ = load_corpus(spark, folder)
    out = out or run_dir(spark, "stream_ingest")
    return jobs.run_ingest(spark, folder, spec, f"{out}/comments", f"{out}/checkpoint")


def stream_score_comments(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Fit the baseline on the batch corpus, then score the corpus read as a stream.

    The model is saved under ``out`` before the stream starts.  Started again with the same ``out``, the
    job loads it, so all rows are scored by one model however often the stream stops.
    """
    spec, raw = load_corpus(spark, folder)
    out = out or run_dir(spark, "stream_score")
    if not is_saved(spark, f"{out}/model"):
        fit = run_dir(spark, "stream_score_fit")
        ing = write_parquet(I.ingest(raw, spec), f"{fit}/comments")
        fit_saved_model(spark, ing, split.training_rows(ing, spec), spec, fit, f"{out}/model")
    model = load_model(spark, f"{out}/model", spec)
    return jobs.run_scoring(spark, folder, model, f"{out}/scores", f"{out}/checkpoint")


def stream_confusion_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    spec, raw = load_corpus(spark, folder)
    out = out or run_dir(spark, "stream_counts")
    truth_rows = write_parquet(S.truth(I.ingest(raw, spec), spec), f"{out}/truth")
    return jobs.run_confusion_counts(spark, folder, truth_rows, spec, f"{out}/counts", f"{out}/checkpoint")


def stream_label_rates_hourly(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    spec, _ = load_corpus(spark, folder)
    out = out or run_dir(spark, "stream_hourly")
    return jobs.run_hourly_label_rates(spark, folder, spec, f"{out}/rates", f"{out}/checkpoint")

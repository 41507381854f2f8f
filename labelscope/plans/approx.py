"""Approximate profiling and evaluation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelscope.operators import approx, profile
from labelscope.operators import scores as S
from labelscope.plans import evaluation as EV
from labelscope.plans.corpus import ingested


def approx_text_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    spec, ing = ingested(spark, folder)
    return approx.approx_quartiles(profile.with_text_lengths(ing, spec))


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    ev = EV.load(spark, folder)
    return approx.approx_roc_auc(S.cells(ev.scored(), ev.spec))


def approx_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    spec, ing = ingested(spark, folder)
    return approx.approx_duplicate_texts(ing, f"{spec.text_col}_clean")

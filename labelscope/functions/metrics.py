"""Ratio expressions with explicit handling of zero denominators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den as double, 0 when den is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def ratio_or_null(num: Column, den: Column) -> Column:
    """num / den as double, null when den is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def f1_from_counts(tp: Column, fp: Column, fn: Column) -> Column:
    """2 tp / (2 tp + fp + fn), 0 when the denominator is 0."""
    return ratio_or_zero(2 * tp, 2 * tp + fp + fn)


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z.cast("double")))


def log_loss(margin: Column) -> Column:
    """-ln of the probability of the true class, from the logit signed towards that class."""
    return F.greatest(-margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))

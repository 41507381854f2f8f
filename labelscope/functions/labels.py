"""Label expressions: label arrays, counts and label-name lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from labelscope.spec import LabelSpec


def label_array(spec: LabelSpec, prefix: str = "") -> Column:
    """array<int> of the label columns in label order."""
    return F.array(*[F.col(prefix + lab).cast("int") for lab in spec.labels])


def array_sum(arr: Column) -> Column:
    """Sum of an int array as int."""
    return F.aggregate(arr, F.lit(0), lambda acc, x: acc + x)


def positive_positions(arr: Column) -> Column:
    """Positions, from 0, of the labels set to 1 in ``arr``."""
    return F.array_compact(F.transform(arr, lambda y, i: F.when(y == 1, i)))


def label_name(position: Column, spec: LabelSpec) -> Column:
    """Name of the label at ``position``, counted from 0."""
    return F.element_at(F.array(*[F.lit(lab) for lab in spec.labels]), position + 1)


def label_names(arr: Column, spec: LabelSpec) -> Column:
    """Names of the labels set to 1 in ``arr``, in label order, joined by ', '."""
    return F.concat_ws(
        ", ", *[F.when(F.element_at(arr, i + 1) == 1, F.lit(lab)) for i, lab in enumerate(spec.labels)]
    )

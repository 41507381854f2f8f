"""The per-label trainer as a ``pyspark.ml`` stage, for pipelines, parameter grids and cross-validation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasMaxIter, HasPredictionCol, HasProbabilityCol
from pyspark.ml.util import (
    DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelscope.functions.metrics import f1_from_counts
from labelscope.operators import logreg
from labelscope.session import run_dir, write_parquet


def vector_entries(vector: str) -> tuple[Column, Column]:
    """(indices, values) of a column of ML vectors, sparse or dense; both empty for null."""
    raw = F.unwrap_udt(vector)
    values = F.coalesce(raw["values"], F.array().cast("array<double>"))
    every = F.filter(F.sequence(F.lit(0), F.size(values)), lambda i: i < F.size(values))
    return F.when(raw.isNull(), F.array().cast("array<int>")).otherwise(F.coalesce(raw["indices"], every)), values


class MultilabelLogisticRegression(
    Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol, HasProbabilityCol, HasMaxIter, DefaultParamsReadable, DefaultParamsWritable
):
    """One L2-regularised logistic regression per element of ``labelCol``, an array of 0 and 1 of fixed length.

    ``featuresCol`` holds ML vectors of one size.  ``strength`` is C, the weight of the rows against the penalty.
    Rows without labels are left out of the fit; a label with one class in training is always predicted as that class.
    """

    strength = Param(Params._dummy(), "strength", "weight of the rows against the penalty (C)", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, featuresCol: str = "features", labelCol: str = "labels", predictionCol: str = "prediction",
                 probabilityCol: str = "probability", maxIter: int = 2000, strength: float = 1.0):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="labels", predictionCol="prediction", probabilityCol="probability",
                         maxIter=2000, strength=1.0)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "MultilabelLogisticRegressionModel":
        indices, values = vector_entries(self.getFeaturesCol())
        labels = F.col(self.getLabelCol()).cast("array<int>")
        size = F.unwrap_udt(self.getFeaturesCol())
        rows = dataset.filter(labels.isNotNull()).select(
            labels.alias("y"), F.lit(1).cast("bigint").alias("m"), indices.alias("indices"), values.alias("values"),
            F.coalesce(size["size"], F.size(values)).alias("size"))
        # Every pass of the optimiser reads the rows again.
        rows = write_parquet(rows, run_dir(dataset.sparkSession, "classifier-rows"))
        found = rows.agg(F.max("size"), F.min(F.size("y")), F.max(F.size("y"))).first()
        if found[0] is None:
            raise ValueError("no row with labels to learn from")
        width, fewest, k = found
        if fewest != k:
            raise ValueError(f"rows have between {fewest} and {k} labels")
        positives = rows.agg(F.count(F.lit(1)), *[F.sum(F.element_at("y", i + 1)) for i in range(k)]).first()
        only = {i: float(n > 0) for i, n in enumerate(positives[1:]) if n in (0, positives[0])}
        c = self.getOrDefault(self.strength)
        heads = [logreg.Head(i, c, c, f"label {i}, C = {c}") for i in range(k) if i not in only]
        weights = np.zeros((k, width + 1))
        weights[[h.label_pos for h in heads]] = logreg.fit_logistic(rows, width, heads, max_iter=self.getMaxIter())
        return self._copyValues(MultilabelLogisticRegressionModel(weights, only))


class MultilabelLogisticRegressionModel(Model, HasFeaturesCol, HasLabelCol, HasPredictionCol, HasProbabilityCol, HasMaxIter,
                                        MLReadable, MLWritable):
    """Adds a probability and a 0/1 prediction (probability > 0.5) per label to every row.

    ``weights`` has one row per label with the intercept last, ``only`` the class of labels that had just one.
    """

    strength = MultilabelLogisticRegression.strength

    def __init__(self, weights: np.ndarray, only: dict[int, float]):
        super().__init__()
        self.weights, self.only = weights, only

    def _transform(self, dataset: DataFrame) -> DataFrame:
        shared = dataset.sparkSession.sparkContext.broadcast(self.weights)

        @F.pandas_udf("array<double>")
        def logits(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
            w = shared.value
            for indices, values in batches:
                yield pd.Series([w[:, i] @ v + w[:, -1] for i, v in zip(indices, values)], dtype=object)

        fixed = F.array(*[F.lit(self.only.get(i)).cast("double") for i in range(len(self.weights))])
        chances = F.zip_with(logits(*vector_entries(self.getFeaturesCol())), fixed, lambda z, one: F.coalesce(one, 1 / (1 + F.exp(-z))))
        scored = dataset.withColumn(self.getProbabilityCol(), chances)
        return scored.withColumn(self.getPredictionCol(), F.transform(self.getProbabilityCol(), lambda p: (p > 0.5).cast("int")))

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader(cls)


class _ModelWriter(MLWriter):
    def __init__(self, model: MultilabelLogisticRegressionModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        rows = [(i, self.model.only.get(i), w.tolist()) for i, w in enumerate(self.model.weights)]
        write_parquet(self.sparkSession.createDataFrame(rows, "label_pos int, only_class double, weights array<double>"), f"{path}/labels")


class _ModelReader(MLReader):
    def __init__(self, cls: type[MultilabelLogisticRegressionModel]):
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> MultilabelLogisticRegressionModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        rows = self.sparkSession.read.parquet(f"{path}/labels").orderBy("label_pos").collect()  # one row per label
        only = {r["label_pos"]: r["only_class"] for r in rows if r["only_class"] is not None}
        model = self.cls(np.array([r["weights"] for r in rows]), only)
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


class MicroF1Evaluator(Evaluator, HasLabelCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Micro F1 over all label cells of two array columns; 0 where nothing is positive."""

    @keyword_only
    def __init__(self, *, labelCol: str = "labels", predictionCol: str = "prediction"):
        super().__init__()
        self._setDefault(labelCol="labels", predictionCol="prediction")
        self._set(**self._input_kwargs)

    def _evaluate(self, dataset: DataFrame) -> float:
        cells = dataset.select(F.inline(F.arrays_zip(F.col(self.getLabelCol()).alias("y"), F.col(self.getPredictionCol()).alias("pred"))))
        y, pred = F.col("y") == 1, F.col("pred") == 1
        counts = cells.agg(F.count_if(y & pred).alias("tp"), F.count_if(~y & pred).alias("fp"), F.count_if(y & ~pred).alias("fn"))
        return counts.select(f1_from_counts(F.col("tp"), F.col("fp"), F.col("fn"))).first()[0] or 0.0

"""The trainer as a pipeline stage: same coefficients as the trainer itself, saved, loaded and cross-validated; rows are made up."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.ml.linalg import Vectors
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

from labelscope.operators.classifier import MicroF1Evaluator, MultilabelLogisticRegression

WORDS = ["red", "green", "blue", "round", "flat"]


@pytest.fixture(scope="module")
def texts(spark):
    """Label 0 follows from one word, label 1 from another, label 2 never occurs."""
    rng = np.random.default_rng(3)
    picked = [[w for w in WORDS if rng.random() < 0.5] for _ in range(240)]
    rows = [(" ".join(p), [int("red" in p), int("flat" in p), 0]) for p in picked]
    return spark.createDataFrame(rows, "text string, labels array<int>").repartition(3)


def test_pipeline_is_saved_and_loaded(spark, texts, tmp_path):
    stages = [Tokenizer(inputCol="text", outputCol="words"), HashingTF(inputCol="words", outputCol="features", numFeatures=64),
              MultilabelLogisticRegression(strength=5.0)]
    fitted = Pipeline(stages=stages).fit(texts)
    fitted.write().save(str(tmp_path / "model"))
    want = fitted.transform(texts).select("text", "labels", "probability", "prediction").collect()
    assert all(r["labels"] == r["prediction"] and r["probability"][2] == 0 for r in want)
    loaded = PipelineModel.load(str(tmp_path / "model"))
    assert sorted(loaded.transform(texts).select("text", "labels", "probability", "prediction").collect()) == sorted(want)


def test_gradient_vanishes_for_dense_and_sparse_rows(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(60, 4)).round(2)
    y = (x[:, 0] + rng.normal(size=60) > 0).astype(int)
    rows = [(Vectors.dense(v) if i % 2 else Vectors.sparse(4, range(4), v), [int(t)]) for i, (v, t) in enumerate(zip(x, y))]
    w = MultilabelLogisticRegression(strength=2.0).fit(spark.createDataFrame(rows, ["features", "labels"])).weights[0]
    full = np.column_stack([x, np.ones(60)])
    assert np.linalg.norm(w + 2 * full.T @ (1 / (1 + np.exp(-full @ w)) - y)) < 1e-5


def test_cross_validation_picks_the_better_strength(spark, texts):
    features = HashingTF(inputCol="words", outputCol="features", numFeatures=64).transform(
        Tokenizer(inputCol="text", outputCol="words").transform(texts))
    trainer = MultilabelLogisticRegression()
    grid = ParamGridBuilder().addGrid(trainer.strength, [1e-6, 5.0]).build()
    best = CrossValidator(estimator=trainer, estimatorParamMaps=grid, evaluator=MicroF1Evaluator(), numFolds=2, seed=1).fit(features)
    assert best.avgMetrics[1] > 0.99 > best.avgMetrics[0]
    assert best.bestModel.getOrDefault("strength") == 5.0


def test_rows_without_labels(spark):
    rows = [(Vectors.dense([1.0]), [1]), (Vectors.dense([-1.0]), [0]), (None, [1]), (Vectors.dense([2.0]), None)]
    df = spark.createDataFrame(rows, ["features", "labels"])
    model = MultilabelLogisticRegression().fit(df)
    assert model.transform(df).count() == 4
    with pytest.raises(ValueError, match="no row with labels"):
        MultilabelLogisticRegression().fit(df.filter("labels is null"))

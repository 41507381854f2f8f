"""A fitted text classifier as tables: save it once, score texts with it later without fitting."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscope.operators import features, logreg
from labelscope.operators import scores as S
from labelscope.session import write_parquet
from labelscope.sources.results import path_exists
from labelscope.spec import LabelSpec

TABLES = ("idf", "coefficients", "labels")


@dataclass(frozen=True)
class TextModel:
    """``idf`` (term, term_index, idf), one row of ``weights`` per label with the intercept last, and the
    class of every label that had only one in training."""

    spec: LabelSpec
    idf: DataFrame
    weights: np.ndarray
    constant: dict[int, float]


def save_model(spark: SparkSession, idf: DataFrame, coefficients: DataFrame, constant: dict[int, float],
               spec: LabelSpec, path: str) -> None:
    """Write the model's tables to new folders under ``path``; the label table comes last and completes it.

    ``coefficients`` has label, term_index (null for the intercept) and coefficient.
    """
    write_parquet(idf.select("term", "term_index", "idf"), f"{path}/idf")
    write_parquet(coefficients.select("label", "term_index", "coefficient"), f"{path}/coefficients")
    rows = [(lab, k, constant.get(k)) for k, lab in enumerate(spec.labels)]
    write_parquet(spark.createDataFrame(rows, "label string, label_pos int, only_class double"), f"{path}/labels")


def is_saved(spark: SparkSession, path: str) -> bool:
    """Whether a complete model was written to ``path``."""
    return path_exists(spark, f"{path}/{TABLES[-1]}/_SUCCESS")


def load_model(spark: SparkSession, path: str, spec: LabelSpec) -> TextModel:
    """Read a saved model.  A missing table raises FileNotFoundError, missing labels or coefficients ValueError."""
    for name in TABLES:
        if not path_exists(spark, f"{path}/{name}/_SUCCESS"):
            raise FileNotFoundError(f"saved model table {name!r} is missing under {path}")
    idf, coefficients, labels = (spark.read.parquet(f"{path}/{name}") for name in TABLES)
    known = {r["label"]: r["only_class"] for r in labels.collect()}  # one row per label
    d = idf.count()
    weights = np.full((spec.k, d + 1), np.nan)
    table = coefficients.toArrow()  # one row per label and vocabulary term
    at = table["term_index"].fill_null(d).to_numpy()
    values, owner = table["coefficient"].to_numpy(), table["label"].to_numpy()
    constant = {}
    for k, label in enumerate(spec.labels):
        if label not in known:
            raise ValueError(f"saved model under {path} does not know label {label!r}")
        if known[label] is not None:
            constant[k] = known[label]
            continue
        own = owner == label
        if own.sum() != d + 1 or len(np.unique(at[own])) != d + 1 or at[own].max() != d:
            raise ValueError(f"saved model under {path} lacks coefficients of label {label!r}")
        weights[k, at[own]] = values[own]
    return TextModel(spec, idf, weights, constant)


def text_vectors(texts: DataFrame, text_col: str, key: str, idf: DataFrame) -> DataFrame:
    """TF-IDF vector of each text by itself: (key, indices, values), unit length; empty without a known term."""
    return features.term_vectors(texts, key, F.array(text_col), idf)


def score_texts(rows: DataFrame, model: TextModel) -> DataFrame:
    """(id, posted_at, probs, preds) for each ingested row from its own text, pred = prob > 0.5.

    Equal texts are scored once, and rows find their scores by the digest of the text.
    """
    spec = model.spec
    clean = f"{spec.text_col}_clean"
    keyed = rows.withColumn("text_key", F.sha2(clean, 256))
    texts = keyed.select("text_key", clean).dropDuplicates(["text_key"])
    logits = logreg.score_logistic(text_vectors(texts, clean, "text_key", model.idf), ["text_key"],
                                   np.nan_to_num(model.weights, nan=0.0))
    probs = [F.lit(model.constant[k]) if k in model.constant
             else F.lit(1.0) / (F.lit(1.0) + F.exp(-F.element_at("logits", k + 1))) for k in range(spec.k)]
    scored = logits.select("text_key", F.array(*probs).alias("probs"))
    return keyed.select("text_key", spec.id_col, "posted_at").join(scored, "text_key").select(
        spec.id_col, "posted_at", "probs", S.predict(F.col("probs"), 0.5, True).alias("preds"))

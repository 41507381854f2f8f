"""Quality scores: held-out accuracy, what may influence a score, and odd rows."""

import os
import zlib

import numpy as np
from pyspark.sql import functions as F

from labelscope.llm.boosting import fit
from labelscope.llm.quality import document_quality, keep_good_documents, score_documents


def auc(scores, labels):
    order = np.argsort(np.argsort(scores)) + 1
    good = labels == 1
    return (order[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(0)
    rows = rng.standard_normal((4000, 3))
    labels = ((rows[:, 0] > 0) ^ (rows[:, 1] > 0.5)).astype(float)
    model = fit(rows[:3000], labels[:3000])
    assert ((model.score(rows[3000:]) >= 0.5) == labels[3000:]).mean() > 0.95


def test_held_out_documents_are_scored_well(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    got = document_quality(spark, folder).toPandas()
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert len(got) == docs.count()
    assert (got.held_out == [zlib.crc32(str(i).encode()) % 3 == 1 for i in got.doc_id]).all()
    assert got.score.between(0, 1).all() and (got.predicted == (got.score >= 0.5)).all()
    both = got.merge(spark.read.parquet(f"{folder}/labels.parquet").toPandas(), on="doc_id")
    both = both[both.held_out]
    print("AUC", auc(both.score.to_numpy(), both.quality.to_numpy()), "accuracy", (both.predicted == both.quality).mean())
    assert auc(both.score.to_numpy(), both.quality.to_numpy()) > 0.9
    assert (both.predicted == both.quality).mean() > 0.9


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame(
        [(1, "some text", 9.0), (2, None, 9.0), (None, "", 9.0), (2, "x" * 300_000, 9.0)], "doc_id long, text string, quality_score double"
    )
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 7)], "doc_id long, quality int")
    got = score_documents(docs, labels).collect()
    assert len(got) == 4 and all(r.score == 0.5 and r.predicted == 1 for r in got)
    kept = keep_good_documents(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 4
    assert score_documents(docs.where("false"), labels.where("false")).collect() == []


def test_labels_of_held_out_documents_change_nothing(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    flipped = labels.withColumn("quality", F.when(held_out, 1 - F.col("quality")).otherwise(F.col("quality")))
    assert sorted(score_documents(docs, labels).collect()) == sorted(score_documents(docs, flipped).collect())

"""Streaming jobs end with the same rows as their batch versions, and survive a restart."""

import os

from pyspark.sql import functions as F

from labelscope.operators import scores as S
from labelscope.plans import corpus, evaluation, streams
from labelscope.spec import DEFAULT_SPEC as SPEC
from labelscope.streaming import jobs


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_ingest_and_restart(spark, sf0001, tmp_path):
    batch = corpus.ingest_comments(spark, sf0001, out=str(tmp_path / "batch"))
    target, ck = str(tmp_path / "t"), str(tmp_path / "ck")
    first = jobs.run_ingest(spark, sf0001, SPEC, target, ck)
    again = jobs.run_ingest(spark, sf0001, SPEC, target, ck)  # restart: nothing new, nothing repeated
    assert same(first, batch) and same(again, batch)


def test_stream_confusion_counts(spark, sf0001, tmp_path):
    got = streams.stream_confusion_counts(spark, sf0001, out=str(tmp_path / "s"))
    want = evaluation.confusion_counts(spark, sf0001).filter(F.col("model") != "threshold_tuned")
    assert same(got, want)


def test_stream_hourly_rates(spark, sf0001, tmp_path):
    got = streams.stream_label_rates_hourly(spark, sf0001, out=str(tmp_path / "h")).select(
        "window_start", "label", "comment_count", "positive_count")
    ing = corpus.ingested(spark, sf0001)[1]
    cells = F.array(*[F.struct(F.lit(lab).alias("label"), F.col(lab).alias("v")) for lab in SPEC.labels])
    want = ing.filter("posted_at IS NOT NULL").select(
        F.date_trunc("hour", "posted_at").alias("window_start"), F.inline(cells)).groupBy("window_start", "label").agg(
        F.count(F.lit(1)).alias("comment_count"), F.count_if(F.col("v") == 1).alias("positive_count"))
    assert same(got, want)


def test_late_outputs_count_after_a_restart(spark, sf0001, tmp_path):
    outputs = spark.read.parquet(f"{sf0001}/model_outputs.parquet")
    first = F.crc32(F.col("comment_id").cast("binary")) % 2 == 0
    late = outputs.filter(~first).withColumn("scored_at", F.expr("scored_at - interval 20 days"))
    table, truth = tmp_path / "in" / "model_outputs.parquet", S.truth(corpus.ingested(spark, sf0001)[1], SPEC)

    def counts():
        return jobs.run_confusion_counts(spark, str(tmp_path / "in"), truth, SPEC, str(tmp_path / "t"), str(tmp_path / "ck"))

    outputs.filter(first).coalesce(1).write.parquet(str(table))
    counts()
    late.unionByName(outputs.filter(first).limit(50)).coalesce(1).write.mode("append").parquet(str(table))  # and some repeats
    want = evaluation.confusion_counts(spark, sf0001).filter(F.col("model") != "threshold_tuned")
    assert same(counts(), want)


def test_outputs_a_moment_apart_both_count(spark, sf0001, tmp_path):
    for name in os.listdir(sf0001):
        if name != "model_outputs.parquet":
            os.symlink(f"{sf0001}/{name}", tmp_path / name)
    outputs = spark.read.parquet(f"{sf0001}/model_outputs.parquet")
    twins = outputs.withColumn("scored_at", F.expr("scored_at + interval 100 microseconds"))
    outputs.unionByName(twins).coalesce(1).write.parquet(str(tmp_path / "model_outputs.parquet"))
    want = evaluation.confusion_counts(spark, str(tmp_path)).filter(F.col("model") != "threshold_tuned")
    assert same(streams.stream_confusion_counts(spark, str(tmp_path), out=str(tmp_path / "s")), want)

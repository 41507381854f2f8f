"""Streaming jobs over the corpus and the model outputs.

Each job keeps its progress and state in a checkpoint folder; stopping it at any point
and starting it again with the same folders neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscope.functions.hashing import row_digest
from labelscope.operators import ingest as I
from labelscope.operators import scores as S
from labelscope.operators.text_model import TextModel, score_texts
from labelscope.spec import LabelSpec
from labelscope.streaming.sinks import commit_batch, read_batches, read_latest_batch, table_stream


def ingest_stream(spark: SparkSession, folder: str, spec: LabelSpec, schema) -> DataFrame:
    """Comments read as a stream with exactly the batch ingest rules (label check included)."""
    return I.ingest(table_stream(spark, folder, "comments", schema), spec)


def run_ingest(spark: SparkSession, folder: str, spec: LabelSpec, target: str, checkpoint: str) -> DataFrame:
    """Append ingested rows to a parquet table through the file sink (exactly once) and run
    until the available input is consumed.  Returns the target table."""
    schema = spark.read.parquet(f"{folder.rstrip('/')}/comments.parquet").schema
    q = (ingest_stream(spark, folder, spec, schema).writeStream.format("parquet")
         .option("checkpointLocation", checkpoint).outputMode("append")
         .trigger(availableNow=True).start(target))
    q.awaitTermination()
    return spark.read.parquet(target)


SCORED_SCHEMA = "comment_id string, posted_at timestamp, probs array<double>, preds array<int>"


def run_scoring(spark: SparkSession, folder: str, model: TextModel, target: str,
                checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Score comments arriving as a stream with a model fixed before the stream starts;
    each micro-batch is committed once into ``target``."""
    spec = model.spec
    schema = spark.read.parquet(f"{folder.rstrip('/')}/comments.parquet").schema
    stream = I.ingest(table_stream(spark, folder, "comments", schema, max_files_per_trigger), spec)

    def write(batch: DataFrame, batch_id: int) -> None:
        commit_batch(score_texts(batch, model), target, batch_id)

    q = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start()
    q.awaitTermination()
    return read_batches(spark, target, spark.createDataFrame([], SCORED_SCHEMA).schema).select(
        "comment_id", "posted_at", "probs", "preds")


COUNTS_SCHEMA = "model string, label string, label_pos int, tp bigint, fp bigint, fn bigint, tn bigint"


def run_confusion_counts(spark: SparkSession, folder: str, truth_rows: DataFrame, spec: LabelSpec,
                         target: str, checkpoint: str, models=("baseline", "class_weight_balanced", "distilbert")) -> DataFrame:
    """Running confusion counts per model and label as model outputs stream in.

    Exact repeats are dropped across micro-batches, however late they arrive: the checkpoint keeps a
    digest of every row.  The counts are state in the checkpoint too; each micro-batch rewrites the
    result table as a new committed version.
    """
    schema = spark.read.parquet(f"{folder.rstrip('/')}/model_outputs.parquet").schema
    stream = table_stream(spark, folder, "model_outputs", schema)
    outs = stream.filter((F.col("split") == "validation") & F.col("model").isin(*models))
    outs = outs.withColumn("row_digest", row_digest(outs)).dropDuplicates(["row_digest"])
    outs = outs.withColumn("prob", F.coalesce(F.col("probs"), F.transform(F.col("logits"), lambda z: F.lit(1.0) / (F.lit(1.0) + F.exp(-z.cast("double"))))))
    joined = S.with_missing_scores(outs, spec).select("model", spec.id_col, "prob").join(truth_rows.select(spec.id_col, "y"), spec.id_col)
    pred = S.predict(F.col("prob"), 0.5, S.is_strict(F.col("model")))
    cells = S.long_form(joined.withColumn("pred", pred), spec, ["model", spec.id_col], ["y", "pred"])
    y, p = F.col("y") == 1, F.col("pred") == 1
    counts = cells.groupBy("model", "label", "label_pos").agg(
        F.count_if(y & p).alias("tp"), F.count_if(~y & p).alias("fp"),
        F.count_if(y & ~p).alias("fn"), F.count_if(~y & ~p).alias("tn"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        commit_batch(batch, target, batch_id)

    q = counts.writeStream.outputMode("complete").foreachBatch(write).option(
        "checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return read_latest_batch(spark, target, spark.createDataFrame([], COUNTS_SCHEMA).schema)


RATES_SCHEMA = "window_start timestamp, label string, comment_count bigint, positive_count bigint"


def hourly_label_counts(ingested: DataFrame, spec: LabelSpec, delay: str = "30 days") -> DataFrame:
    """Per UTC hour of posted_at and label: rows and positives (watermarked on posted_at)."""
    cells = F.array(*[F.struct(F.lit(lab).alias("label"), F.col(lab).alias("v")) for lab in spec.labels])
    rows = ingested.filter(F.col("posted_at").isNotNull()).withWatermark("posted_at", delay)
    return rows.select(F.window("posted_at", "1 hour").alias("window"), F.inline(cells)).groupBy(
        "window", "label").agg(F.count(F.lit(1)).alias("comment_count"), F.count_if(F.col("v") == 1).alias("positive_count"))


def run_hourly_label_rates(spark: SparkSession, folder: str, spec: LabelSpec, target: str, checkpoint: str,
                           delay: str = "30 days") -> DataFrame:
    """Append each hourly window once the watermark closes it (file sink, exactly once).

    When the input is consumed, windows still open are read from the aggregation state of
    the checkpoint, so the returned table covers every window with a row.
    """
    schema = spark.read.parquet(f"{folder.rstrip('/')}/comments.parquet").schema
    agg = hourly_label_counts(ingest_stream(spark, folder, spec, schema), spec, delay)
    out = agg.select(F.col("window.start").alias("window_start"), "label", "comment_count", "positive_count")
    q = (out.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
         .trigger(availableNow=True).start(target))
    q.awaitTermination()
    closed = spark.read.parquet(target).select("window_start", "label", "comment_count", "positive_count")
    # The state holds the aggregation buffers of the open windows: one count per aggregate, in order.
    # Struct casts are positional, which names the two count buffers.
    state = spark.read.format("statestore").load(checkpoint).select(
        "key", F.col("value").cast("struct<comment_count:bigint,positive_count:bigint>").alias("v"))
    open_rows = state.select(
        F.col("key.window.start").alias("window_start"), F.col("key.label").alias("label"),
        F.col("v.comment_count").alias("comment_count"), F.col("v.positive_count").alias("positive_count"),
    )
    rows = closed.unionByName(open_rows)
    return rows.withColumn("positive_rate", F.col("positive_count") / F.col("comment_count"))

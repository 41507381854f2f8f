"""Micro-batch commits happen once per batch id."""

from labelscope.streaming.sinks import commit_batch, committed_batches, read_batches


def test_commit_is_idempotent(spark, tmp_path):
    target = str(tmp_path / "t")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    commit_batch(df, target, 0)
    commit_batch(df, target, 0)  # a replayed batch is skipped
    commit_batch(df.limit(1), target, 1)
    assert committed_batches(spark, target) == [0, 1]
    assert read_batches(spark, target, df.schema).count() == 3

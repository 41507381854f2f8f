"""The whole pipeline over the stored documents, checked stage by stage."""

from pyspark.sql import functions as F

import corpus_pipeline
from labelscope.llm.simhash import fingerprints


def test_stages_take_effect(spark, sf001):
    half = F.when(F.col("doc_id") % 2 == 0, "src0").otherwise(F.col("source"))  # one source holds half of the rows
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("source", half)
    before, results = docs, {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = after = stage(spark, before, sf001).cache()
        if name != "packing":
            assert after.columns == docs.columns
        before = after
    good, single, clean, mixed, packed = results.values()
    assert 0 < single.count() < good.count() < docs.count()
    codes = [r.fingerprint % 2**64 for r in fingerprints(single, 3).collect()]
    assert len(codes) == len(set(codes))
    assert clean.count() == single.count() and clean.where("text rlike '[a-z]@[a-z]+[.][a-z]'").count() == 0
    ids = {r.doc_id for r in single.collect()}
    assert {r.doc_id for r in mixed.collect()} == ids == {r.doc_id for r in packed.collect()}
    assert mixed.count() > clean.count()

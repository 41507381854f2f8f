"""From raw documents to packed training sequences.

Each stage is a function of (spark, documents, folder) that returns a DataFrame.  Its result is written as
Parquet and read again as the documents of the next stage, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from labelscope.llm.mixing import mix_sources
from labelscope.llm.packing import pack_documents
from labelscope.llm.personal_data import sanitise
from labelscope.llm.quality import keep_good_documents
from labelscope.llm.simhash import keep_one_per_group
from labelscope.llm.tables import read_table, stored


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the classifier, learned from the folder's labels, does not reject."""
    return keep_good_documents(docs, read_table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are close."""
    return keep_one_per_group(spark, docs)


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take personal data, and the terms that give it away, out of the texts."""
    return sanitise(spark, docs)


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources until the sources reach their target weights."""
    return mix_sources(spark, docs).select(*docs.columns)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokenised texts into training sequences; the tokenizer's folder is in TOKENIZER_DIR."""
    return pack_documents(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", quality),
    ("near-duplicate documents", near_duplicates),
    ("personal data", personal_data),
    ("mixing sources", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs

"""Corpus jobs: ingest, audit, profile, splits and text features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscope.operators import audit, features, ingest, profile, split
from labelscope.session import run_dir, write_parquet
from labelscope.sources.tables import read_label_spec, read_table
from labelscope.spec import LabelSpec


def load_corpus(spark: SparkSession, folder: str) -> tuple[LabelSpec, DataFrame]:
    """The label spec of the folder's catalog and the raw comments table."""
    return read_label_spec(spark, folder), read_table(spark, folder, "comments")


def ingested(spark: SparkSession, folder: str) -> tuple[LabelSpec, DataFrame]:
    spec, raw = load_corpus(spark, folder)
    return spec, ingest.ingest(raw, spec)


def ingest_comments(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Check columns, count missing cells, ingest, and write the ingested corpus as a table."""
    spec, raw = load_corpus(spark, folder)
    out = out or run_dir(spark, "ingest")
    write_parquet(ingest.missing_values(raw, spec), f"{out}/missing_values")
    return write_parquet(ingest.ingest(raw, spec), f"{out}/comments")


def required_columns(spark: SparkSession, folder: str) -> DataFrame:
    spec, raw = load_corpus(spark, folder)
    report = ingest.required_columns(spark, raw, spec)
    ingest.require_columns(raw, spec)
    return report


def missing_values(spark: SparkSession, folder: str) -> DataFrame:
    spec, raw = load_corpus(spark, folder)
    return ingest.missing_values(raw, spec)


def label_domain(spark: SparkSession, folder: str) -> DataFrame:
    spec, raw = load_corpus(spark, folder)
    complete = ingest.drop_incomplete(ingest.map_missing(raw, spec), spec)
    domain = ingest.label_domain(complete, spec)
    ingest.raise_on_invalid_labels(domain)
    return domain


def corrupted_rows(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    spec, ing = ingested(spark, folder)
    out = out or run_dir(spark, "corrupted")
    return write_parquet(audit.corrupted_rows(ing, spec), f"{out}/corrupted_rows")


def duplicate_summary(spark: SparkSession, folder: str) -> DataFrame:
    spec, ing = ingested(spark, folder)
    return audit.duplicate_summary(ing, spec)


def repeated_text_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Texts under several comment ids: where they straddle the split and where their labels disagree."""
    spec, ing = ingested(spark, folder)
    return audit.repeated_texts(ing, spec)


def audit_corpus(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The whole audit: every report is written before invalid labels raise.  Returns (check, count)."""
    spec, raw = load_corpus(spark, folder)
    ingest.require_columns(raw, spec)
    out = out or run_dir(spark, "audit")
    missing = write_parquet(ingest.missing_values(raw, spec), f"{out}/missing_values")
    complete = ingest.drop_incomplete(ingest.map_missing(raw, spec), spec)
    domain = write_parquet(ingest.label_domain(complete, spec), f"{out}/label_domain")
    ing = ingest.ingest(raw, spec, check_labels=False)
    corrupted = write_parquet(audit.corrupted_rows(ing, spec), f"{out}/corrupted_rows")
    dups = write_parquet(audit.duplicate_summary(ing, spec), f"{out}/duplicate_summary")
    spark_rows = [
        missing.select(F.concat(F.lit("missing_"), "column").alias("check"), F.col("missing_count").alias("count")),
        raw.agg(F.count(F.lit(1)).alias("count")).select(F.lit("rows_read").alias("check"), "count"),
        # Every complete row has one value of the first label, so the domain knows their number.
        domain.filter("label_pos = 0").agg(F.coalesce(F.sum("row_count"), F.lit(0)).alias("count")).select(
            F.lit("rows_kept").alias("check"), "count"),
        domain.agg(F.count_if(~F.col("is_valid")).alias("count")).select(F.lit("invalid_label_values").alias("check"), "count"),
        corrupted.agg(F.count(F.lit(1)).alias("count")).select(F.lit("corrupted_text").alias("check"), "count"),
        dups.select("check", "count"),
    ]
    summary = spark_rows[0]
    for part in spark_rows[1:]:
        summary = summary.unionByName(part)
    summary = write_parquet(summary.select("check", F.col("count").cast("bigint")), f"{out}/audit_summary")
    ingest.raise_on_invalid_labels(domain)
    return summary


def text_lengths(spark: SparkSession, folder: str) -> DataFrame:
    spec, ing = ingested(spark, folder)
    return profile.text_lengths(ing, spec)


def text_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    spec, ing = ingested(spark, folder)
    return profile.text_length_stats(profile.with_text_lengths(ing, spec))


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    spec, ing = ingested(spark, folder)
    return profile.label_distribution(ing, spec)


def label_count_summary(spark: SparkSession, folder: str) -> DataFrame:
    spec, ing = ingested(spark, folder)
    return profile.label_count_summary(ing, spec)


def cooccurrence_matrix(spark: SparkSession, folder: str) -> DataFrame:
    spec, ing = ingested(spark, folder)
    return profile.cooccurrence_matrix(ing, spec)


def label_pairs(spark: SparkSession, folder: str) -> DataFrame:
    spec, ing = ingested(spark, folder)
    return profile.label_pairs(ing, spec)


def profile_corpus(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the enriched corpus, then every profile report computed from exactly those rows."""
    spec, ing = ingested(spark, folder)
    out = out or run_dir(spark, "profile")
    cols = [spec.id_col, f"{spec.text_col}_original", f"{spec.text_col}_clean", *spec.labels,
            "text_length", "word_count", "num_positive_labels"]
    enriched = write_parquet(profile.with_text_lengths(ing, spec).select(*cols), f"{out}/corpus")
    write_parquet(profile.text_length_stats(enriched), f"{out}/text_length_stats")
    write_parquet(profile.label_distribution(enriched, spec), f"{out}/label_distribution")
    write_parquet(profile.label_count_summary(enriched, spec), f"{out}/label_count_summary")
    write_parquet(profile.cooccurrence_matrix(enriched, spec), f"{out}/cooccurrence_matrix")
    write_parquet(profile.label_pairs(enriched, spec), f"{out}/label_pairs")
    return enriched


def holdout_split(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    spec, ing = ingested(spark, folder)
    out = out or run_dir(spark, "holdout")
    write_parquet(split.split_sizes(ing, spec), f"{out}/split_sizes")
    return split.holdout_split(ing, spec)


def exact_holdout_split(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The split in which validation holds exactly a fifth of the rows; the sizes are written beside it."""
    spec, ing = ingested(spark, folder)
    out = out or run_dir(spark, "exact-holdout")
    rows = write_parquet(split.exact_holdout_split(ing, spec), f"{out}/rows")
    write_parquet(rows.groupBy("is_validation").agg(F.count(F.lit(1)).alias("row_count")), f"{out}/split_sizes")
    return rows


def tuning_split(spark: SparkSession, folder: str) -> DataFrame:
    spec, ing = ingested(spark, folder)
    return split.tuning_split(ing, spec)


def head_sample(spark: SparkSession, folder: str) -> DataFrame:
    spec, ing = ingested(spark, folder)
    return split.head_sample(ing, spec)


def word_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    spec, ing = ingested(spark, folder)
    return features.word_ngrams(ing, spec)


def fit_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    spec, ing = ingested(spark, folder)
    vocab, _ = features.fit_vocabulary(split.training_rows(ing, spec), spec)
    return vocab


def idf_weights(spark: SparkSession, folder: str) -> DataFrame:
    spec, ing = ingested(spark, folder)
    vocab, n = features.fit_vocabulary(split.training_rows(ing, spec), spec)
    return features.idf_weights(vocab, n)


def tfidf_features(spark: SparkSession, folder: str) -> DataFrame:
    spec, ing = ingested(spark, folder)
    vocab, n = features.fit_vocabulary(split.training_rows(ing, spec), spec)
    return features.tfidf_features(ing, features.idf_weights(vocab, n), spec)

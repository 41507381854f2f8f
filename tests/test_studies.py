"""Whole jobs from stored tables to their summaries."""

import pytest

from labelscope.plans import corpus
from labelscope.spec import DEFAULT_SPEC

LABELS = DEFAULT_SPEC.labels


def write_comments(spark, folder, rows):
    """Made-up comments: (id, text, label values in order)."""
    schema = "comment_id string, comment_text string, " + ", ".join(f"{label} string" for label in LABELS)
    spark.createDataFrame([(i, t, *labels) for i, t, labels in rows], schema).write.parquet(f"{folder}/comments.parquet")
    return str(folder)


CLEAN, BOTH = ("0",) * 6, ("1", "1", "0", "0", "0", "0")
ROWS = [("1", "one  two", CLEAN), ("1", "one two", BOTH), ("2", "#NAME?", CLEAN), ("3", None, CLEAN), ("4", "four", (None, *"00000")),
        ("5", "five", ("1.0", *"00000"))]


def test_audit_counts_every_check(spark, tmp_path):
    got = corpus.audit_corpus(spark, write_comments(spark, tmp_path, ROWS), out=str(tmp_path / "out")).collect()
    want = {"rows_read": 6, "rows_kept": 4, "invalid_label_values": 0, "corrupted_text": 1, "duplicate_id": 1,
            "duplicate_comment_text_clean": 1, "missing_comment_id": 0, "missing_comment_text": 1,
            **{f"missing_{label}": int(label == LABELS[0]) for label in LABELS}}
    assert len(got) == 14 and {r["check"]: r["count"] for r in got} == want


def test_audit_reports_before_it_raises(spark, tmp_path):
    folder, out = write_comments(spark, tmp_path, [*ROWS, ("6", "six", ("7", *"00000"))]), str(tmp_path / "out")
    with pytest.raises(ValueError, match=f"{LABELS[0]}.*7"):
        corpus.audit_corpus(spark, folder, out=out)
    assert {r["check"]: r["count"] for r in spark.read.parquet(f"{out}/audit_summary").collect()}["invalid_label_values"] == 1
    nothing = write_comments(spark, tmp_path / "empty", [("1", None, CLEAN)])
    assert {r["check"]: r["count"] for r in corpus.audit_corpus(spark, nothing, out=str(tmp_path / "none")).collect()}["rows_kept"] == 0


def test_profile_writes_reports_of_the_same_rows(spark, tmp_path):
    rows = corpus.profile_corpus(spark, write_comments(spark, tmp_path, ROWS), out=str(tmp_path / "out")).collect()
    assert sorted((r["comment_id"], r["text_length"], r["word_count"], r["num_positive_labels"]) for r in rows) == [
        ("1", 7, 2, 0), ("1", 7, 2, 2), ("2", 6, 1, 0), ("5", 4, 1, 1)]
    pairs = spark.read.parquet(str(tmp_path / "out" / "label_pairs")).collect()
    assert [tuple(r)[:2] for r in pairs if r[1]] == [(" + ".join(LABELS[:2]), 1)]

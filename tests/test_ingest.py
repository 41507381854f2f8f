"""Ingest rules on small made-up rows, including dirty and edge inputs."""

import pytest

from labelscope.operators import ingest
from labelscope.spec import DEFAULT_SPEC as SPEC

COLS = "comment_id string, comment_text string, toxic string, severe_toxic string, obscene string, threat string, " \
       "insult string, identity_hate string, posted_at timestamp"


def frame(spark, rows):
    # Every text below is made up for the test.
    return spark.createDataFrame([(*r, None) for r in rows], COLS)


def zeros(i, text, *labels):
    labs = list(labels) + ["0"] * (6 - len(labels))
    return (str(i), text, *labs)


def test_missing_columns_are_all_named(spark):
    df = spark.createDataFrame([("1", "x")], "comment_id string, toxic string")
    with pytest.raises(ValueError) as err:
        ingest.require_columns(df, SPEC)
    msg = str(err.value)
    assert all(c in msg for c in ["comment_text", "severe_toxic", "identity_hate"])
    report = {r["column"]: r["is_present"] for r in ingest.required_columns(spark, df, SPEC).collect()}
    assert report["comment_id"] and not report["comment_text"]


def test_missing_strings_and_drop(spark):
    rows = [zeros(1, "NA"), zeros(2, "fine text"), zeros(3, " #N/A"), zeros(4, "ok", "NA"), (None, "x", *["0"] * 6),
            zeros(5, "n/a"), zeros(6, "")]
    df = frame(spark, rows)
    missing = {r["column"]: r["missing_count"] for r in ingest.missing_values(df, SPEC).collect()}
    assert missing["comment_text"] == 3 and missing["toxic"] == 1 and missing["comment_id"] == 1
    kept = {r["comment_id"] for r in ingest.ingest(df, SPEC).collect()}
    assert kept == {"2", "3"}  # the padded " #N/A" is not missing


def test_label_values(spark):
    ok = frame(spark, [zeros(1, "a", "1.0", "0.0"), zeros(2, "b", "+1e0 ")])
    got = {r["comment_id"]: (r["toxic"], r["severe_toxic"]) for r in ingest.ingest(ok, SPEC).collect()}
    assert got == {"1": (1, 0), "2": (1, 0)}
    for bad in ("2", "-1", "0.5", "yes", "1D", "0x1p0", "1f", "Infinity"):
        df = frame(spark, [zeros(1, "a", bad)])
        with pytest.raises(Exception) as err:
            ingest.ingest(df, SPEC).collect()
        assert "toxic" in str(err.value) and bad in str(err.value)
        complete = ingest.drop_incomplete(ingest.map_missing(df, SPEC), SPEC)
        with pytest.raises(ValueError):
            ingest.raise_on_invalid_labels(ingest.label_domain(complete, SPEC))

"""Queries on the sf0.01 tables against plain pandas versions of the same rules."""

import math
import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from labelscope.plans import approx as approx_jobs
from labelscope.plans import corpus, evaluation
from tests import bruteforce as B


@pytest.fixture(scope="module")
def raw_pd(sf001):
    return pd.read_parquet(os.path.join(sf001, "comments.parquet"))


@pytest.fixture(scope="module")
def ing_pd(raw_pd):
    return B.ingest(raw_pd)


@pytest.fixture(scope="module")
def outputs_pd(sf001):
    return pd.read_parquet(os.path.join(sf001, "model_outputs.parquet"))


def rows(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_ingest_matches(spark, sf001, ing_pd):
    got = corpus.ingested(spark, sf001)[1]
    cols = ["comment_id", "comment_text_original", "comment_text_clean", *B.LABELS]
    want = Counter(tuple(r) for r in ing_pd[cols].itertuples(index=False))
    assert rows(got, cols) == want


def test_missing_values(spark, sf001, raw_pd):
    got = {r["column"]: r["missing_count"] for r in corpus.missing_values(spark, sf001).collect()}
    for c in ["comment_id", "comment_text", *B.LABELS]:
        assert got[c] == int(raw_pd[c].map(lambda v: v is None or v in B.NA).sum())


def test_holdout_split(spark, sf001, ing_pd):
    got = {r["comment_id"]: r["is_validation"] for r in corpus.holdout_split(spark, sf001).collect()}
    assert got == {cid: B.is_validation(cid) for cid in set(ing_pd["comment_id"])}


def test_text_length_stats(spark, sf001, ing_pd):
    got = {r["stat"]: r for r in corpus.text_length_stats(spark, sf001).collect()}
    lengths = ing_pd["comment_text_clean"].map(len).to_numpy()
    words = ing_pd["comment_text_clean"].map(lambda t: len(t.split(" ")) if t else 0).to_numpy()
    for col, v in (("text_length", lengths), ("word_count", words)):
        assert got["count"][col] == len(v)
        assert got["mean"][col] == pytest.approx(v.mean())
        assert got["std"][col] == pytest.approx(v.std(ddof=1))
        for q, name in ((0.25, "25%"), (0.5, "50%"), (0.75, "75%")):
            assert got[name][col] == pytest.approx(np.percentile(v, q * 100))


def test_vocabulary_and_tfidf(spark, sf001, ing_pd):
    train = ing_pd[~ing_pd["comment_id"].map(B.is_validation)]
    n = len(train)
    df, total = Counter(), Counter()
    for t in train["comment_text_clean"]:
        c = Counter(B.terms(t))
        total.update(c)
        df.update(c.keys())
    kept = [t for t in df if 3 <= df[t] <= 0.95 * n]
    kept = sorted(sorted(kept), key=lambda t: -total[t])[:50000]
    vocab = sorted(kept)
    got = corpus.fit_vocabulary(spark, sf001).orderBy("term_index").collect()
    assert [r["term"] for r in got] == vocab
    assert all(r["doc_freq"] == df[r["term"]] and r["total_count"] == total[r["term"]] for r in got)
    idf = {t: math.log((1 + n) / (1 + df[t])) + 1 for t in vocab}
    weights = {}
    docs = ing_pd[["comment_id", "comment_text_clean"]].drop_duplicates()
    for cid, group in docs.groupby("comment_id"):
        c = Counter()
        for t in group["comment_text_clean"]:
            c.update(B.terms(t))
        raw = {t: c[t] * idf[t] for t in c if t in idf}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        for t, v in raw.items():
            weights[(cid, t)] = v / norm
    got_w = {(r["comment_id"], r["term"]): r["weight"] for r in corpus.tfidf_features(spark, sf001).collect()}
    assert got_w.keys() == weights.keys()
    assert max(abs(got_w[k] - weights[k]) for k in weights) < 1e-12


@pytest.fixture(scope="module")
def scored_pd(ing_pd, outputs_pd):
    o = B.output_probs(outputs_pd[outputs_pd["split"] == "validation"])
    t = B.truth(ing_pd)
    return o.merge(t, on="comment_id")


def test_confusion_counts(spark, sf001, scored_pd):
    got = {(r["model"], r["label"]): (r["tp"], r["fp"], r["fn"], r["tn"])
           for r in evaluation.confusion_counts(spark, sf001).filter(F.col("model") != "threshold_tuned").collect()}
    for (model, k, lab) in [(m, k, lab) for m in scored_pd["model"].unique() for k, lab in enumerate(B.LABELS)]:
        s = scored_pd[scored_pd["model"] == model]
        y = np.array([r[k] for r in s["y"]])
        p = np.array([r[k] for r in s["prob"]])
        pred = (p > 0.5) if model == "baseline" else (p >= 0.5)
        want = (int(((y == 1) & pred).sum()), int(((y == 0) & pred).sum()),
                int(((y == 1) & ~pred).sum()), int(((y == 0) & ~pred).sum()))
        assert got[(model, lab)] == want


def test_roc_auc(spark, sf001, scored_pd):
    got = {(r["model"], r["label"]): r["roc_auc"] for r in evaluation.roc_auc(spark, sf001).collect()}
    for model in scored_pd["model"].unique():
        s = scored_pd[scored_pd["model"] == model]
        for k, lab in enumerate(B.LABELS):
            want = B.auc(np.array([r[k] for r in s["y"]]), np.array([r[k] for r in s["prob"]]))
            if want is None:
                assert got[(model, lab)] is None
            else:
                assert got[(model, lab)] == pytest.approx(want, abs=1e-12)
    approx = {(r["model"], r["label"]): r["roc_auc"] for r in approx_jobs.approx_roc_auc(spark, sf001).collect()}
    for key, v in got.items():
        assert (approx[key] is None) == (v is None)
        if v is not None:
            assert abs(approx[key] - v) <= 0.002


def test_thresholds(spark, sf001, ing_pd, outputs_pd):
    o = B.output_probs(outputs_pd[(outputs_pd["model"] == "baseline_inner") & (outputs_pd["split"] == "tuning")])
    cells = o.merge(B.truth(ing_pd), on="comment_id")
    got = {r["label"]: r for r in evaluation.tune_thresholds(spark, sf001).collect()}
    for k, lab in enumerate(B.LABELS):
        t, f1 = B.best_threshold(np.array([r[k] for r in cells["y"]]), np.array([r[k] for r in cells["prob"]]))
        assert got[lab]["raw_threshold"] == t
        assert got[lab]["threshold"] == min(max(t, 0.01), 0.99)
        assert got[lab]["best_f1"] == pytest.approx(float(f1), abs=1e-12)


def test_head_sample(spark, sf001, ing_pd):
    got = corpus.head_sample(spark, sf001).collect()
    df = ing_pd.assign(h=ing_pd["comment_id"].map(lambda c: B.unit_hash(f"42:{c}")))
    for side, n, mask in (("train", 3000, df["h"] >= 0.2), ("validation", 1000, df["h"] < 0.2)):
        want = df[mask].sort_values(["h", "comment_id", "comment_text_clean"]).head(n)
        mine = sorted((r for r in got if r["side"] == side), key=lambda r: r["rank"])
        assert [r["comment_id"] for r in mine] == list(want["comment_id"])


def test_duplicates_and_distribution(spark, sf001, ing_pd):
    d = {r["check"]: r["count"] for r in corpus.duplicate_summary(spark, sf001).collect()}
    assert d["duplicate_id"] == len(ing_pd) - ing_pd["comment_id"].nunique()
    assert d["duplicate_comment_text_clean"] == len(ing_pd) - ing_pd["comment_text_clean"].nunique()
    dist = {r["label"]: r["positive_count"] for r in corpus.label_distribution(spark, sf001).collect()}
    assert dist == {lab: int(ing_pd[lab].sum()) for lab in B.LABELS}

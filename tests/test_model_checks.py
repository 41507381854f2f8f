"""Calibration, paired comparison, repeated texts, score curves, saved models and CSV export on small built tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from labelscope.functions.hashing import row_digest
from labelscope.operators import compare, curves, evaluation, text_model
from labelscope.plans import evaluation as jobs
from labelscope.plans import export
from labelscope.spec import LabelSpec

SPEC = LabelSpec(labels=("a", "b"), parent="a", rare=("b",))


def test_calibration_bins_hold_their_lower_limit(spark):
    probs = [0.3, float(np.nextafter(0.3, 0)), 0.7, 1.0, 0.0, None]
    cells = spark.createDataFrame([("m", "a", i % 2, p) for i, p in enumerate(probs)], "model string, label string, y int, prob double")
    got = {r["bin"]: (r["cell_count"], r["mean_prob"], r["positive_rate"]) for r in evaluation.calibration(cells).collect()}
    assert got == {0: (1, 0.0, 0.0), 2: (1, probs[1], 1.0), 3: (1, 0.3, 0.0), 7: (1, 0.7, 0.0), 9: (1, 1.0, 1.0)}


def test_paired_comparison_equals_all_combinations(spark):
    rng = np.random.default_rng(5)
    rows = [(m, int(i), rng.integers(0, 2, 2).tolist(), rng.integers(0, 2, 2).tolist())
            for m in ("x", "y", "z") for i in rng.integers(0, 12, 25)]
    truth = {i: y for _, i, y, _ in rows}
    rows = [(m, i, truth[i], p) for m, i, _, p in rows] + [("other", 1, [0, 0], [0, 0])]
    scored = spark.createDataFrame(rows, "model string, row int, y array<int>, pred array<int>")
    got = {(r["model_a"], r["model_b"], r["label"]): tuple(r)[3:] for r in compare.compare_paired(scored, ("x", "y", "z"), ["row"], SPEC).collect()}
    for a, b in (("x", "y"), ("x", "z"), ("y", "z")):
        for k, label in enumerate(SPEC.labels):
            pairs = [(p[3][k] == p[2][k], q[3][k] == q[2][k]) for p in rows if p[0] == a for q in rows if q[0] == b and q[1] == p[1]]
            n = [pairs.count(x) for x in ((True, True), (True, False), (False, True), (False, False))]
            odd = n[1] + n[2]
            assert got.pop((a, b, label)) == (*n, pytest.approx((n[1] - n[2]) ** 2 / odd) if odd else None)
    assert not got


def auc(y, p):
    pos, neg = p[y == 1], p[y == 0]
    below = np.searchsorted(np.sort(neg), pos, "left") + np.searchsorted(np.sort(neg), pos, "right")
    return below.sum() / 2 / (len(pos) * len(neg))


def test_auc_of_packed_tied_and_separated_scores(spark):
    rng = np.random.default_rng(1)
    n = 6000
    y = (rng.random(n) < 0.3).astype(int)
    scores = {
        "packed": 0.3 + 1e-5 * (rng.random(n) + 0.2 * y),
        "tied": np.round(rng.random(n) * 0.8 + 0.2 * y, 1),
        "separated": 0.3 + 1e-6 * y + 1e-7 * rng.random(n),
    }
    rows = [(name, int(t), float(v)) for name, p in scores.items() for t, v in zip(y, p)]
    cells = spark.createDataFrame(rows, "model string, y int, prob double")
    exact = {r["model"]: r["roc_auc"] for r in curves.roc_auc(cells, ["model"]).collect()}
    near = {r["model"]: r["roc_auc"] for r in curves.binned_auc(cells, ["model"]).collect()}
    for name, p in scores.items():
        assert exact[name] == pytest.approx(auc(y, p), abs=1e-12)
        assert near[name] == pytest.approx(exact[name], abs=0.0012)


def test_saved_model_scores_texts_and_must_be_complete(spark, tmp_path):
    idf = spark.createDataFrame([("good day", 0, 2.0), ("day", 1, 1.0)], "term string, term_index int, idf double")
    coefficients = spark.createDataFrame([("a", 0, 3.0), ("a", 1, -1.0), ("a", None, 0.5)], "label string, term_index int, coefficient double")
    path = str(tmp_path / "model")
    assert not text_model.is_saved(spark, path)
    with pytest.raises(FileNotFoundError, match="idf"):
        text_model.load_model(spark, path, SPEC)
    text_model.save_model(spark, idf, coefficients, {1: 1.0}, SPEC, path)
    model = text_model.load_model(spark, path, SPEC)
    rows = spark.createDataFrame([("1", "good day", None), ("1", "good day", None), ("2", "", None)],
                                 "comment_id string, comment_text_clean string, posted_at timestamp")
    got = sorted((r["comment_id"], r["probs"][0], r["probs"][1], r["preds"]) for r in text_model.score_texts(rows, model).collect())
    z = (3 * 2 - 1) / 5 ** 0.5 + 0.5
    assert [g[1] for g in got] == pytest.approx([1 / (1 + np.exp(-z))] * 2 + [1 / (1 + np.exp(-0.5))])
    assert all(g[2] == 1.0 and g[3] == [1, 1] for g in got)
    text_model.save_model(spark, idf, coefficients.filter("term_index = 0"), {1: 1.0}, SPEC, path + "-partial")
    with pytest.raises(ValueError, match="'a'"):
        text_model.load_model(spark, path + "-partial", SPEC)


def test_row_digest_tells_null_from_empty_and_values_apart(spark):
    df = spark.createDataFrame([("a", "b"), ("ab", ""), ("ab", None), (None, "ab"), ("", "ab"), ("a", "b")], "x string, y string")
    assert df.select(row_digest(df)).distinct().count() == 5


def test_texts_stay_out_of_the_shuffles_of_metrics(spark, sf0001):
    for job in (jobs.per_label_metrics, jobs.roc_auc, jobs.compare_models_paired):
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        below = [line for line in plan.splitlines() if "Aggregate" in line or "Exchange" in line]
        assert below and not [line for line in below if "comment_text" in line]

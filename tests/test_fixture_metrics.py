"""Metrics, thresholds and error analysis on an eight-row, three-label fixture with hand-checked values.

Label a is the parent, b and c are rare.  The fixture has tied scores, a score of exactly
0.5, a child without its parent and a label that is never predicted.
"""

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from labelscope.operators import compare as C
from labelscope.operators import errors as A
from labelscope.operators import evaluation as E
from labelscope.operators import scores as S
from labelscope.operators import thresholds as T
from labelscope.spec import LabelSpec

SPEC = LabelSpec(labels=("a", "b", "c"), parent="a", rare=("b", "c"))
ROWS = [
    (1, (0, 0, 0), (0.1, 0.1, 0.05)),
    (2, (0, 0, 0), (0.6, 0.2, 0.05)),
    (3, (1, 0, 0), (0.9, 0.3, 0.1)),
    (4, (1, 0, 0), (0.4, 0.1, 0.2)),
    (5, (1, 1, 0), (0.8, 0.7, 0.1)),
    (6, (1, 1, 1), (0.7, 0.3, 0.2)),
    (7, (1, 0, 1), (0.3, 0.6, 0.1)),
    (8, (0, 1, 0), (0.4, 0.5, 0.05)),
]


def close(x, frac):
    return x == pytest.approx(float(Fraction(frac)), abs=1e-12)


@pytest.fixture(scope="module")
def scored(spark):
    data = [("m", str(i), f"text {i}", f"text {i}", list(y), list(p)) for i, y, p in ROWS]
    df = spark.createDataFrame(
        data, "model string, comment_id string, comment_text_clean string, comment_text_original string, "
              "y array<int>, prob array<double>")
    return df.withColumn("pred", S.predict(F.col("prob"), 0.5, False)).cache()


@pytest.fixture(scope="module")
def cells(scored):
    return S.cells(scored, SPEC).cache()


def by_label(df, key="label"):
    return {r[key]: r for r in df.collect()}


def test_confusion_counts(cells):
    c = by_label(E.confusion_counts(cells))
    assert [(c[x]["tp"], c[x]["fp"], c[x]["fn"], c[x]["tn"]) for x in "abc"] == [(3, 1, 2, 2), (2, 1, 1, 4), (0, 0, 2, 6)]


def test_per_label_f1(cells):
    m = by_label(E.per_label_metrics(E.confusion_counts(cells)))
    assert close(m["a"]["f1"], "2/3") and close(m["b"]["f1"], "2/3") and m["c"]["f1"] == 0.0
    assert m["c"]["precision"] == 0.0  # zero denominator gives 0


def test_averages_hamming_exact(cells, scored):
    counts = E.confusion_counts(cells)
    f = E.f1_averages(counts).collect()[0]
    assert close(f["micro_f1"], "10/17") and close(f["macro_f1"], "4/9") and close(f["weighted_f1"], "8/15")
    assert close(E.hamming_loss(counts).collect()[0]["hamming_loss"], "7/24")
    rs = E.row_stats(scored).collect()[0]
    assert close(rs["exact_match_accuracy"], "1/2")
    assert close(rs["average_predicted_labels"], "7/8")
    assert close(rs["samples_f1"], "7/16")


def test_roc_auc(cells):
    auc = by_label(E.roc_auc(cells))
    assert close(auc["a"]["roc_auc"], "23/30") and close(auc["b"]["roc_auc"], "5/6")
    assert close(auc["c"]["roc_auc"], "19/24")
    assert close(E.macro_roc_auc(E.roc_auc(cells)).collect()[0]["macro_roc_auc"], "287/360")
    assert close(E.micro_roc_auc(cells).collect()[0]["micro_roc_auc"], "23/28")


def test_single_class_auc_is_null(spark):
    df = spark.createDataFrame([("m", "1", "a", 0, 0, 0, 0.2), ("m", "2", "a", 0, 0, 0, 0.4)],
                               "model string, comment_id string, label string, label_pos int, y int, pred int, prob double")
    assert E.roc_auc(df).collect()[0]["roc_auc"] is None


def test_tuned_thresholds(cells):
    tcells = cells.select("label", "label_pos", "comment_id", "y", "prob")
    thr = by_label(T.tune_thresholds(T.pr_curve(tcells)))
    assert thr["a"]["threshold"] == 0.3 and close(thr["a"]["best_f1"], "5/6")
    assert thr["b"]["threshold"] == 0.3 and close(thr["b"]["best_f1"], "3/4")
    assert thr["c"]["threshold"] == 0.1 and close(thr["c"]["best_f1"], "4/7")


def test_threshold_clip_and_lowest_tie(spark):
    # Best F1 at 0.001 is clipped to 0.01; two thresholds with equal F1: the lower wins.
    df = spark.createDataFrame(
        [("1", "x", 0, 1, 0.001), ("2", "x", 0, 0, 0.0005), ("3", "y", 1, 1, 0.9), ("4", "y", 1, 0, 0.5),
         ("5", "y", 1, 0, 0.3), ("6", "y", 1, 1, 0.2)],
        "comment_id string, label string, label_pos int, y int, prob double")
    thr = by_label(T.tune_thresholds(T.pr_curve(df)))
    assert thr["x"]["raw_threshold"] == 0.001 and thr["x"]["threshold"] == 0.01
    # F1 is 2/3 both at 0.9 (1, 0, 1) and at 0.2 (2, 2, 0): the lower threshold wins.
    assert thr["y"]["raw_threshold"] == 0.2 and close(thr["y"]["best_f1"], "2/3")


def test_group_performance(scored):
    g = by_label(A.group_performance(scored), "group")
    assert g["clean_comments"]["comment_count"] == 2 and close(g["clean_comments"]["exact_match_accuracy"], "1/2")
    assert g["clean_comments"]["micro_recall"] is None and g["clean_comments"]["micro_f1"] is None
    assert g["clean_comments"]["false_negative_comment_rate"] == 0.0
    s, m = g["single_label_comments"], g["multi_label_comments"]
    assert (s["comment_count"], m["comment_count"]) == (3, 3)
    assert close(s["exact_match_accuracy"], "2/3") and close(s["micro_recall"], "2/3") and close(s["micro_f1"], "4/5")
    assert close(s["false_negative_comment_rate"], "1/3")
    assert close(m["exact_match_accuracy"], "1/3") and close(m["micro_recall"], "3/7") and close(m["micro_f1"], "6/11")
    assert close(m["false_negative_comment_rate"], "2/3")


def test_partial_misses(scored):
    p = by_label(A.partial_misses(scored, SPEC), "specific_label")
    assert (p["b"]["true_pair_count"], p["b"]["toxic_caught_count"], p["b"]["partial_miss_count"]) == (2, 2, 1)
    assert close(p["b"]["partial_miss_rate"], "1/2")
    assert (p["c"]["true_pair_count"], p["c"]["toxic_caught_count"], p["c"]["partial_miss_count"]) == (2, 1, 1)
    assert p["c"]["partial_miss_rate"] == 1.0
    assert p["b"]["is_rare_label"] and p["c"]["is_rare_label"]


def test_partial_miss_rate_null_when_parent_never_predicted(spark):
    df = spark.createDataFrame([("m", "1", "t", "t", [1, 1, 0], [0.1, 0.2, 0.0], [0, 0, 0])],
                               "model string, comment_id string, comment_text_clean string, comment_text_original string, "
                               "y array<int>, prob array<double>, pred array<int>")
    p = by_label(A.partial_misses(df, SPEC), "specific_label")
    assert p["b"]["partial_miss_rate"] is None and p["b"]["true_pair_count"] == 1


def test_cooccurrence_errors(scored):
    rows = {(r["label_a"], r["label_b"]): r for r in A.cooccurrence_errors(scored, SPEC).collect()}
    assert set(rows) == {("a", "b"), ("a", "c"), ("b", "c")}
    ab, ac, bc = rows[("a", "b")], rows[("a", "c")], rows[("b", "c")]
    assert ab["true_cooccurrence_count"] == 2 and close(ab["both_labels_detected_rate"], "1/2")
    assert ab["both_labels_missed_rate"] == 0.0
    assert ac["true_cooccurrence_count"] == 2 and ac["both_labels_detected_rate"] == 0.0
    assert close(ac["both_labels_missed_rate"], "1/2")
    assert bc["true_cooccurrence_count"] == 1 and bc["both_labels_detected_rate"] == 0.0
    assert bc["both_labels_missed_rate"] == 1.0


def test_error_rows_and_lists(scored):
    errs = A.error_rows(scored, SPEC).collect()
    assert len(errs) == 7  # fp + fn over all labels
    assert not [r for r in errs if r["comment_id"] == "8"]  # 0.5 counts as positive under >=
    row7 = [r for r in errs if r["comment_id"] == "7"]
    assert {(r["label"], r["error_type"]) for r in row7} == {
        ("a", "false_negative"), ("b", "false_positive"), ("c", "false_negative")}
    assert row7[0]["true_labels"] == "a, c" and row7[0]["predicted_labels"] == "b"


def test_length_bands(scored):
    rows = A.length_band_errors(scored, SPEC).collect()
    assert len(rows) == 1 and rows[0]["length_band"] == "short" and rows[0]["comment_count"] == 8
    assert close(rows[0]["exact_match_accuracy"], "1/2") and close(rows[0]["micro_f1"], "10/17")


def test_partial_miss_examples(spark):
    probs = [("9", 0.2), ("10", 0.2), ("1", 0.4), ("2", 0.3), ("3", 0.7)]
    df = spark.createDataFrame(
        [("m", i, "t", "t", [1, 1, 0], [0.9, p, 0.1]) for i, p in probs] + [("m", "4", "t", "t", [1, 1, 1], [0.4, 0.1, 0.1])],
        "model string, comment_id string, comment_text_clean string, comment_text_original string, y array<int>, prob array<double>")
    rows = A.partial_miss_examples(df.withColumn("pred", S.predict(F.col("prob"), 0.5, False)), SPEC, k=3).collect()
    # Lowest probability first, ties by id as text; a comment whose parent label was missed too is no partial miss.
    assert sorted((r["rank"], r["comment_id"], r["specific_label_probability"]) for r in rows) == [
        (1, "10", 0.2), (2, "9", 0.2), (3, "2", 0.3)]
    assert {(r["missed_label"], r["true_labels"], r["predicted_labels"]) for r in rows} == {("b", "a, b", "a")}


def test_representative_errors(spark, scored):
    rows = A.representative_errors(A.error_rows(scored, SPEC), SPEC, k=1).collect()
    assert {(r["label"], r["error_type"], r["comment_id"], r["predicted_probability"]) for r in rows} == {
        ("a", "false_positive", "2", 0.6), ("a", "false_negative", "7", 0.3), ("b", "false_positive", "7", 0.6),
        ("b", "false_negative", "6", 0.3), ("c", "false_negative", "7", 0.1)}
    errs = spark.createDataFrame([("m", i, "a", "false_positive", p, "t", "", "a") for i, p in (("1", 0.6), ("2", 0.9), ("10", 0.9))],
                                 "model string, comment_id string, label string, error_type string, prob double, "
                                 "comment_text string, true_labels string, predicted_labels string")
    got = A.representative_errors(errs, SPEC, k=2).collect()
    assert sorted((r["rank"], r["comment_id"]) for r in got) == [(1, "10"), (2, "2")]


def test_compare_groups(scored):
    g = by_label(A.compare_groups(scored), "group")
    assert set(g) == {"single_label", "multi_label"}
    assert close(g["single_label"]["micro_f1"], "4/5") and close(g["multi_label"]["micro_recall"], "3/7")
    assert close(g["multi_label"]["false_negative_comment_rate"], "2/3") and g["single_label"]["comment_count"] == 3


def test_compare_overall(scored, cells):
    row = C.compare_overall(E.confusion_counts(cells), scored, E.roc_auc(cells)).collect()[0]
    want = {"micro_f1": "10/17", "macro_f1": "4/9", "weighted_f1": "8/15", "hamming_loss": "7/24",
            "exact_match_accuracy": "1/2", "macro_roc_auc": "287/360", "average_predicted_labels": "7/8"}
    assert all(close(row[name], value) for name, value in want.items()) and set(row.asDict()) == {"model", *want}


def test_merged_results_and_model_order(spark):
    first = spark.createDataFrame([("a", 1, 0.1), ("b", 2, 0.2)], "model string, n int, average_predicted_labels double")
    later = spark.createDataFrame([("b", 5, "x"), ("z", 3, "x"), ("c", 4, "x")], "model string, n int, other string")
    merged = C.merge_results([first, later], ["model"])
    assert merged.columns == ["model", "n"]
    assert {tuple(r) for r in merged.collect()} == {("a", 1), ("b", 5), ("z", 3), ("c", 4)}
    registry = spark.createDataFrame([("z", 1), ("b", 2), ("a", None)], "model string, display_order int")
    assert [tuple(r) for r in C.order_models(merged, registry).collect()] == [("z", 3, 1), ("b", 5, 2), ("a", 1, 3), ("c", 4, 4)]
    assert C.order_models(first, registry).columns == ["model", "n", "display_rank"]


def test_classification_report(cells, scored):
    rows = by_label(E.classification_report(E.confusion_counts(cells), scored), "row_name")
    want = {"a": ("3/4", "3/5", "2/3", 5), "b": ("2/3", "2/3", "2/3", 3), "c": (0, 0, 0, 2), "micro avg": ("5/7", "1/2", "10/17", 10),
            "macro avg": ("17/36", "19/45", "4/9", 10), "weighted avg": ("23/40", "1/2", "8/15", 10),
            "samples avg": ("1/2", "5/12", "7/16", 10)}
    assert set(rows) == set(want)
    for name, (precision, recall, f1, support) in want.items():
        r = rows[name]
        assert close(r["precision"], precision) and close(r["recall"], recall) and close(r["f1"], f1) and r["support"] == support


def test_overall_and_extended_metrics(cells, scored):
    counts = E.confusion_counts(cells)
    got = {r["metric"]: r["value"] for r in E.overall_metrics(counts, scored, cells).collect()}
    want = {"micro_f1": "10/17", "macro_f1": "4/9", "weighted_f1": "8/15", "hamming_loss": "7/24",
            "subset_accuracy_exact_match": "1/2", "micro_roc_auc": "23/28", "macro_roc_auc": "287/360"}
    assert set(got) == set(want) and all(close(got[name], value) for name, value in want.items())
    auc = E.roc_auc(cells)
    extended = by_label(E.per_label_metrics_extended(counts, auc.filter("label <> 'c'")))
    assert close(extended["a"]["roc_auc"], "23/30") and close(extended["a"]["f1"], "2/3") and extended["c"]["roc_auc"] is None


def test_threshold_report(spark, cells):
    thresholds = spark.createDataFrame([("a", 0.3), ("c", 0.1)], "label string, threshold double")
    r = by_label(T.threshold_report(cells, thresholds))
    assert [r[x]["selected_threshold"] for x in "abc"] == [0.3, 0.5, 0.1]
    assert close(r["a"]["default_f1"], "2/3") and close(r["a"]["tuned_precision"], "5/7") and r["a"]["tuned_recall"] == 1.0
    assert close(r["b"]["tuned_f1"], "2/3") and r["c"]["default_f1"] == 0.0 and close(r["c"]["tuned_f1"], "4/7")


def test_prediction_table_and_error_files(spark, scored, tmp_path):
    row = by_label(S.prediction_table(scored, SPEC), "comment_id")["6"]
    assert tuple(row) == ("m", "6", "text 6", 1, 1, 0.7, 1, 0, 0.3, 1, 0, 0.2, 3, 1, True, False)
    errors, path = A.error_rows(scored, SPEC), str(tmp_path / "errors")
    A.write_error_files(errors, path)
    back = A.read_error_files(spark, path, SPEC).select(*errors.columns)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, errors.collect()))
    assert (tmp_path / "errors" / "model=m" / "error_type=false_positive" / "label=a").is_dir()


def test_logits_to_scores(spark):
    df = spark.createDataFrame([("m", "validation", "1", [0.0, -800.0, None]), ("m", "validation", "2", None)],
                               "model string, split string, comment_id string, logits array<double>")
    rows = S.logits_to_scores(df, SPEC).collect()
    assert [(r["comment_id"], r["probs"], r["preds"]) for r in rows] == [("1", [0.5, 0.0, None], [1, 0, None])]


def test_chart_tables(spark):
    registry = spark.createDataFrame([("z", 1), ("m", 2), ("a", None)], "model string, display_order int")
    overall = spark.createDataFrame([("m", 0.5, 0.4), ("a", 0.1, 0.1)], "model string, micro_f1 double, macro_f1 double")
    assert [tuple(r) for r in C.f1_by_model(overall, registry).collect()] == [("z", 1, None, None), ("m", 2, 0.5, 0.4)]
    recall = spark.createDataFrame([("m", "a", 0.9), ("m", "b", 0.25), ("m", "c", 0.5)], "model string, label string, recall double")
    assert [tuple(r) for r in C.metric_matrix(recall, "label", "recall", SPEC, registry).collect()] == [
        ("z", 1, None, None), ("m", 2, 0.25, 0.5)]

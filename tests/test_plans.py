"""Physical plans: SQL-shaped operators stay in the JVM, filters reach the scan, top-k is group limited."""

from labelscope.plans import corpus, evaluation


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_evaluation_stays_in_the_jvm(spark, sf0001):
    for job in (evaluation.confusion_counts, evaluation.roc_auc, evaluation.group_performance,
                evaluation.cooccurrence_errors, corpus.tfidf_features, corpus.duplicate_summary):
        p = plan(job(spark, sf0001))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "MapInPandas" not in p


def test_split_filter_reaches_the_scan(spark, sf0001):
    p = plan(evaluation.apply_threshold(spark, sf0001))
    assert "EqualTo(split,validation)" in p


def test_top_k_is_group_limited(spark, sf0001):
    for job in (evaluation.representative_errors, evaluation.partial_miss_examples):
        assert "WindowGroupLimit" in plan(job(spark, sf0001))
    assert "TakeOrdered" in plan(corpus.head_sample(spark, sf0001))

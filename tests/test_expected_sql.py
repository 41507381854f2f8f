"""Jobs against their expected-result SQL, run by DuckDB over the same parquet tables."""

import math
import os

import duckdb
import pandas as pd
import pytest

from labelscope.plans import corpus, evaluation, training
from labelscope.plans.expected_sql import EXPECTED_SQL

JOBS = {
    "missing_values": corpus.missing_values,
    "label_distribution": corpus.label_distribution,
    "label_count_summary": corpus.label_count_summary,
    "label_pairs": corpus.label_pairs,
    "holdout_split": corpus.holdout_split,
    "tuning_split": corpus.tuning_split,
    "class_weights": training.class_weights_job,
    "apply_threshold": evaluation.apply_threshold,
    "tune_thresholds": evaluation.tune_thresholds,
    "confusion_counts": evaluation.confusion_counts,
    "per_label_metrics": evaluation.per_label_metrics,
    "f1_averages": evaluation.f1_averages,
    "hamming_loss": evaluation.hamming_loss,
    "exact_match": evaluation.exact_match,
    "average_predicted_labels": evaluation.average_predicted_labels,
    "roc_auc": evaluation.roc_auc,
    "micro_roc_auc": evaluation.micro_roc_auc,
    "duplicate_summary": corpus.duplicate_summary,
    "corrupted_rows": corpus.corrupted_rows,
    "text_lengths": corpus.text_lengths,
    "text_length_stats": corpus.text_length_stats,
    "cooccurrence_matrix": corpus.cooccurrence_matrix,
    "label_domain": corpus.label_domain,
    "group_performance": evaluation.group_performance,
    "partial_misses": evaluation.partial_misses,
    "cooccurrence_errors": evaluation.cooccurrence_errors,
    "macro_roc_auc": evaluation.macro_roc_auc,
    "compare_per_label": evaluation.compare_per_label,
    "rare_label_comparison": evaluation.rare_label_comparison,
    "compare_partial_misses": evaluation.compare_partial_misses,
    "apply_label_thresholds": evaluation.apply_label_thresholds,
}


def normal(row):
    out = []
    for v in row:
        if v is pd.NA:
            out.append(None)
        elif isinstance(v, float):
            out.append(None if math.isnan(v) else round(v, 9))
        elif isinstance(v, bool) or v is None or isinstance(v, str):
            out.append(v)
        elif isinstance(v, int):
            out.append(v)
        else:
            out.append(float(v) if hasattr(v, "__float__") else v)
    return tuple(out)


@pytest.fixture(scope="module")
def con(sf001):
    c = duckdb.connect()
    for name in ("comments", "model_outputs", "label_catalog", "model_registry"):
        c.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(sf001, name + '.parquet')}')")
    return c


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_expected_sql(spark, sf001, con, name):
    got = JOBS[name](spark, sf001)
    cols = got.columns
    mine = sorted((normal(tuple(r[c] for c in cols)) for r in got.collect()), key=repr)
    ref = con.execute(EXPECTED_SQL[name]).fetchdf()
    ref = ref[cols]
    theirs = sorted((normal(tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in r))
                     for r in ref.itertuples(index=False)), key=repr)
    assert len(mine) == len(theirs)
    assert mine == theirs

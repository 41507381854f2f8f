"""labelscope: multi-label text analytics on Spark.

Validate, clean and profile a labelled comment corpus, build TF-IDF features,
train per-label logistic regressions, tune thresholds, and evaluate and compare
models label by label, all as DataFrame operators that scale with the cluster.
"""

from labelscope.spec import DEFAULT_SPEC, LabelSpec

__all__ = ["DEFAULT_SPEC", "LabelSpec"]

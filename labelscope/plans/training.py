"""Training jobs: TF-IDF features, per-label logistic regressions, scoring and the classical studies."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelscope.functions.labels import label_array
from labelscope.functions.metrics import log_loss
from labelscope.operators import compare as C
from labelscope.operators import errors as A
from labelscope.operators import evaluation as E
from labelscope.operators import features, logreg, split
from labelscope.operators import scores as S
from labelscope.operators import thresholds as T
from labelscope.operators import ingest as I
from labelscope.operators.text_model import load_model, save_model, score_texts
from labelscope.plans.corpus import audit_corpus, load_corpus, profile_corpus
from labelscope.session import run_dir, write_parquet
from labelscope.spec import LabelSpec

INTERCEPT = "(intercept)"


def class_weights(train: DataFrame, spec: LabelSpec) -> DataFrame:
    """(label, class, row_count, weight) with balanced weight n / (2 n_class) per label."""
    cells = F.array(*[F.struct(F.lit(lab).alias("label"), F.lit(i).alias("label_pos"), F.col(lab).alias("class"))
                      for i, lab in enumerate(spec.labels)])
    counts = train.select(F.inline(cells)).groupBy("label", "label_pos", "class").agg(
        F.count(F.lit(1)).alias("row_count"))
    # Each training row has one class per label, so the classes of a label add up to n.
    n = F.sum("row_count").over(Window.partitionBy("label"))
    return counts.select(
        "label", "label_pos", F.col("class").cast("int"), F.col("row_count").cast("bigint"),
        (n / (2.0 * F.col("row_count"))).alias("weight"),
    )


@dataclass
class TextModels:
    """Fitted vocabulary, document vectors and coefficients of one or more models."""

    spec: LabelSpec
    vocab: DataFrame
    n_train: int
    vectors: DataFrame
    n_features: int
    models: dict[str, np.ndarray] = field(default_factory=dict)   # model -> K x (D + 1), NaN rows if constant
    constant: dict[str, dict[int, float]] = field(default_factory=dict)  # model -> label_pos -> class


def fit_features(ingested: DataFrame, train: DataFrame, spec: LabelSpec, out: str) -> tuple[DataFrame, int, DataFrame]:
    """Vocabulary and idf from ``train``; sparse vectors of every document of ``ingested``.

    Both are written under ``out`` so later passes read them instead of recomputing.
    """
    vocab, n = features.fit_vocabulary(train, spec)
    vocab = write_parquet(vocab, f"{out}/vocabulary")
    idf = features.idf_weights(vocab, n)
    vectors = features.document_vectors(ingested, idf, spec)
    vectors = write_parquet(vectors, f"{out}/document_vectors")
    return vocab, n, vectors


def fit_text_models(spark: SparkSession, ingested: DataFrame, train: DataFrame, spec: LabelSpec,
                    model_weights: dict[str, bool], out: str, tol: float = 9e-6,
                    strength: dict[str, float] | None = None, max_iter: int = 2000) -> TextModels:
    """Fit one logistic regression per label for each model; ``model_weights[name]`` says
    whether that model uses balanced class weights.  All heads share each data pass.

    ``strength`` holds a model's C, the weight of its rows against the penalty (1 by default);
    a fit that needs more than ``max_iter`` passes raises an error naming label and C."""
    vocab, n, vectors = fit_features(ingested, train, spec, out)
    d = vocab.count()
    matrix = logreg.training_matrix(train, vectors, spec.id_col, label_array(spec))
    matrix = write_parquet(matrix, f"{out}/training_matrix")
    weights = {(r["label_pos"], r["class"]): (r["row_count"], r["weight"])
               for r in class_weights(train, spec).collect()}  # at most 2 rows per label
    heads, owners = [], []
    fitted = TextModels(spec, vocab, n, vectors, d)
    for name, balanced in model_weights.items():
        c = (strength or {}).get(name, 1.0)
        fitted.constant[name] = {}
        for k in range(spec.k):
            has0, has1 = (k, 0) in weights, (k, 1) in weights
            if not (has0 and has1):
                fitted.constant[name][k] = 1.0 if has1 else 0.0
                continue
            w0, w1 = (weights[(k, 0)][1], weights[(k, 1)][1]) if balanced else (1.0, 1.0)
            heads.append(logreg.Head(k, c * w0, c * w1, f"{name}, label {spec.labels[k]}, C = {c}"))
            owners.append((name, k))
    W = logreg.fit_logistic(matrix, d, heads, tol=tol, max_iter=max_iter)
    for name in model_weights:
        fitted.models[name] = np.full((spec.k, d + 1), np.nan)
    for (name, k), row in zip(owners, W):
        fitted.models[name][k] = row
    return fitted


def coefficients(spark: SparkSession, fitted: TextModels, name: str) -> DataFrame:
    """(label, term, term_index, coefficient) plus one '(intercept)' row per fitted label.

    The coefficients are broadcast and looked up by a narrow map over the vocabulary.
    """
    W = fitted.models[name]
    d = fitted.n_features
    fitted_labels = [(k, lab) for k, lab in enumerate(fitted.spec.labels) if not np.isnan(W[k]).any()]
    bc = spark.sparkContext.broadcast(W)

    def run(batches):
        Wl = bc.value
        for batch in batches:
            terms = batch.column("term")
            idx = batch.column("term_index").to_numpy(zero_copy_only=False).astype(np.int64)
            for k, lab in fitted_labels:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lab] * batch.num_rows, pa.string()), terms,
                     batch.column("term_index"), pa.array(Wl[k, idx], pa.float64())],
                    names=["label", "term", "term_index", "coefficient"])

    schema = "label string, term string, term_index int, coefficient double"
    weights = fitted.vocab.select("term", "term_index").mapInArrow(run, schema)
    intercepts = spark.createDataFrame([(lab, INTERCEPT, None, float(W[k, d])) for k, lab in fitted_labels], schema)
    return weights.unionByName(intercepts)


def document_probabilities(fitted: TextModels, ids: DataFrame, names: list[str]) -> DataFrame:
    """(model, id, prob array<double>) for every id in ``ids``; a document without a vocabulary
    term has the zero vector, and a single-class label has that class as its probability."""
    spec = fitted.spec
    docs = ids.join(fitted.vectors, spec.id_col, "left").select(
        spec.id_col,
        F.coalesce("indices", F.array().cast("array<int>")).alias("indices"),
        F.coalesce("values", F.array().cast("array<double>")).alias("values"),
    )
    stacked = np.vstack([np.nan_to_num(fitted.models[nm], nan=0.0) for nm in names])
    logits = logreg.score_logistic(docs, [spec.id_col], stacked)
    models = []
    for m, nm in enumerate(names):
        probs = []
        for k in range(spec.k):
            if k in fitted.constant[nm]:
                probs.append(F.lit(fitted.constant[nm][k]))
            else:
                z = F.element_at("logits", m * spec.k + k + 1)
                probs.append(F.lit(1.0) / (F.lit(1.0) + F.exp(-z)))
        models.append(F.struct(F.lit(nm).alias("model"), F.array(*probs).alias("prob")))
    # One row per document leaves the scorer; its models become rows afterwards.
    return logits.select(spec.id_col, F.explode(F.array(*models)).alias("scored")).select(
        "scored.model", spec.id_col, "scored.prob")


def fit_saved_model(spark: SparkSession, ingested: DataFrame, train: DataFrame, spec: LabelSpec, work: str,
                    path: str) -> None:
    """Fit the baseline on ``train`` and save it under ``path``; ``work`` takes the intermediate tables."""
    fitted = fit_text_models(spark, ingested, train, spec, {"baseline": False}, work)
    save_model(spark, features.idf_weights(fitted.vocab, fitted.n_train), coefficients(spark, fitted, "baseline"),
               fitted.constant["baseline"], spec, path)


def score_new_comments(spark: SparkSession, folder: str, out: str | None = None,
                       new_from: str = "2025-07-01T00:00:00Z") -> DataFrame:
    """Fit the baseline on the comments posted before ``new_from``, save it, and score all others with it.

    Comments without a date count as new.  Scoring reads nothing but the saved model and the new rows.
    """
    out = out or run_dir(spark, "score_new_comments")
    spec, raw = load_corpus(spark, folder)
    ing = write_parquet(I.ingest(raw, spec), f"{out}/comments")
    is_old = F.coalesce(F.col("posted_at") < F.lit(new_from).cast("timestamp"), F.lit(False))
    old = ing.filter(is_old)
    fit_saved_model(spark, old, old, spec, f"{out}/fit", f"{out}/model")
    return score_texts(ing.filter(~is_old), load_model(spark, f"{out}/model", spec))


def tune_regularisation(spark: SparkSession, folder: str, out: str | None = None,
                        strengths: tuple[float, ...] = (0.1, 1.0, 10.0), max_iter: int = 1000) -> DataFrame:
    """(label, c, log_loss, is_selected): each label's best C for the baseline, judged on the tuning split.

    Vocabulary, idf and coefficients come from the inner training rows; validation rows take no part.
    All labels and strengths share each pass over the training matrix.
    """
    out = out or run_dir(spark, "tune_regularisation")
    spec, _, train = _prepare(spark, folder, out)
    tagged = split.with_tuning(train, spec)
    inner, tuning = (tagged.filter(side).drop("is_tuning") for side in (~F.col("is_tuning"), F.col("is_tuning")))
    names = {f"C {c}": c for c in strengths}
    fitted = fit_text_models(spark, train, inner, spec, dict.fromkeys(names, False), f"{out}/model",
                             strength=names, max_iter=max_iter)
    # Rows of one document with equal labels have equal losses, so they are counted before the join.
    rows = logreg.training_matrix(tuning, fitted.vectors, spec.id_col, label_array(spec))
    logits = logreg.score_logistic(rows, ["y", "m"], np.vstack([np.nan_to_num(fitted.models[n]) for n in names]))
    losses = []
    for i, (name, c) in enumerate(names.items()):
        for k, label in enumerate(spec.labels):
            if k not in fitted.constant[name]:
                margin = F.element_at("logits", i * spec.k + k + 1) * (2 * F.element_at("y", k + 1) - 1)
                losses.append(F.struct(F.lit(label).alias("label"), F.lit(c).alias("c"), log_loss(margin).alias("loss")))
    schema = "array<struct<label:string,c:double,loss:double>>"
    cells = logits.select("m", F.inline(F.array(*losses).cast(schema)))
    table = cells.groupBy("label", "c").agg((F.sum(F.col("m") * F.col("loss")) / F.sum("m")).alias("log_loss"))
    best = Window.partitionBy("label").orderBy("log_loss", "c")  # one row per strength
    return write_parquet(table.withColumn("is_selected", F.row_number().over(best) == 1), f"{out}/log_loss")


def error_terms(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """(label, error_type, term, error_count, mean_contribution): the terms behind the class-weighted model's
    errors on validation documents, and how much each raises the score on average."""
    out = out or run_dir(spark, "error_terms")
    spec, ing, train = _prepare(spark, folder, out)
    name = "class_weight_balanced"
    fitted = fit_text_models(spark, ing, train, spec, {name: True}, out)
    weights = write_parquet(coefficients(spark, fitted, name), f"{out}/coefficients")
    valid = split.validation_rows(ing, spec)
    # A document whose rows disagree on a label can be an error of either kind.
    truth = valid.groupBy(spec.id_col).agg(
        F.array(*[F.min(lab) for lab in spec.labels]).alias("low"), F.array(*[F.max(lab) for lab in spec.labels]).alias("high"))
    probs = document_probabilities(fitted, truth.select(spec.id_col), [name])
    errors = []
    for k, label in enumerate(spec.labels):
        if k not in fitted.constant[name]:
            prob = F.element_at("prob", k + 1)
            errors += [F.when((prob >= 0.5) & (F.element_at("low", k + 1) == 0), F.lit(f"{label}:false_positive")),
                       F.when((prob < 0.5) & (F.element_at("high", k + 1) == 1), F.lit(f"{label}:false_negative"))]
    found = probs.join(truth, spec.id_col).select(spec.id_col, F.array_compact(F.array(*errors).cast("array<string>")).alias("errors"))
    terms = found.filter(F.size("errors") > 0).join(fitted.vectors, spec.id_col).select(
        "errors", F.inline(F.arrays_zip(F.col("indices").alias("term_index"), F.col("values").alias("value"))))
    sums = terms.select(F.explode("errors").alias("error"), "term_index", "value").groupBy("error", "term_index").agg(
        F.count(F.lit(1)).alias("error_count"), F.avg("value").alias("mean_value"))
    named = sums.select(F.split_part("error", F.lit(":"), F.lit(1)).alias("label"),
                        F.split_part("error", F.lit(":"), F.lit(2)).alias("error_type"), "term_index", "error_count", "mean_value")
    return named.join(weights, ["label", "term_index"]).select(
        "label", "error_type", "term", "error_count", (F.col("mean_value") * F.col("coefficient")).alias("mean_contribution"))


def _prepare(spark: SparkSession, folder: str, out: str):
    spec, raw = load_corpus(spark, folder)
    ing = write_parquet(I.ingest(raw, spec), f"{out}/comments")
    return spec, ing, split.training_rows(ing, spec)


def train_multilabel_logreg(spark: SparkSession, folder: str, out: str | None = None,
                            balanced: bool = False) -> DataFrame:
    out = out or run_dir(spark, "train_balanced" if balanced else "train_baseline")
    spec, ing, train = _prepare(spark, folder, out)
    name = "class_weight_balanced" if balanced else "baseline"
    fitted = fit_text_models(spark, ing, train, spec, {name: balanced}, out)
    return write_parquet(coefficients(spark, fitted, name), f"{out}/coefficients")


def train_balanced_logreg(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return train_multilabel_logreg(spark, folder, out, balanced=True)


def class_weights_job(spark: SparkSession, folder: str) -> DataFrame:
    spec, raw = load_corpus(spark, folder)
    train = split.training_rows(I.ingest(raw, spec), spec)
    return class_weights(train, spec).drop("label_pos")


def validation_ids(ing: DataFrame, spec: LabelSpec) -> DataFrame:
    return split.validation_rows(ing.select(spec.id_col), spec).distinct()


def score_comments(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """(model, id, label, prob) for every validation document, baseline and balanced models."""
    out = out or run_dir(spark, "score")
    spec, ing, train = _prepare(spark, folder, out)
    names = ["baseline", "class_weight_balanced"]
    fitted = fit_text_models(spark, ing, train, spec, {"baseline": False, "class_weight_balanced": True}, out)
    probs = write_parquet(document_probabilities(fitted, validation_ids(ing, spec), names), f"{out}/probabilities")
    return S.long_form(probs, spec, ["model", spec.id_col], ["prob"]).select("model", spec.id_col, "label", "prob")


def scored_rows(probs: DataFrame, rows: DataFrame, spec: LabelSpec, thresholds: DataFrame | None = None,
                strict: bool = False) -> DataFrame:
    """Scored rows for ingested ``rows`` (repeats kept) from per-document probabilities."""
    truth_rows = rows.select(spec.id_col, f"{spec.text_col}_clean", f"{spec.text_col}_original",
                             label_array(spec).alias("y"))
    return S.scored_from_probabilities(probs, truth_rows, spec, thresholds, strict)


def write_evaluation(scored: DataFrame, spec: LabelSpec, out: str) -> dict[str, DataFrame]:
    """Write the prediction table, error files, overall metrics, report, AUC and extended metrics."""
    scored = write_parquet(scored, f"{out}/scored")
    cells = S.cells(scored, spec)
    counts = write_parquet(E.confusion_counts(cells), f"{out}/confusion_counts")
    auc = write_parquet(E.roc_auc(cells), f"{out}/roc_auc")
    write_parquet(S.prediction_table(scored, spec), f"{out}/predictions", partition_by=["model"])
    A.write_error_files(A.error_rows(scored, spec), f"{out}/errors")
    write_parquet(E.overall_metrics(counts, scored, cells, auc), f"{out}/overall_metrics")
    write_parquet(E.classification_report(counts, scored), f"{out}/classification_report")
    write_parquet(E.per_label_metrics_extended(counts, auc), f"{out}/per_label_metrics_extended")
    return {"scored": scored, "counts": counts, "auc": auc}


def baseline_study(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Audit, profile, split, TF-IDF, baseline fit, strict 0.5 predictions on validation, metrics."""
    out = out or run_dir(spark, "baseline_study")
    result = _baseline(spark, folder, out)
    return result["per_label"]


def _baseline(spark: SparkSession, folder: str, out: str, with_balanced: bool = False) -> dict:
    audit_corpus(spark, folder, out=f"{out}/audit")
    profile_corpus(spark, folder, out=f"{out}/profile")
    spec, ing, train = _prepare(spark, folder, out)
    write_parquet(split.split_sizes(ing, spec), f"{out}/split_sizes")
    names = {"baseline": False}
    if with_balanced:
        names["class_weight_balanced"] = True
    fitted = fit_text_models(spark, ing, train, spec, names, f"{out}/model")
    for nm in names:
        write_parquet(coefficients(spark, fitted, nm), f"{out}/coefficients/{nm}")
    probs = write_parquet(document_probabilities(fitted, validation_ids(ing, spec), list(names)),
                          f"{out}/probabilities")
    valid = split.validation_rows(ing, spec)
    base_scored = scored_rows(probs.filter(F.col("model") == "baseline"), valid, spec, strict=True)
    ev = write_evaluation(base_scored, spec, f"{out}/baseline")
    per_label = E.per_label_metrics(ev["counts"]).drop("model", "label_pos")
    return {"spec": spec, "ing": ing, "train": train, "probs": probs, "valid": valid, "per_label": per_label,
            "baseline_scored": ev["scored"]}


def extended_study(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Baseline study, thresholds tuned on an inner split, the class-weighted model and the comparison."""
    out = out or run_dir(spark, "extended_study")
    base = _baseline(spark, folder, out, with_balanced=True)
    spec, ing, train, probs, valid = base["spec"], base["ing"], base["train"], base["probs"], base["valid"]
    # Inner split: fresh vocabulary, idf and model on the inner training rows, scored on the tuning rows.
    tagged = split.with_tuning(train, spec)
    inner_train = tagged.filter(~F.col("is_tuning")).drop("is_tuning")
    tuning = tagged.filter(F.col("is_tuning")).drop("is_tuning")
    inner = fit_text_models(spark, train, inner_train, spec, {"baseline_inner": False}, f"{out}/inner")
    tuning_ids = tuning.select(spec.id_col).distinct()
    inner_probs = document_probabilities(inner, tuning_ids, ["baseline_inner"])
    tuning_scored = scored_rows(inner_probs, tuning, spec)
    tcells = S.long_form(tuning_scored, spec, [spec.id_col], ["y", "prob"])
    thresholds = write_parquet(T.tune_thresholds(T.pr_curve(tcells)), f"{out}/thresholds")
    write_parquet(T.threshold_report(tcells, thresholds), f"{out}/threshold_report")
    tuned = scored_rows(probs.filter(F.col("model") == "baseline").withColumn("model", F.lit("threshold_tuned")),
                        valid, spec, thresholds=thresholds)
    balanced = scored_rows(probs.filter(F.col("model") == "class_weight_balanced"), valid, spec)
    scored = write_parquet(base["baseline_scored"].unionByName(tuned).unionByName(balanced), f"{out}/compared")
    cells = S.cells(scored, spec)
    counts = E.confusion_counts(cells)
    write_parquet(C.compare_per_label(counts), f"{out}/compare_per_label")
    write_parquet(A.compare_groups(scored), f"{out}/compare_groups")
    write_parquet(C.compare_partial_misses(scored, spec), f"{out}/compare_partial_misses")
    base_only = scored.filter(F.col("model") == "baseline")
    write_parquet(A.group_performance(base_only), f"{out}/baseline_group_performance")
    write_parquet(A.partial_misses(base_only, spec), f"{out}/baseline_partial_misses")
    write_parquet(A.partial_miss_examples(base_only, spec), f"{out}/baseline_partial_miss_examples")
    write_parquet(A.cooccurrence_errors(base_only, spec), f"{out}/baseline_cooccurrence_errors")
    write_parquet(A.representative_errors(A.error_rows(base_only, spec), spec), f"{out}/baseline_representative_errors")
    overall = C.compare_overall(counts, scored, E.roc_auc(cells))
    return write_parquet(overall, f"{out}/compare_overall")

"""SQL (DuckDB dialect) stating what a query returns, for queries that plain SQL can express.

Each constant is a complete query over views named after the corpus tables (comments,
model_outputs, ...).  The tests compare the Spark jobs with them; they are written
independently of the DataFrame code, from the rules each job implements.
"""

from __future__ import annotations

# The six labels in label order.
_LABELS = ("toxic", "severe_toxic", "obscene", "threat", "insult", "identity_hate")
# Cell strings read as missing.
_NA = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
       "NA", "NULL", "NaN", "None", "n/a", "nan", "null")
_NA_LIST = ", ".join("'" + s.replace("'", "''") + "'" for s in _NA)


def _nulled(c: str) -> str:
    return f"CASE WHEN {c} IN ({_NA_LIST}) THEN NULL ELSE {c} END AS {c}"


_INGESTED = f"""
mapped AS (
  SELECT {", ".join(_nulled(c) for c in ("comment_id", "comment_text", *_LABELS))}, posted_at FROM comments
), ingested AS (
  SELECT comment_id, comment_text AS comment_text_original,
         {", ".join(f"CAST(CAST({lab} AS DOUBLE) AS INTEGER) AS {lab}" for lab in _LABELS)}, posted_at
  FROM mapped
  WHERE {" AND ".join(f"{c} IS NOT NULL" for c in ("comment_id", "comment_text", *_LABELS))}
)"""

# One whitespace run (RE2 syntax) and the spreadsheet error tokens.
_WS = r"[\t-\r\x{1c}-\x{1f}\x{85}\pZ]+"
_ERROR_TOKENS = "'#NAME?', '#VALUE!', '#REF!', '#DIV/0!', '#N/A', '#NULL!', '#NUM!'"

_CLEAN = f"""{_INGESTED},
clean AS (
  SELECT *, trim(regexp_replace(comment_text_original, '{_WS}', ' ', 'g'), ' ') AS comment_text_clean FROM ingested
), lengths AS (
  SELECT comment_id, comment_text_clean, CAST(length(comment_text_clean) AS INTEGER) AS text_length,
         CAST(CASE WHEN comment_text_clean = '' THEN 0 ELSE len(string_split(comment_text_clean, ' ')) END AS INTEGER) AS word_count,
         CAST({" + ".join(_LABELS)} AS INTEGER) AS num_positive_labels
  FROM clean
)"""

_HASH = "CAST(('0x' || substr(md5({prefix} || comment_id), 1, 8)) AS BIGINT) / 4294967296.0"

_TRUTH = f"""{_INGESTED},
truth AS (
  SELECT comment_id, [{", ".join(_LABELS)}] AS y
  FROM (SELECT DISTINCT * FROM ingested)
), outputs AS (
  SELECT model, split, comment_id,
         coalesce(probs, list_transform(logits, lambda z: 1.0 / (1.0 + exp(-CAST(z AS DOUBLE))))) AS prob
  FROM (SELECT DISTINCT * FROM model_outputs)
), labels AS (
  SELECT * FROM (VALUES {", ".join(f"('{lab}', {i})" for i, lab in enumerate(_LABELS))}) AS t(label, label_pos)
), tuning_cells AS (
  SELECT l.label, l.label_pos, t.y[l.label_pos + 1] AS y, o.prob[l.label_pos + 1] AS prob
  FROM outputs o JOIN truth t USING (comment_id) CROSS JOIN labels l
  WHERE o.model = 'baseline_inner' AND o.split = 'tuning' AND o.prob IS NOT NULL
), points AS (
  SELECT label, label_pos, prob AS threshold,
         sum(count_if(y = 1)) OVER (PARTITION BY label ORDER BY prob DESC) AS tp,
         sum(count_if(y <> 1)) OVER (PARTITION BY label ORDER BY prob DESC) AS fp,
         sum(count_if(y = 1)) OVER (PARTITION BY label) AS p
  FROM tuning_cells GROUP BY label, label_pos, prob
), ranked_points AS (
  SELECT *, 2.0 * tp / (2 * tp + fp + (p - tp)) AS f1,
         row_number() OVER (PARTITION BY label ORDER BY 2.0 * tp / (2 * tp + fp + (p - tp)) DESC, threshold) AS r
  FROM points
), thresholds AS (
  SELECT label, label_pos, threshold AS raw_threshold, least(greatest(threshold, 0.01), 0.99) AS threshold, f1 AS best_f1
  FROM ranked_points WHERE r = 1
), threshold_list AS (
  SELECT list(coalesce(h.threshold, 0.5) ORDER BY l.label_pos) AS t FROM labels l LEFT JOIN thresholds h USING (label)
), scored AS (
  SELECT o.model, o.comment_id, t.y, o.prob,
         list_transform(o.prob, lambda p: CAST(CASE WHEN o.model = 'baseline' THEN p > 0.5 ELSE p >= 0.5 END AS INTEGER)) AS pred
  FROM outputs o JOIN truth t USING (comment_id) WHERE o.split = 'validation' AND o.prob IS NOT NULL
  UNION ALL
  SELECT 'threshold_tuned', o.comment_id, t.y, o.prob,
         list_transform(o.prob, lambda p, i: CAST(p >= tl.t[i] AS INTEGER))
  FROM outputs o JOIN truth t USING (comment_id) CROSS JOIN threshold_list tl
  WHERE o.split = 'validation' AND o.model = 'baseline' AND o.prob IS NOT NULL
), cells AS (
  SELECT s.model, s.comment_id, l.label, l.label_pos, s.y[l.label_pos + 1] AS y, s.pred[l.label_pos + 1] AS pred,
         s.prob[l.label_pos + 1] AS prob
  FROM scored s CROSS JOIN labels l
), counts AS (
  SELECT model, label, label_pos,
         count_if(y = 1 AND pred = 1) AS tp, count_if(y = 0 AND pred = 1) AS fp,
         count_if(y = 1 AND pred = 0) AS fn, count_if(y = 0 AND pred = 0) AS tn
  FROM cells GROUP BY model, label, label_pos
)"""

MISSING_VALUES_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{c}', (SELECT count(*) FROM comments WHERE {c} IS NULL OR {c} IN ({_NA_LIST})))"
    for c in ("comment_id", "comment_text", *_LABELS)
) + ") AS t(\"column\", missing_count)"

LABEL_DISTRIBUTION_SQL = f"""WITH {_INGESTED},
per_label AS (
  {" UNION ALL ".join(f"SELECT '{lab}' AS label, {i} AS pos, sum({lab}) AS c, count(*) AS n FROM ingested"
                      for i, lab in enumerate(_LABELS))}
)
SELECT label, CAST(coalesce(c, 0) AS BIGINT) AS positive_count, coalesce(c, 0) / n AS positive_rate,
       CAST(row_number() OVER (ORDER BY coalesce(c, 0) DESC, pos) AS INTEGER) AS rank
FROM per_label"""

LABEL_COUNT_SUMMARY_SQL = f"""WITH {_INGESTED},
k AS (SELECT {" + ".join(_LABELS)} AS k FROM ingested)
SELECT category, count, count / (SELECT count(*) FROM k) AS percentage FROM (
  SELECT 'clean_comments_all_labels_0' AS category, count_if(k = 0) AS count FROM k
  UNION ALL SELECT 'toxic_comments_at_least_one_label', count_if(k >= 1) FROM k
  UNION ALL SELECT 'single_label_toxic_comments', count_if(k = 1) FROM k
  UNION ALL SELECT 'multi_label_toxic_comments', count_if(k >= 2) FROM k
)"""

LABEL_PAIRS_SQL = f"""WITH {_INGESTED},
pairs AS (
  {" UNION ALL ".join(f"SELECT '{a} + {b}' AS label_pair, {i} AS a, {j} AS b, count_if({a} = 1 AND {b} = 1) AS c FROM ingested"
                      for i, a in enumerate(_LABELS) for j, b in enumerate(_LABELS) if i < j)}
)
SELECT label_pair, c AS cooccurrence_count, CAST(row_number() OVER (ORDER BY c DESC, a, b) AS INTEGER) AS rank FROM pairs"""

HOLDOUT_SPLIT_SQL = f"""WITH {_INGESTED}
SELECT comment_id, {_HASH.format(prefix="'42:'")} < 0.2 AS is_validation
FROM (SELECT DISTINCT comment_id FROM ingested)"""

TUNING_SPLIT_SQL = f"""WITH {_INGESTED}
SELECT comment_id, {_HASH.format(prefix="'42:inner:'")} < 0.2 AS is_tuning
FROM (SELECT DISTINCT comment_id FROM ingested)
WHERE {_HASH.format(prefix="'42:'")} >= 0.2"""

CLASS_WEIGHTS_SQL = f"""WITH {_INGESTED},
train AS (SELECT * FROM ingested WHERE {_HASH.format(prefix="'42:'")} >= 0.2),
cells AS ({" UNION ALL ".join(f"SELECT '{lab}' AS label, {lab} AS class FROM train" for lab in _LABELS)})
SELECT label, class, count(*) AS row_count, (SELECT count(*) FROM train) / (2.0 * count(*)) AS weight
FROM cells GROUP BY label, class"""

APPLY_THRESHOLD_SQL = f"""WITH {_TRUTH}
SELECT o.model, o.comment_id, l.label, l.label_pos, o.prob[l.label_pos + 1] AS prob,
       CAST(CASE WHEN o.model = 'baseline' THEN o.prob[l.label_pos + 1] > 0.5 ELSE o.prob[l.label_pos + 1] >= 0.5 END AS INTEGER) AS pred
FROM outputs o CROSS JOIN labels l WHERE o.split = 'validation'"""

TUNE_THRESHOLDS_SQL = f"""WITH {_TRUTH}
SELECT label, raw_threshold, threshold, best_f1 FROM thresholds"""

CONFUSION_COUNTS_SQL = f"""WITH {_TRUTH}
SELECT model, label, label_pos, tp, fp, fn, tn FROM counts"""

PER_LABEL_METRICS_SQL = f"""WITH {_TRUTH}
SELECT model, label,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
       tp AS true_positive, fp AS false_positive, fn AS false_negative, tn AS true_negative,
       coalesce(fp / nullif(fp + tn, 0), 0) AS false_positive_rate, coalesce(fn / nullif(fn + tp, 0), 0) AS false_negative_rate,
       tp + fn AS positive_count_in_validation
FROM counts"""

F1_AVERAGES_SQL = f"""WITH {_TRUTH}
SELECT model, coalesce(2 * sum(tp) / nullif(2 * sum(tp) + sum(fp) + sum(fn), 0), 0) AS micro_f1,
       avg(coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)) AS macro_f1,
       coalesce(sum(coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) * (tp + fn)) / nullif(sum(tp + fn), 0), 0) AS weighted_f1
FROM counts GROUP BY model"""

HAMMING_LOSS_SQL = f"""WITH {_TRUTH}
SELECT model, sum(fp + fn) / sum(tp + fp + fn + tn) AS hamming_loss FROM counts GROUP BY model"""

EXACT_MATCH_SQL = f"""WITH {_TRUTH}
SELECT model, avg(CASE WHEN y = pred THEN 1.0 ELSE 0.0 END) AS exact_match_accuracy FROM scored GROUP BY model"""

AVERAGE_PREDICTED_LABELS_SQL = f"""WITH {_TRUTH}
SELECT model, avg(list_sum(pred)) AS average_predicted_labels FROM scored GROUP BY model"""

ROC_AUC_SQL = f"""WITH {_TRUTH},
pos AS (SELECT model, label, prob FROM cells WHERE y = 1),
neg AS (SELECT model, label, prob FROM cells WHERE y <> 1),
totals AS (SELECT model, label, count_if(y = 1) AS p, count_if(y <> 1) AS n FROM cells GROUP BY model, label),
pairs AS (
  SELECT pos.model, pos.label, sum(CASE WHEN pos.prob > neg.prob THEN 1.0 WHEN pos.prob = neg.prob THEN 0.5 ELSE 0 END) AS u
  FROM pos JOIN neg ON pos.model = neg.model AND pos.label = neg.label GROUP BY pos.model, pos.label
)
SELECT t.model, t.label, CASE WHEN t.p > 0 AND t.n > 0 THEN pairs.u / (t.p * t.n) END AS roc_auc
FROM totals t LEFT JOIN pairs ON t.model = pairs.model AND t.label = pairs.label"""

DUPLICATE_SUMMARY_SQL = f"""WITH {_CLEAN}
SELECT 'duplicate_id' AS "check", count(*) - count(DISTINCT comment_id) AS count FROM clean
UNION ALL SELECT 'duplicate_comment_text_clean', count(*) - count(DISTINCT comment_text_clean) FROM clean"""

CORRUPTED_ROWS_SQL = f"""WITH {_CLEAN}
SELECT comment_id, comment_text_original, {", ".join(_LABELS)} FROM clean
WHERE comment_text_clean IN ({_ERROR_TOKENS})"""

TEXT_LENGTHS_SQL = f"""WITH {_CLEAN}
SELECT comment_id, comment_text_clean, text_length, word_count, num_positive_labels FROM lengths"""

TEXT_LENGTH_STATS_SQL = f"""WITH {_CLEAN}
SELECT * FROM (
  SELECT 'count' AS stat, CAST(count(*) AS DOUBLE) AS text_length, CAST(count(*) AS DOUBLE) AS word_count FROM lengths
  UNION ALL SELECT 'mean', avg(text_length), avg(word_count) FROM lengths
  UNION ALL SELECT 'std', stddev_samp(text_length), stddev_samp(word_count) FROM lengths
  UNION ALL SELECT 'min', min(text_length), min(word_count) FROM lengths
  UNION ALL SELECT '25%', quantile_cont(text_length, 0.25), quantile_cont(word_count, 0.25) FROM lengths
  UNION ALL SELECT '50%', quantile_cont(text_length, 0.5), quantile_cont(word_count, 0.5) FROM lengths
  UNION ALL SELECT '75%', quantile_cont(text_length, 0.75), quantile_cont(word_count, 0.75) FROM lengths
  UNION ALL SELECT 'max', max(text_length), max(word_count) FROM lengths
)"""

COOCCURRENCE_MATRIX_SQL = f"""WITH {_INGESTED}
{" UNION ALL ".join(
    f"SELECT '{a}' AS label, " + ", ".join(f"CAST(count_if({a} = 1 AND {b} = 1) AS BIGINT) AS {b}" for b in _LABELS)
    + " FROM ingested" for a in _LABELS)}"""

LABEL_DOMAIN_SQL = f"""WITH mapped AS (
  SELECT {", ".join(_nulled(c) for c in ("comment_id", "comment_text", *_LABELS))} FROM comments
), complete AS (
  SELECT * FROM mapped WHERE {" AND ".join(f"{c} IS NOT NULL" for c in ("comment_id", "comment_text", *_LABELS))}
), cells AS (
  {" UNION ALL ".join(f"SELECT '{lab}' AS label, {i} AS label_pos, TRY_CAST({lab} AS DOUBLE) AS value FROM complete"
                      for i, lab in enumerate(_LABELS))}
)
SELECT label, label_pos, value, coalesce(value IN (0.0, 1.0), false) AS is_valid, count(*) AS row_count
FROM cells GROUP BY label, label_pos, value"""

GROUP_PERFORMANCE_SQL = f"""WITH {_TRUTH},
rows AS (
  SELECT model, list_sum(y) AS k, y = pred AS exact,
         list_sum(list_transform(list_zip(y, pred), lambda z: z[1] * z[2])) AS tp,
         list_sum(list_transform(list_zip(y, pred), lambda z: (1 - z[1]) * z[2])) AS fp,
         list_sum(list_transform(list_zip(y, pred), lambda z: z[1] * (1 - z[2]))) AS fn
  FROM scored
), g AS (
  SELECT model, CASE WHEN k = 0 THEN 'clean_comments' WHEN k = 1 THEN 'single_label_comments'
                     ELSE 'multi_label_comments' END AS "group",
         count(*) AS comment_count, avg(CASE WHEN exact THEN 1.0 ELSE 0.0 END) AS exact_match_accuracy,
         sum(tp) AS tp, sum(fp) AS fp, sum(fn) AS fn, avg(CASE WHEN fn > 0 THEN 1.0 ELSE 0.0 END) AS false_negative_comment_rate
  FROM rows GROUP BY ALL
)
SELECT model, "group", comment_count, exact_match_accuracy,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS micro_recall,
       CASE WHEN tp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS micro_f1, false_negative_comment_rate
FROM g"""

PARTIAL_MISSES_SQL = f"""WITH {_TRUTH},
parent AS (SELECT label_pos FROM label_catalog WHERE is_parent),
child AS (SELECT label, label_pos, is_rare FROM label_catalog WHERE NOT is_parent)
SELECT s.model, c.label AS specific_label, c.is_rare AS is_rare_label,
       count_if(s.y[p.label_pos + 1] = 1 AND s.y[c.label_pos + 1] = 1) AS true_pair_count,
       count_if(s.y[p.label_pos + 1] = 1 AND s.y[c.label_pos + 1] = 1 AND s.pred[p.label_pos + 1] = 1) AS toxic_caught_count,
       count_if(s.y[p.label_pos + 1] = 1 AND s.y[c.label_pos + 1] = 1 AND s.pred[p.label_pos + 1] = 1
                AND s.pred[c.label_pos + 1] = 0) AS partial_miss_count,
       partial_miss_count / nullif(toxic_caught_count, 0) AS partial_miss_rate
FROM scored s CROSS JOIN parent p CROSS JOIN child c
GROUP BY s.model, c.label, c.is_rare"""

COOCCURRENCE_ERRORS_SQL = f"""WITH {_TRUTH},
pairs AS (
  SELECT a.label AS label_a, b.label AS label_b, a.label_pos AS pa, b.label_pos AS pb
  FROM labels a JOIN labels b ON a.label_pos < b.label_pos
), hits AS (
  SELECT s.model, p.label_a, p.label_b, p.pa, p.pb,
         count(*) AS true_cooccurrence_count,
         avg(CASE WHEN s.pred[p.pa + 1] = 1 AND s.pred[p.pb + 1] = 1 THEN 1.0 ELSE 0.0 END) AS both_labels_detected_rate,
         avg(CASE WHEN s.pred[p.pa + 1] = 0 AND s.pred[p.pb + 1] = 0 THEN 1.0 ELSE 0.0 END) AS both_labels_missed_rate
  FROM scored s JOIN pairs p ON s.y[p.pa + 1] = 1 AND s.y[p.pb + 1] = 1
  GROUP BY ALL
)
SELECT model, label_a, label_b, true_cooccurrence_count, both_labels_detected_rate,
       1 - both_labels_detected_rate AS at_least_one_label_missed_rate, both_labels_missed_rate,
       CAST(row_number() OVER (PARTITION BY model ORDER BY true_cooccurrence_count DESC, pa, pb) AS INTEGER) AS rank
FROM hits"""

MICRO_ROC_AUC_SQL = f"""WITH {_TRUTH},
pos AS (SELECT model, prob FROM cells WHERE y = 1),
neg AS (SELECT model, prob FROM cells WHERE y <> 1),
totals AS (SELECT model, count_if(y = 1) AS p, count_if(y <> 1) AS n FROM cells GROUP BY model),
pairs AS (
  SELECT pos.model, sum(CASE WHEN pos.prob > neg.prob THEN 1.0 WHEN pos.prob = neg.prob THEN 0.5 ELSE 0 END) AS u
  FROM pos JOIN neg ON pos.model = neg.model GROUP BY pos.model
)
SELECT t.model, CASE WHEN t.p > 0 AND t.n > 0 THEN pairs.u / (t.p * t.n) END AS micro_roc_auc
FROM totals t LEFT JOIN pairs ON t.model = pairs.model"""

_COMPARED = "'baseline', 'threshold_tuned', 'class_weight_balanced', 'distilbert'"

MACRO_ROC_AUC_SQL = f"""WITH per_label AS ({ROC_AUC_SQL})
SELECT model, CASE WHEN count(roc_auc) = count(*) THEN avg(roc_auc) END AS macro_roc_auc
FROM per_label GROUP BY model"""

COMPARE_PER_LABEL_SQL = f"""WITH {_TRUTH}
SELECT model, label, coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1, fp AS false_positive, fn AS false_negative
FROM counts WHERE model IN ({_COMPARED})"""

RARE_LABEL_COMPARISON_SQL = f"""WITH per_label AS ({COMPARE_PER_LABEL_SQL})
SELECT * FROM per_label WHERE label IN (SELECT label FROM label_catalog WHERE is_rare)"""

COMPARE_PARTIAL_MISSES_SQL = f"""WITH all_labels AS ({PARTIAL_MISSES_SQL})
SELECT model, specific_label, toxic_caught_count, partial_miss_count, partial_miss_rate
FROM all_labels WHERE is_rare_label AND model IN ({_COMPARED})"""

APPLY_LABEL_THRESHOLDS_SQL = f"""WITH {_TRUTH}
SELECT 'threshold_tuned' AS model, o.comment_id, l.label, coalesce(h.threshold, 0.5) AS threshold,
       o.prob[l.label_pos + 1] AS prob, CAST(o.prob[l.label_pos + 1] >= coalesce(h.threshold, 0.5) AS INTEGER) AS pred
FROM outputs o CROSS JOIN labels l LEFT JOIN thresholds h ON h.label = l.label
WHERE o.model = 'baseline' AND o.split = 'validation'"""

# Query name -> SQL of its expected result.
EXPECTED_SQL = {
    "missing_values": MISSING_VALUES_SQL,
    "label_distribution": LABEL_DISTRIBUTION_SQL,
    "label_count_summary": LABEL_COUNT_SUMMARY_SQL,
    "label_pairs": LABEL_PAIRS_SQL,
    "holdout_split": HOLDOUT_SPLIT_SQL,
    "tuning_split": TUNING_SPLIT_SQL,
    "class_weights": CLASS_WEIGHTS_SQL,
    "apply_threshold": APPLY_THRESHOLD_SQL,
    "tune_thresholds": TUNE_THRESHOLDS_SQL,
    "confusion_counts": CONFUSION_COUNTS_SQL,
    "per_label_metrics": PER_LABEL_METRICS_SQL,
    "f1_averages": F1_AVERAGES_SQL,
    "hamming_loss": HAMMING_LOSS_SQL,
    "exact_match": EXACT_MATCH_SQL,
    "average_predicted_labels": AVERAGE_PREDICTED_LABELS_SQL,
    "roc_auc": ROC_AUC_SQL,
    "micro_roc_auc": MICRO_ROC_AUC_SQL,
    "duplicate_summary": DUPLICATE_SUMMARY_SQL,
    "corrupted_rows": CORRUPTED_ROWS_SQL,
    "text_lengths": TEXT_LENGTHS_SQL,
    "text_length_stats": TEXT_LENGTH_STATS_SQL,
    "cooccurrence_matrix": COOCCURRENCE_MATRIX_SQL,
    "label_domain": LABEL_DOMAIN_SQL,
    "group_performance": GROUP_PERFORMANCE_SQL,
    "partial_misses": PARTIAL_MISSES_SQL,
    "cooccurrence_errors": COOCCURRENCE_ERRORS_SQL,
    "macro_roc_auc": MACRO_ROC_AUC_SQL,
    "compare_per_label": COMPARE_PER_LABEL_SQL,
    "rare_label_comparison": RARE_LABEL_COMPARISON_SQL,
    "compare_partial_misses": COMPARE_PARTIAL_MISSES_SQL,
    "apply_label_thresholds": APPLY_LABEL_THRESHOLDS_SQL,
}

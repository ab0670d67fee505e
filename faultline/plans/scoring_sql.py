"""SQL (DuckDB dialect) stating the results of the jobs in ``faultline.plans.scoring``."""

from __future__ import annotations

from faultline import presets as P

_ARGMAX = "CASE WHEN len(logits) > 0 THEN CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) END"
_USABLE = (
    "(logits IS NOT NULL AND len(logits) = 7 "
    "AND len(list_filter(logits, lambda x: x IS NULL OR isnan(x))) = 0)"
)
_LOSS = (
    "(list_max(logits) + ln(list_sum(list_transform(logits, lambda x: exp(x - list_max(logits)))))"
    " - logits[actual + 1])"
)
_SET = "fold = 5 AND epoch = 2 AND split = 'val'"

# Predicted class of every scored row.
PREDICTED_CLASSES_SQL = f"SELECT score_id, {_ARGMAX} AS predicted FROM checkpoint_scores"

_USABLE_SET = f"""usable AS (
  SELECT actual, {_ARGMAX} AS predicted FROM checkpoint_scores WHERE {_SET} AND {_USABLE}
)"""

# Accuracy of one scored set.
ACCURACY_SQL = f"""WITH {_USABLE_SET}
SELECT CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE predicted = actual) AS BIGINT) AS n_correct,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE predicted = actual) / count(*) END AS accuracy
FROM usable"""

METRICS_RECORD_SQL = f"""WITH {_USABLE_SET}
SELECT CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE predicted = actual) / count(*) END AS accuracy
FROM usable"""

_COUNTS = f"""{_USABLE_SET},
grid AS (
  SELECT CAST(p AS INTEGER) AS predicted, CAST(a AS INTEGER) AS actual
  FROM range(7) t1(p), range(7) t2(a)
),
counts AS (
  SELECT g.predicted, g.actual,
         CAST(count(u.actual) AS BIGINT) AS n
  FROM grid g LEFT JOIN usable u ON u.predicted = g.predicted AND u.actual = g.actual
  GROUP BY g.predicted, g.actual
)"""

# Confusion counts for all 49 pairs.
CONFUSION_COUNTS_SQL = f"WITH {_COUNTS}\nSELECT predicted, actual, n FROM counts"

# Counts with each cell's share of its predicted class.
CONFUSION_NORMALIZED_SQL = f"""WITH {_COUNTS}
SELECT predicted, actual, n,
       CASE WHEN sum(n) OVER (PARTITION BY predicted) > 0
            THEN n / sum(n) OVER (PARTITION BY predicted) END AS share
FROM counts"""

_CLASSES = "classes AS (SELECT DISTINCT CAST(actual AS INTEGER) AS class_id, actual_code AS code FROM checkpoint_scores)"

# Wide confusion matrix with class codes as columns.
CONFUSION_WIDE_SQL = f"""WITH {_COUNTS}, {_CLASSES}
SELECT p.code AS predicted_code,
""" + ",\n".join(
    f"  CAST(sum(n) FILTER (WHERE a.code = '{code}') AS BIGINT) AS {code}"
    for code in ("AF", "AI", "AU", "DE", "EQ", "II", "ME")
) + """
FROM counts JOIN classes p ON p.class_id = counts.predicted JOIN classes a ON a.class_id = counts.actual
GROUP BY p.code"""

# Per-class precision, recall, F1 and support.
CLASS_REPORT_SQL = f"""WITH {_COUNTS}, {_CLASSES},
per AS (
  SELECT c.class_id, c.code,
    (SELECT sum(n) FROM counts WHERE actual = c.class_id) AS support,
    (SELECT sum(n) FROM counts WHERE predicted = c.class_id) AS n_pred,
    (SELECT sum(n) FROM counts WHERE predicted = c.class_id AND actual = c.class_id) AS tp
  FROM classes c
),
pr AS (
  SELECT class_id, code, CAST(support AS BIGINT) AS support,
    CASE WHEN n_pred > 0 THEN tp / n_pred END AS precision,
    CASE WHEN support > 0 THEN tp / support END AS recall
  FROM per
)
SELECT class_id, code, support, precision, recall,
  CASE WHEN precision IS NULL OR recall IS NULL THEN NULL
       WHEN precision + recall = 0 THEN 0.0
       ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM pr"""

# Softmax probabilities of every scored row.
CLASS_PROBABILITIES_SQL = """WITH ok AS (
  SELECT score_id, logits,
    logits IS NOT NULL AND len(list_filter(logits, lambda x: x IS NULL OR isnan(x))) = 0 AS good
  FROM checkpoint_scores
), p AS (
  SELECT score_id,
    CASE WHEN good THEN list_transform(logits, lambda x: exp(x - (list_max(logits)
      + ln(list_sum(list_transform(logits, lambda y: exp(y - list_max(logits)))))))) END AS probs
  FROM ok
)
SELECT score_id, probs, list_max(probs) AS confidence FROM p"""

_EVAL = f"""evaluation AS (
  SELECT fold, epoch, split,
    CAST(count(*) FILTER (WHERE {_USABLE}) AS BIGINT) AS n,
    avg(CASE WHEN {_USABLE} THEN {_LOSS} END) AS loss,
    avg(CASE WHEN {_USABLE} THEN CAST({_ARGMAX} = actual AS DOUBLE) END) AS accuracy,
    CAST(count(*) FILTER (WHERE NOT {_USABLE}) AS BIGINT) AS n_unusable
  FROM checkpoint_scores GROUP BY fold, epoch, split
)"""

# Loss and accuracy of every fold, checkpoint and split.
EVALUATE_SQL = f"WITH {_EVAL}\nSELECT * FROM evaluation"

_BEST = """best AS (
  SELECT fold, arg_min(epoch, (loss, epoch)) AS best_epoch, min(loss) AS best_loss
  FROM evaluation WHERE split = 'test' AND loss IS NOT NULL GROUP BY fold
)"""

# Per fold, the checkpoint of lowest test loss.
SELECT_BEST_SQL = f"WITH {_EVAL}, {_BEST}\nSELECT fold, CAST(best_epoch AS INTEGER) AS best_epoch, best_loss FROM best"

# Per fold, the best checkpoint's validation metrics.
EVALUATION_REPORT_SQL = f"""WITH {_EVAL}, {_BEST}
SELECT b.fold, CAST(b.best_epoch AS INTEGER) AS best_epoch, e.accuracy AS val_accuracy, e.loss AS val_loss,
       CAST(coalesce(e.n, 0) AS BIGINT) AS n_val, CAST(coalesce(e.n_unusable, 0) AS BIGINT) AS n_unusable
FROM best b LEFT JOIN evaluation e ON e.fold = b.fold AND e.epoch = b.best_epoch AND e.split = 'val'"""

_AHEAD = "len(list_filter(range(7), lambda j: logits[j + 1] > logits[actual + 1] OR (logits[j + 1] = logits[actual + 1] AND j < actual)))"

# Named metrics of every fold, checkpoint and split.
CHECKPOINT_METRICS_SQL = f"""WITH ranked AS (
  SELECT fold, epoch, split, actual, CASE WHEN {_USABLE} THEN {_AHEAD} END AS ahead FROM checkpoint_scores
),
recalls AS (
  SELECT fold, epoch, split, avg(CAST(ahead = 0 AS DOUBLE)) AS recall FROM ranked GROUP BY fold, epoch, split, actual
)
SELECT fold, epoch, split, 'accuracy' AS metric, avg(CAST(ahead = 0 AS DOUBLE)) AS value FROM ranked GROUP BY fold, epoch, split
UNION ALL
SELECT fold, epoch, split, 'top2_accuracy', avg(CAST(ahead <= 1 AS DOUBLE)) FROM ranked GROUP BY fold, epoch, split
UNION ALL
SELECT fold, epoch, split, 'balanced_accuracy', avg(recall) FROM recalls GROUP BY fold, epoch, split"""

# Validation rows that each fold's best checkpoint got wrong.
MISCLASSIFIED_REPORTS_SQL = f"""WITH {_EVAL}, {_BEST},
scored AS (
  SELECT *, {_ARGMAX} AS predicted FROM checkpoint_scores WHERE split = 'val' AND {_USABLE}
),
wrong AS (
  SELECT s.*, {list(P.SCORED_CODES)}[predicted + 1] AS predicted_code
  FROM scored s JOIN best b ON b.fold = s.fold AND b.best_epoch = s.epoch WHERE predicted <> actual
)
SELECT score_id, fold, epoch, line_ref, actual_code, predicted_code,
  1 / list_sum(list_transform(logits, lambda x: exp(x - list_max(logits)))) AS confidence,
  c5, c119 AS narrative, coalesce(predicted_code = c80, false) OR coalesce(predicted_code = c86, false) AS secondary_match
FROM wrong LEFT JOIN incident_reports ON line_id = line_ref"""

# (actual, predicted) of every row in one scored set.
PREDICTION_PAIRS_SQL = f"""SELECT score_id, CAST(actual AS INTEGER) AS actual, {_ARGMAX} AS predicted
FROM checkpoint_scores WHERE {_SET}"""

"""SQL (DuckDB dialect) stating the results of the jobs in ``faultline.plans.splitting``.

The SQL ranks whole classes and folds with ``row_number``, the simplest form of
the rule; the Spark jobs reach the same rows without sorting a whole group.
Defaults: ten folds, fractions 0.2 (ceil(n/5) as (n + 4) // 5), seed 0.
"""

from __future__ import annotations

from faultline.plans.records_sql import CORPUS_CTE, _PIPELINE

_HASH = "md5(concat_ws(':', '0', '{purpose}', CAST(fold AS VARCHAR), CAST(id AS VARCHAR)))"

SPLITS_CTE = f"""
label_counts AS (SELECT label, count(*) AS n_c FROM corpus GROUP BY label),
totals AS (SELECT sum(n_c) AS n, (sum(n_c) + 4) // 5 AS n_test FROM label_counts),
quota_base AS (
  SELECT label, (n_c * n_test) // n AS base, (n_c * n_test) % n AS rem, n_test FROM label_counts, totals
),
quotas AS (
  SELECT label, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, label) <= n_test - sum(base) OVER ()
                            THEN 1 ELSE 0 END AS quota
  FROM quota_base
),
expanded AS (
  SELECT CAST(unnest(range(10)) AS INTEGER) AS fold, id, label FROM corpus
),
tested AS (
  SELECT e.fold, e.id, e.label,
         row_number() OVER (PARTITION BY e.fold, e.label ORDER BY {_HASH.format(purpose='test')}, e.id) <= q.quota
           AS in_test
  FROM expanded e JOIN quotas q ON q.label = e.label
),
rest AS (
  SELECT fold, id, label, {_HASH.format(purpose='val')} AS h FROM tested WHERE NOT in_test
),
rest_sizes AS (SELECT fold, count(*) AS m FROM rest GROUP BY fold),
held AS (
  SELECT r.fold, r.id, r.label,
         CASE WHEN row_number() OVER (PARTITION BY r.fold ORDER BY r.h, r.id) <= (s.m + 4) // 5
              THEN 'val' ELSE 'train' END AS split
  FROM rest r JOIN rest_sizes s ON s.fold = r.fold
),
dictionary AS (
  SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS label_id FROM label_counts
),
splits AS (
  SELECT h.fold, h.id, h.split, h.label, d.label_id FROM held h JOIN dictionary d USING (label)
  UNION ALL
  SELECT t.fold, t.id, 'test' AS split, t.label, d.label_id FROM tested t JOIN dictionary d USING (label)
  WHERE t.in_test
)"""

_ALL = f"{_PIPELINE},{SPLITS_CTE}"

# Test membership of every fold and corpus row.
STRATIFIED_SHUFFLE_SPLIT_SQL = f"WITH {_ALL}\nSELECT fold, id, label, in_test FROM tested"

# Validation or train role of every non-test row.
HOLDOUT_SPLIT_SQL = f"WITH {_ALL}\nSELECT fold, id, label, split FROM held"

# Encoded labels of the corpus.
LABEL_ENCODE_SQL = f"WITH {_ALL}\nSELECT c.id, c.label, d.label_id FROM corpus c JOIN dictionary d USING (label)"

# Every fold and corpus row with its role and encoded label.
MAKE_SPLITS_SQL = f"WITH {_ALL}\nSELECT fold, id, split, label, label_id FROM splits"

# Labels encoded within each fold and split.
LABEL_ENCODE_PER_SPLIT_SQL = f"""WITH {_ALL}
SELECT fold, id, split, label,
       CAST(dense_rank() OVER (PARTITION BY fold, split ORDER BY label) - 1 AS INTEGER) AS split_label_id
FROM splits"""

# Rows per fold, split and label.
SPLIT_LABEL_COUNTS_SQL = f"""WITH {_ALL}
SELECT fold, split, label, CAST(count(*) AS BIGINT) AS n FROM splits GROUP BY fold, split, label"""

# Labels a fold's validation set lacks, with their train rows.
VALIDATION_CLASS_GAPS_SQL = f"""WITH {_ALL},
fold_labels AS (SELECT DISTINCT fold, label FROM splits),
val_labels AS (SELECT DISTINCT fold, label FROM splits WHERE split = 'val')
SELECT f.fold, f.label,
       CAST((SELECT count(*) FROM splits s WHERE s.fold = f.fold AND s.label = f.label AND s.split = 'train')
            AS BIGINT) AS n_train
FROM fold_labels f
WHERE NOT EXISTS (SELECT 1 FROM val_labels v WHERE v.fold = f.fold AND v.label = f.label)"""

# How many corpus rows are in the test set 0..10 times.
TEST_OVERLAP_SQL = f"""WITH {_ALL},
per_id AS (SELECT id, count(*) FILTER (WHERE split = 'test') AS t FROM splits GROUP BY id),
ts AS (SELECT CAST(unnest(range(11)) AS INTEGER) AS t)
SELECT ts.t AS times_in_test, CAST(count(per_id.id) AS BIGINT) AS n_ids
FROM ts LEFT JOIN per_id ON per_id.t = ts.t GROUP BY ts.t"""

# Rows and columns per written fold and split.
TABLE_SHAPE_SQL = f"""WITH {_ALL}
SELECT fold, split, CAST(count(*) AS BIGINT) AS n_rows, 3 AS n_columns FROM splits GROUP BY fold, split"""

# Roles with text, as the preparation job returns them.
PREPARE_CORPUS_SQL = f"""WITH {_ALL}
SELECT s.fold, s.id, s.split, c.text, s.label, s.label_id FROM splits s JOIN corpus c USING (id)"""

# The split folders read back.
SPLIT_SINK_SQL = f"""WITH {_ALL}
SELECT s.fold, s.split, s.id, c.text, s.label_id AS label FROM splits s JOIN corpus c USING (id)"""

# One fold's train set read back.
SPLIT_SCAN_SQL = f"""WITH {_ALL}
SELECT s.id, c.text, s.label_id AS label FROM splits s JOIN corpus c USING (id)
WHERE s.fold = 5 AND s.split = 'train'"""

# Validation labels per fold.
ACTUAL_LABELS_SQL = f"""WITH {_ALL}
SELECT fold, id, label FROM splits WHERE split = 'val'"""

# Class-proportional validation rows among each fold's non-test rows.
STRATIFIED_HOLDOUT_SPLIT_SQL = f"""WITH {_ALL},
strat_counts AS (SELECT fold, label, count(*) AS m_c FROM rest GROUP BY fold, label),
strat_totals AS (SELECT fold, sum(m_c) AS m, (sum(m_c) + 4) // 5 AS m_val FROM strat_counts GROUP BY fold),
strat_base AS (
  SELECT c.fold, c.label, (c.m_c * t.m_val) // t.m AS base, (c.m_c * t.m_val) % t.m AS rem, t.m_val
  FROM strat_counts c JOIN strat_totals t ON t.fold = c.fold
),
strat_quotas AS (
  SELECT fold, label,
    base + CASE WHEN row_number() OVER (PARTITION BY fold ORDER BY rem DESC, label)
                     <= m_val - sum(base) OVER (PARTITION BY fold) THEN 1 ELSE 0 END AS quota
  FROM strat_base
)
SELECT r.fold, r.id, r.label,
  CASE WHEN row_number() OVER (PARTITION BY r.fold, r.label ORDER BY r.h, r.id) <= q.quota
       THEN 'val' ELSE 'train' END AS split
FROM rest r JOIN strat_quotas q ON q.fold = r.fold AND q.label = r.label"""

# Two same-seed runs of the split agree on every row of every fold.
SPLIT_REPRODUCIBILITY_SQL = f"""WITH {_ALL}
SELECT fold, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_same, CAST(0 AS BIGINT) AS n_differ
FROM splits GROUP BY fold"""

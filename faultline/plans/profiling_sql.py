"""SQL (DuckDB dialect) stating the results of the jobs in ``faultline.plans.profiling``."""

from __future__ import annotations

from faultline import presets as P
from faultline.functions.text import NON_BLANK_RUN, NUMERIC_ONLY_PATTERN
from faultline.plans.records_sql import (
    _PIPELINE,
    BLANKED_FIRST_CTE,
    CLEANED_CTE,
    EXTRACT_CTE,
    FIRST_CTE,
    RECORD_COLUMNS,
    STACKED_CTE,
    _quote,
)

_MAINT = ", ".join(_quote(c) for c in P.MAINTENANCE_CODES)

# Distinct codes of the dictionary.
DISTINCT_CODES_SQL = "SELECT DISTINCT code AS value FROM code_dictionary"

# Rows per raw cause code with rank.
CAUSE_CODE_COUNTS_SQL = f"""WITH {STACKED_CTE},
counts AS (SELECT c78 AS value, CAST(count(*) AS BIGINT) AS n FROM stacked WHERE c78 IS NOT NULL GROUP BY c78)
SELECT value, n, CAST(row_number() OVER (ORDER BY n DESC, value) AS INTEGER) AS rank FROM counts"""

_EXTRACT_ORDER = ["row_ord"] + [c for c in RECORD_COLUMNS if c in P.EXTRACT_COLUMNS]

# Missing values per column of the maintenance extract.
EXTRACT_NULL_COUNTS_SQL = (
    f"WITH {','.join([STACKED_CTE, FIRST_CTE, BLANKED_FIRST_CTE, CLEANED_CTE, EXTRACT_CTE])}\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS \"column\", CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_null FROM extract"
        for c in _EXTRACT_ORDER
    )
)

# First five stacked lines.
HEAD_SQL = f"WITH {STACKED_CTE}\nSELECT * FROM stacked ORDER BY row_ord LIMIT 5"

# Line position of every line.
ROW_ORDINAL_SQL = f"WITH {STACKED_CTE}\nSELECT line_id, row_ord FROM stacked"

# Lines and carried columns per file.
RECORDS_PER_FILE_SQL = (
    "SELECT src_file, CAST(count(*) AS BIGINT) AS n_rows, CAST("
    + " + ".join(f"max(CASE WHEN {c} IS NOT NULL THEN 1 ELSE 0 END)" for c in RECORD_COLUMNS)
    + " AS INTEGER) AS n_columns FROM incident_reports GROUP BY src_file"
)

# Repeated report numbers.
DUPLICATE_REPORTS_SQL = f"""WITH {STACKED_CTE}
SELECT c5, CAST(count(*) AS BIGINT) AS n_lines, CAST(min(row_ord) AS BIGINT) AS first_row_ord,
       CAST(count(DISTINCT ({", ".join(RECORD_COLUMNS)})) AS BIGINT) AS n_versions,
       CAST(count(DISTINCT src_file) AS BIGINT) AS n_files
FROM stacked WHERE c5 IS NOT NULL GROUP BY c5 HAVING count(*) >= 2"""

# Fields in which later lines of a report number differ from its first line.
REPORT_REVISIONS_SQL = f"""WITH {STACKED_CTE},
numbered AS (SELECT *, min(row_ord) OVER (PARTITION BY c5) AS kept_row_ord FROM stacked WHERE c5 IS NOT NULL)
""" + "\nUNION ALL\n".join(
    f"""SELECT r.row_ord, '{c}' AS "column", r.c5, r.kept_row_ord, k.{c} AS kept_value, r.{c} AS revised_value
FROM numbered r JOIN stacked k ON k.row_ord = r.kept_row_ord WHERE r.{c} IS DISTINCT FROM k.{c}"""
    for c in RECORD_COLUMNS
)

# Validity of every raw cause code.
CODE_VALIDITY_SQL = f"""WITH {STACKED_CTE}
SELECT c78 AS code, CAST(count(*) AS BIGINT) AS n,
       coalesce(c78 IN (SELECT code FROM code_dictionary WHERE code IS NOT NULL), false) AS in_dictionary,
       coalesce(c78 IN ({_MAINT}), false) AS maintenance
FROM stacked GROUP BY c78"""

_WORDS = f"len(regexp_extract_all(text, {_quote(NON_BLANK_RUN)}))"

# Narrative lengths per label.
TEXT_LENGTH_PROFILE_SQL = f"""WITH {_PIPELINE},
measured AS (SELECT label, {_WORDS} AS w, length(text) AS c FROM corpus)
SELECT label, CAST(count(*) AS BIGINT) AS n, CAST(min(w) AS BIGINT) AS min_words, CAST(max(w) AS BIGINT) AS max_words,
       avg(w) AS avg_words, CAST(max(c) AS BIGINT) AS max_chars,
       CAST(count(*) FILTER (WHERE w > 510) AS BIGINT) AS n_over_510
FROM measured GROUP BY label"""

_JUDGED = f"""{STACKED_CTE},
firsts AS (SELECT min(row_ord) AS row_ord FROM stacked GROUP BY c5),
lines AS (
  SELECT s.row_ord, s.line_id,
    CASE WHEN regexp_matches(s.c78, '\\A[\\x{{9}}-\\x{{D}}\\x{{1C}}-\\x{{20}}\\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]*\\z') THEN NULL ELSE s.c78 END AS label,
    coalesce(CASE WHEN regexp_matches(s.c119, '\\A[\\x{{9}}-\\x{{D}}\\x{{1C}}-\\x{{20}}\\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]*\\z') THEN NULL ELSE s.c119 END, 'Null') AS text,
    s.row_ord IN (SELECT row_ord FROM firsts) AS is_first
  FROM stacked s
),
judged0 AS (
  SELECT row_ord, line_id, label, text,
    CASE WHEN NOT is_first THEN 'duplicate_report'
         WHEN label IS NULL THEN 'missing_code'
         WHEN label NOT IN (SELECT code FROM code_dictionary WHERE code IS NOT NULL) THEN 'invalid_code'
         WHEN label NOT IN ({_MAINT}) THEN 'non_maintenance_code'
         WHEN text = 'Null' THEN 'missing_text' END AS reason
  FROM lines
),
rare AS (SELECT label FROM judged0 WHERE reason IS NULL GROUP BY label HAVING count(*) < 2),
judged AS (
  SELECT row_ord, line_id, label, text,
    CASE WHEN reason IS NULL AND label IN (SELECT label FROM rare) THEN 'rare_label' ELSE reason END AS reason
  FROM judged0
)"""

# Rejected lines with the first failing rule.
QUARANTINE_SQL = f"WITH {_JUDGED}\nSELECT row_ord, line_id, reason FROM judged WHERE reason IS NOT NULL"

# Rows left after each step.
CLEANING_FUNNEL_SQL = f"""WITH {_JUDGED},
r AS (SELECT reason, count(*) AS n FROM judged GROUP BY reason),
tot AS (SELECT sum(n) AS total,
  coalesce(sum(n) FILTER (WHERE reason = 'duplicate_report'), 0) AS d,
  coalesce(sum(n) FILTER (WHERE reason IN ('missing_code', 'invalid_code')), 0) AS i,
  coalesce(sum(n) FILTER (WHERE reason = 'non_maintenance_code'), 0) AS m,
  coalesce(sum(n) FILTER (WHERE reason = 'missing_text'), 0) AS t,
  coalesce(sum(n) FILTER (WHERE reason = 'rare_label'), 0) AS q
  FROM r),
num AS (SELECT count(*) AS k FROM judged WHERE reason IS NULL AND regexp_matches(text, {_quote(NUMERIC_ONLY_PATTERN)}))
SELECT CAST(step_no AS INTEGER) AS step_no, step, CAST(n_rows AS BIGINT) AS n_rows FROM (
  SELECT 1 AS step_no, 'collect_records' AS step, total AS n_rows FROM tot UNION ALL
  SELECT 2, 'dedupe_keep_first', total - d FROM tot UNION ALL
  SELECT 3, 'blank_to_null', total - d FROM tot UNION ALL
  SELECT 4, 'semi_join_codes', total - d - i FROM tot UNION ALL
  SELECT 5, 'drop_null_rows', total - d - i FROM tot UNION ALL
  SELECT 6, 'filter_codes', total - d - i - m FROM tot UNION ALL
  SELECT 7, 'select_text_label', total - d - i - m FROM tot UNION ALL
  SELECT 8, 'fill_nulls', total - d - i - m FROM tot UNION ALL
  SELECT 9, 'drop_sentinel_text', total - d - i - m - t FROM tot UNION ALL
  SELECT 10, 'drop_rare_labels', total - d - i - m - t - q FROM tot UNION ALL
  SELECT 11, 'numeric_only_texts', k FROM num)"""

# Event-date quality per source file.
EVENT_DATE_QUALITY_SQL = f"""WITH {STACKED_CTE},
lines AS (
  SELECT src_file, c8 IS NULL AS missing,
    CASE WHEN regexp_full_match(c8, '[0-9]{{8}}') THEN try_strptime(c8, '%Y%m%d') END AS d,
    CAST(regexp_extract(src_file, '_(\\d{{4}})_(\\d{{4}})\\.', 1) AS INTEGER) AS f,
    CAST(regexp_extract(src_file, '_(\\d{{4}})_(\\d{{4}})\\.', 2) AS INTEGER) AS l
  FROM stacked
)
SELECT src_file,
  CAST(count(*) AS BIGINT) AS n_lines,
  CAST(count(*) FILTER (WHERE missing) AS BIGINT) AS n_missing,
  CAST(count(*) FILTER (WHERE NOT missing AND d IS NULL) AS BIGINT) AS n_malformed,
  CAST(count(*) FILTER (WHERE d IS NOT NULL AND year(d) < f) AS BIGINT) AS n_late,
  CAST(count(*) FILTER (WHERE d IS NOT NULL AND year(d) BETWEEN f AND l) AS BIGINT) AS n_in_period,
  CAST(count(*) FILTER (WHERE d IS NOT NULL AND year(d) > l) AS BIGINT) AS n_after
FROM lines GROUP BY src_file"""

# Corpus rows per source file and label, with the label's share of the file.
LABEL_MIX_PER_FILE_SQL = f"""WITH {_PIPELINE},
counts AS (
  SELECT s.src_file, c.label, count(*) AS n
  FROM corpus c JOIN stacked s ON s.row_ord = c.id
  GROUP BY s.src_file, c.label
)
SELECT src_file, label, CAST(n AS BIGINT) AS n, n / sum(n) OVER (PARTITION BY src_file) AS share FROM counts"""

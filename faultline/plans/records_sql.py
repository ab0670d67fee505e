"""SQL (DuckDB dialect) stating the results of the record-cleaning jobs.

Each constant states, over the raw tables registered as views under their
table names, what the matching job in ``faultline.plans.records`` returns. The
tests run both and compare them row for row.
"""

from __future__ import annotations

from faultline import presets as P
from faultline.functions.text import BLANK_PATTERN, MISSING_TOKENS, NUMERIC_ONLY_PATTERN

RECORD_COLUMNS = P.RECORD_COLUMNS


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_TOKENS = ", ".join(_quote(t) for t in MISSING_TOKENS)
_BLANK = _quote(BLANK_PATTERN)
_MAINT = ", ".join(_quote(c) for c in P.MAINTENANCE_CODES)
_EXTRACT = [c for c in RECORD_COLUMNS if c in P.EXTRACT_COLUMNS]

_STACKED_SELECT = ",\n    ".join(
    f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in RECORD_COLUMNS
)
_BLANKED_SELECT = ",\n    ".join(
    f"CASE WHEN regexp_matches({c}, {_BLANK}) THEN NULL ELSE {c} END AS {c}"
    for c in RECORD_COLUMNS
)
_ALL = ", ".join(RECORD_COLUMNS)

STACKED_CTE = f"""
stacked AS (
  SELECT CAST(row_number() OVER (ORDER BY src_file, src_row, line_id) - 1 AS BIGINT) AS row_ord,
    line_id, src_file,
    {_STACKED_SELECT}
  FROM incident_reports
)"""

FIRST_CTE = """
first_lines AS (
  SELECT * FROM stacked
  QUALIFY row_number() OVER (PARTITION BY c5 ORDER BY row_ord) = 1
)"""

BLANKED_FIRST_CTE = f"""
blanked AS (
  SELECT row_ord, line_id, src_file,
    {_BLANKED_SELECT}
  FROM first_lines
)"""

CLEANED_CTE = """
cleaned AS (
  SELECT * FROM blanked
  WHERE c78 IN (SELECT code FROM code_dictionary WHERE code IS NOT NULL)
    AND c78 IS NOT NULL
)"""

EXTRACT_CTE = f"""
extract AS (
  SELECT row_ord, {", ".join(_EXTRACT)}
  FROM cleaned WHERE c78 IN ({_MAINT})
)"""

CORPUS_CTE = f"""
text_label AS (
  SELECT row_ord AS id, coalesce(c119, {_quote(P.FILL_SENTINEL)}) AS text,
         coalesce(c78, {_quote(P.FILL_SENTINEL)}) AS label
  FROM extract
),
with_text AS (
  SELECT * FROM text_label WHERE text <> {_quote(P.FILL_SENTINEL)}
),
corpus AS (
  SELECT * FROM with_text
  WHERE label IN (SELECT label FROM with_text GROUP BY label HAVING count(*) >= 2)
)"""

_PIPELINE = ",".join([STACKED_CTE, FIRST_CTE, BLANKED_FIRST_CTE, CLEANED_CTE, EXTRACT_CTE, CORPUS_CTE])

# Stacked lines numbered in input order, missing tokens nulled.
STACKED_RECORDS_SQL = f"WITH {STACKED_CTE}\nSELECT * FROM stacked"

# First line per report number.
FIRST_PER_REPORT_SQL = f"WITH {STACKED_CTE},{FIRST_CTE}\nSELECT * FROM first_lines"

# Stacked lines with blank cells nulled.
BLANKS_NULLED_SQL = f"""WITH {STACKED_CTE}
SELECT row_ord, line_id, src_file,
    {_BLANKED_SELECT}
FROM stacked"""

# Stacked lines whose cause code is in the dictionary.
KNOWN_CODES_SQL = f"""WITH {STACKED_CTE}
SELECT * FROM stacked WHERE c78 IN (SELECT code FROM code_dictionary WHERE code IS NOT NULL)"""

# Stacked lines that have a cause code.
WITH_CAUSE_CODE_SQL = f"WITH {STACKED_CTE}\nSELECT * FROM stacked WHERE c78 IS NOT NULL"

# Stacked lines with a maintenance cause code.
MAINTENANCE_CODES_SQL = f"WITH {STACKED_CTE}\nSELECT * FROM stacked WHERE c78 IN ({_MAINT})"

# Stacked lines projected to row_ord and the extract columns.
EXTRACT_COLUMNS_SQL = f"WITH {STACKED_CTE}\nSELECT row_ord, {', '.join(_EXTRACT)} FROM stacked"

# Cleaned records.
CLEANED_RECORDS_SQL = f"WITH {','.join([STACKED_CTE, FIRST_CTE, BLANKED_FIRST_CTE, CLEANED_CTE])}\nSELECT * FROM cleaned"

# Maintenance extract.
MAINTENANCE_EXTRACT_SQL = (
    f"WITH {','.join([STACKED_CTE, FIRST_CTE, BLANKED_FIRST_CTE, CLEANED_CTE, EXTRACT_CTE])}\n"
    "SELECT * FROM extract"
)

# The extract as (id, text, label), before any fill.
EXTRACT_TEXT_LABEL_SQL = (
    f"WITH {','.join([STACKED_CTE, FIRST_CTE, BLANKED_FIRST_CTE, CLEANED_CTE, EXTRACT_CTE])}\n"
    "SELECT row_ord AS id, c119 AS text, c78 AS label FROM extract"
)

# (id, text, label) with NULLs filled with the sentinel.
TEXT_LABEL_FILLED_SQL = f"WITH {_PIPELINE}\nSELECT * FROM text_label"

# Filled rows without sentinel text.
TEXT_LABEL_WITHOUT_SENTINEL_SQL = f"WITH {_PIPELINE}\nSELECT * FROM with_text"

# The labelled corpus.
LABELLED_CORPUS_SQL = f"WITH {_PIPELINE}\nSELECT * FROM corpus"

# Narratives per code in the corpus.
NARRATIVES_PER_CODE_SQL = (
    f"WITH {_PIPELINE}\nSELECT label, CAST(count(*) AS BIGINT) AS n FROM corpus GROUP BY label"
)

# Ready labelled narratives without numeric-only texts.
NARRATIVES_WITHOUT_NUMERIC_SQL = (
    "SELECT * FROM labelled_narratives WHERE text IS NULL OR NOT regexp_matches(text, "
    + _quote(NUMERIC_ONLY_PATTERN)
    + ")"
)

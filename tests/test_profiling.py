"""Profiling jobs against their SQL statements, and estimate bounds for approximate ones."""

from __future__ import annotations

import duckdb
import pytest

from faultline.plans import profiling as J
from faultline.plans import profiling_sql as Q
from faultline.plans import records as R
from faultline.plans.records_sql import LABELLED_CORPUS_SQL, NARRATIVES_PER_CODE_SQL
from tests.oracle import assert_same, duck

CASES = [
    (J.code_dictionary_values, Q.DISTINCT_CODES_SQL),
    (J.cause_code_counts, Q.CAUSE_CODE_COUNTS_SQL),
    (J.extract_null_counts, Q.EXTRACT_NULL_COUNTS_SQL),
    (J.first_records, Q.HEAD_SQL),
    (J.row_ordinal, Q.ROW_ORDINAL_SQL),
    (J.records_per_file, Q.RECORDS_PER_FILE_SQL),
    (J.duplicate_reports, Q.DUPLICATE_REPORTS_SQL),
    (J.code_validity_report, Q.CODE_VALIDITY_SQL),
    (J.narrative_length_profile, Q.TEXT_LENGTH_PROFILE_SQL),
    (J.quarantine_rejected_records, Q.QUARANTINE_SQL),
    (J.cleaning_funnel, Q.CLEANING_FUNNEL_SQL),
    (J.event_date_quality, Q.EVENT_DATE_QUALITY_SQL),
    (J.label_mix_per_file, Q.LABEL_MIX_PER_FILE_SQL),
    (J.report_revisions, Q.REPORT_REVISIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize(
    "job,sql",
    [CASES[1], CASES[3], CASES[6], CASES[9], CASES[10], CASES[11], CASES[12], CASES[13]],
    ids=["counts", "head", "dups", "quarantine", "funnel", "dates", "mix", "revisions"],
)
def test_odd_tables(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), odd, sql)


def test_quarantine_and_corpus_cover_every_line_once(spark, sf001):
    rejected = {r.row_ord for r in J.judged_lines(spark, sf001).where("reason IS NOT NULL").collect()}
    kept = {r.id for r in R.labelled_corpus(spark, sf001).collect()}
    total = R.raw_records(spark, sf001).count()
    assert not rejected & kept
    assert len(rejected) + len(kept) == total


def test_approx_distinct_within_bound(spark, sf001):
    got = {r.src_file: r.approx_distinct for r in J.approx_distinct_report_numbers(spark, sf001).collect()}
    con = duck(sf001)
    tokens = "('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"
    exact = dict(con.execute(
        f"SELECT src_file, count(DISTINCT c5) FROM incident_reports WHERE c5 NOT IN {tokens} GROUP BY src_file"
    ).fetchall())
    assert set(got) == set(exact)
    for f, n in exact.items():
        assert abs(got[f] - n) <= 0.05 * n


def test_quantiles_rank_within_one_percent(spark, sf001):
    got = {r.q: r.chars for r in J.narrative_length_quantiles(spark, sf001).collect()}
    con = duck(sf001)
    from faultline.plans.records_sql import _PIPELINE
    lengths = sorted(x[0] for x in con.execute(f"WITH {_PIPELINE} SELECT length(text) FROM corpus").fetchall())
    n = len(lengths)
    import math
    for q, v in got.items():
        target = math.ceil(q * n)
        ranks = [i + 1 for i, x in enumerate(lengths) if x == v]
        assert ranks, v
        assert min(abs(r - target) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("column", ["c78", "c5"])
def test_value_counts_distributed_rank_matches_sql(spark, sf001, column):
    # A bound of zero rows forces the range-partitioned ranking path.
    from faultline.operators.profiling import value_counts
    from faultline.plans.profiling_sql import STACKED_CTE

    got = value_counts(R.stacked_records(spark, sf001), column, single_task_max_rows=0)
    sql = f"""WITH {STACKED_CTE},
counts AS (SELECT {column} AS value, CAST(count(*) AS BIGINT) AS n FROM stacked WHERE {column} IS NOT NULL GROUP BY {column})
SELECT value, n, CAST(row_number() OVER (ORDER BY n DESC, value) AS INTEGER) AS rank FROM counts"""
    assert_same(got, sf001, sql)


def test_rank_in_order_small_rows_with_ties_and_nulls(spark):
    from pyspark.sql import functions as F

    from faultline.operators.ranking import rank_in_order

    rows = [(i, None if i % 7 == 0 else i % 3, str(i)) for i in range(200)]
    df = spark.createDataFrame(rows, "id int, g int, s string").repartition(5)
    order = [F.col("g").desc_nulls_last(), F.col("s").asc()]
    expect = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[2]))
    want = {r[0]: i + 1 for i, r in enumerate(expect)}
    for bound in (0, 10_000):
        got = {r.id: r.rank for r in rank_in_order(df, order, "rank", bound).collect()}
        assert got == want

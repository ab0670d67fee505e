"""Record cleaning jobs against their SQL statements, and hand-made edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from faultline.operators import cleaning as C
from faultline.operators.stacking import add_row_ordinal, number_lines, union_by_name
from faultline.plans import records as R
from faultline.plans import records_sql as S
from tests.oracle import assert_same

CASES = [
    (R.stacked_records, S.STACKED_RECORDS_SQL),
    (R.records_first_per_report, S.FIRST_PER_REPORT_SQL),
    (R.records_blanks_nulled, S.BLANKS_NULLED_SQL),
    (R.records_with_known_codes, S.KNOWN_CODES_SQL),
    (R.records_with_cause_code, S.WITH_CAUSE_CODE_SQL),
    (R.records_with_maintenance_codes, S.MAINTENANCE_CODES_SQL),
    (R.records_extract_columns, S.EXTRACT_COLUMNS_SQL),
    (R.cleaned_records, S.CLEANED_RECORDS_SQL),
    (R.maintenance_extract, S.MAINTENANCE_EXTRACT_SQL),
    (R.extract_text_label, S.EXTRACT_TEXT_LABEL_SQL),
    (R.text_label_filled, S.TEXT_LABEL_FILLED_SQL),
    (R.text_label_without_sentinel, S.TEXT_LABEL_WITHOUT_SENTINEL_SQL),
    (R.labelled_corpus, S.LABELLED_CORPUS_SQL),
    (R.usable_narratives_per_code, S.NARRATIVES_PER_CODE_SQL),
    (R.narratives_without_numeric_text, S.NARRATIVES_WITHOUT_NUMERIC_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_odd_tables_corpus_matches_sql(spark, data_root):
    odd = f"{data_root}/odd"
    assert_same(R.labelled_corpus(spark, odd), odd, S.LABELLED_CORPUS_SQL)
    assert_same(R.records_first_per_report(spark, odd), odd, S.FIRST_PER_REPORT_SQL)


def test_dedupe_keeps_first_and_one_null_key(spark):
    df = spark.createDataFrame(
        [(0, "a"), (1, "a"), (2, None), (3, None), (4, " "), (5, "  ")], "row_ord long, k string"
    )
    got = sorted(r.row_ord for r in C.dedupe_keep_first(df, ["k"]).collect())
    assert got == [0, 2, 4, 5]


def test_blank_to_null_keeps_padded_values(spark):
    df = spark.createDataFrame(
        [("",), ("\t",), (" ",), ("\u001c",), (" x ",), ("　\n",)], "v string"
    )
    got = [r.v for r in C.blank_to_null(df).collect()]
    assert got == [None, None, None, None, " x ", None]


def test_semi_join_codes_exact_and_not_repeated(spark):
    df = spark.createDataFrame([("AU",), ("au",), ("ZZ",), (None,)], "c string")
    codes = spark.createDataFrame([("AU",), ("AU",), (None,)], "code string")
    assert [r.c for r in C.semi_join_codes(df, codes, "c").collect()] == ["AU"]


def test_invalid_first_copy_hides_valid_later_one(spark):
    stacked = spark.createDataFrame(
        [(0, "a", "ZZ"), (1, "a", "AU")], "row_ord long, c5 string, c78 string"
    )
    codes = spark.createDataFrame([("AU",)], "code string")
    assert R.clean_records_frame(stacked, codes).count() == 0


def test_fill_then_drop_sentinel(spark):
    df = spark.createDataFrame([(1, None, "AU"), (2, "Null", "AU"), (3, "ok", None)], "id long, text string, label string")
    out = C.drop_sentinel_text(C.fill_nulls(df, "Null"), "Null").collect()
    assert [(r.id, r.text, r.label) for r in out] == [(3, "ok", "Null")]


def test_drop_numeric_text_python_rule(spark):
    texts = ["123", "½", "一", "٣٤", "1.5", "-3", "1 2", "", None, "123\n"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    kept = [r.text for r in C.drop_numeric_text(df).collect()]
    assert kept == ["1.5", "-3", "1 2", "", None, "123\n"]


def test_rare_label_counted_after_text_drop(spark):
    df = spark.createDataFrame(
        [(1, "a", "AU"), (2, "Null", "AU"), (3, "b", "DE"), (4, "c", "DE")], "id long, text string, label string"
    )
    out = C.drop_rare_labels(C.drop_sentinel_text(df, "Null"))
    assert sorted(r.label for r in out.collect()) == ["DE", "DE"]


def test_union_and_ordinal_align_by_name(spark):
    a = spark.createDataFrame([Row(src_file="f1", src_row=0, k="1", v="x")])
    b = spark.createDataFrame([Row(src_file="f2", src_row=0, v="y", k="2")])
    c = spark.createDataFrame([Row(src_file="f3", src_row=5, k="3", w="z")])
    stacked = add_row_ordinal(union_by_name([a, b, c]), "src_file", "src_row")
    rows = sorted((r.row_ord, r.k, r.v, r.w) for r in stacked.collect())
    assert rows == [(0, "1", "x", None), (1, "2", "y", None), (2, "3", None, "z")]


def test_row_ordinal_small_blocks_no_gaps(spark):
    df = spark.range(0, 500).selectExpr("CAST(id % 3 AS STRING) AS f", "id * 7 % 1000 AS pos")
    out = add_row_ordinal(df.repartition(7), "f", "pos", block_rows=16)
    expected = sorted((r.f, r.pos) for r in df.collect())
    got = sorted(out.collect(), key=lambda r: r.row_ord)
    assert [r.row_ord for r in got] == list(range(500))
    assert [(r.f, r.pos) for r in got] == expected


@pytest.mark.parametrize("positions", [range(3, 40_003), [0, 1, 3], [0, 1, 1, 2], [0, 2, 2]], ids=["whole", "gap", "repeated", "repeated for a gap"])
def test_lines_are_numbered_by_position_or_by_rank(spark, positions):
    rows = [(name, position, i) for name in ("b", "a") for i, position in enumerate(positions)]
    lines = spark.createDataFrame(rows, "f string, pos long, line long").repartition(5)
    numbered = {(r.f, r.pos, r.line): r.row_ord for r in number_lines(lines, "f", "pos", ("line",)).collect()}
    assert numbered == {row: i for i, row in enumerate(sorted(rows))}

"""Split jobs against their SQL statements, plus properties of the split rule."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faultline.operators import ranking
from faultline.operators import sampling as S
from faultline.plans import splitting as J
from faultline.plans import splitting_sql as Q
from tests.oracle import assert_same

CASES = [
    (J.stratified_shuffle_split, Q.STRATIFIED_SHUFFLE_SPLIT_SQL),
    (J.holdout_split, Q.HOLDOUT_SPLIT_SQL),
    (J.stratified_holdout_split, Q.STRATIFIED_HOLDOUT_SPLIT_SQL),
    (J.label_encode, Q.LABEL_ENCODE_SQL),
    (J.make_splits, Q.MAKE_SPLITS_SQL),
    (J.label_encode_per_split, Q.LABEL_ENCODE_PER_SPLIT_SQL),
    (J.split_label_counts, Q.SPLIT_LABEL_COUNTS_SQL),
    (J.validation_class_gaps, Q.VALIDATION_CLASS_GAPS_SQL),
    (J.test_overlap, Q.TEST_OVERLAP_SQL),
    (J.table_shape, Q.TABLE_SHAPE_SQL),
    (J.prepare_corpus, Q.PREPARE_CORPUS_SQL),
    (J.split_sink, Q.SPLIT_SINK_SQL),
    (J.split_scan, Q.SPLIT_SCAN_SQL),
    (J.actual_labels_sink, Q.ACTUAL_LABELS_SQL),
    (J.split_reproducibility, Q.SPLIT_REPRODUCIBILITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_gaps_at_smallest_scale(spark, sf0001):
    assert_same(J.validation_class_gaps(spark, sf0001), sf0001, Q.VALIDATION_CLASS_GAPS_SQL)
    assert_same(J.label_encode_per_split(spark, sf0001), sf0001, Q.LABEL_ENCODE_PER_SPLIT_SQL)


def test_ceil_fraction_is_exact():
    assert S.ceil_fraction(15, 0.2) == 3
    assert S.ceil_fraction(16, 0.2) == 4
    assert S.ceil_fraction(0, 0.2) == 0


def _apportion(counts, share):
    """Largest remainders over a dictionary of labels."""
    total = sum(counts.values())
    places = {label: n * share // total for label, n in counts.items()}
    for label in sorted(counts, key=lambda c: (-(counts[c] * share % total), c))[: share - sum(places.values())]:
        places[label] += 1
    return places


@pytest.mark.parametrize("counts,share", [({"b": 1, "a": 1}, 1), ({"x": 7, "y": 5, "z": 3}, 4), ({f"l{i}": i % 7 + 2 for i in range(500)}, 611), ({"a": 10**17, "b": 3 * 10**17 + 1}, 10**17 + 7)])
def test_apportionment_equals_largest_remainders(spark, monkeypatch, counts, share):
    table = spark.createDataFrame(list(counts.items()), "label string, n long")
    classes = S.Classes(table, "label", sum(counts.values()), len(counts), min(counts.values()), max(counts.values()))
    assert {r.label: r.quota for r in S.apportion(classes, share).collect()} == _apportion(counts, share)
    monkeypatch.setattr(ranking.rank_in_order, "__defaults__", ("rank", 100, None))  # more labels than one task ranks
    assert {r.label: r.quota for r in S.apportion(classes, share).collect()} == _apportion(counts, share)


def test_draws_do_not_depend_on_the_way_they_are_ranked(spark, monkeypatch):
    corpus = spark.range(3000).selectExpr("id", "CAST(id % 7 % 3 AS STRING) AS label")
    ranked = sorted(J.make_splits_frame(corpus, folds=2).collect())
    monkeypatch.setattr(S, "SINGLE_TASK_MAX_ROWS", 100)
    monkeypatch.setattr(S, "BROADCAST_MAX_ROWS", 0)
    assert sorted(J.make_splits_frame(corpus, folds=2).collect()) == ranked


def test_rare_class_fails(spark):
    corpus = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "id long, label string")
    with pytest.raises(ValueError):
        S.stratified_shuffle_split(corpus, folds=2)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.sampled_from(["AF", "AU", "DE", "ME"]), min_size=24, max_size=120), st.integers(1, 5))
def test_split_sizes_exact_and_partition_free(spark, labels, parts):
    rows = [(i * 3 + 1, lab) for i, lab in enumerate(labels)]
    counts = {}
    for _, lab in rows:
        counts[lab] = counts.get(lab, 0) + 1
    if min(counts.values()) < 2 or len(rows) - S.ceil_fraction(len(rows), 0.2) < len(counts):
        return
    corpus = spark.createDataFrame(rows, "id long, label string")
    a = S.stratified_shuffle_split(corpus, folds=3, seed=7)
    b = S.stratified_shuffle_split(corpus.repartition(parts), folds=3, seed=7)
    got_a = sorted(tuple(r) for r in a.collect())
    assert got_a == sorted(tuple(r) for r in b.collect())
    quotas = _apportion(counts, S.ceil_fraction(len(rows), 0.2))
    for fold in range(3):
        for lab, q in quotas.items():
            assert sum(1 for f, _, l, t in got_a if f == fold and l == lab and t) == q
    held = S.holdout_split(a, 0.2, 7).collect()
    m = len(rows) - sum(quotas.values())
    for fold in range(3):
        assert sum(1 for r in held if r.fold == fold and r.split == "val") == S.ceil_fraction(m, 0.2)
        assert sum(1 for r in held if r.fold == fold) == m


def test_select_lowest_with_many_buckets(spark):
    rows = spark.range(0, 2000).selectExpr("id", "CAST(id % 2 AS STRING) AS g", "md5(CAST(id AS STRING)) AS _h")
    quotas = spark.createDataFrame([("0", 300), ("1", 0)], "g string, quota long")
    out = S.select_lowest(rows, ["g"], quotas, bucket_chars=2).where("selected").collect()
    expected = sorted(
        (r._h, r.id) for r in rows.where("g = '0'").collect()
    )[:300]
    assert sorted((r._h, r.id) for r in out) == expected


def test_compare_assignments_counts_changed_and_missing_rows(spark):
    cols = "fold int, id long, split string, label string, label_id int"
    first = spark.createDataFrame(
        [(0, 1, "test", "AU", 2), (0, 2, "train", "DE", 3), (0, 3, "val", None, None), (1, 1, "train", "AU", 2)], cols
    )
    second = spark.createDataFrame(
        [(0, 1, "train", "AU", 2), (0, 2, "train", "DE", 3), (0, 3, "val", None, None), (1, 4, "test", "ME", 6)], cols
    )
    got = {r.fold: (r.n_rows, r.n_same, r.n_differ) for r in J.compare_assignments(first, second).collect()}
    assert got == {0: (3, 2, 1), 1: (2, 0, 2)}


def test_one_fold_alone_has_the_rows_of_the_full_draw(spark):
    corpus = spark.range(200).selectExpr("id", "CAST(id % 3 AS STRING) AS label", "CAST(id AS STRING) AS text")
    alone = J.prepare_corpus_frame(corpus, folds=[5]).collect()
    full = J.prepare_corpus_frame(corpus).where("fold = 5").collect()
    assert len(alone) == 200 and sorted(alone) == sorted(full)


def test_quota_above_the_group_takes_the_whole_group(spark):
    rows = spark.range(10).selectExpr("id", "'a' AS g", "md5(CAST(id AS STRING)) AS _h")
    quotas = spark.createDataFrame([("a", 20)], "g string, quota long")
    assert S.select_lowest(rows, ["g"], quotas).where("selected").count() == 10


def test_label_jobs_store_no_text(spark, sf0001):
    assert J.corpus_ids(spark, sf0001).columns == ["id", "label"]
    plan = J.make_splits(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "text" not in plan and "c119" not in plan

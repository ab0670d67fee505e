"""Metrics over stored checkpoint scores against their SQL statements, and edge cases."""

from __future__ import annotations

import json
import math
import os

import pytest

from faultline.operators import metrics as M
from faultline.plans import scoring as S
from faultline.plans import scoring_sql as Q
from tests.oracle import assert_same

CASES = [
    (S.predicted_classes, Q.PREDICTED_CLASSES_SQL),
    (S.scored_set_accuracy, Q.ACCURACY_SQL),
    (S.scored_set_confusion_counts, Q.CONFUSION_COUNTS_SQL),
    (S.scored_set_confusion_normalized, Q.CONFUSION_NORMALIZED_SQL),
    (S.scored_set_confusion_wide, Q.CONFUSION_WIDE_SQL),
    (S.scored_set_class_report, Q.CLASS_REPORT_SQL),
    (S.class_probabilities, Q.CLASS_PROBABILITIES_SQL),
    (S.checkpoint_evaluation, Q.EVALUATE_SQL),
    (S.best_checkpoints, Q.SELECT_BEST_SQL),
    (S.evaluation_report, Q.EVALUATION_REPORT_SQL),
    (S.metrics_sink, Q.METRICS_RECORD_SQL),
    (S.prediction_pairs_sink, Q.PREDICTION_PAIRS_SQL),
    (S.checkpoint_metrics, Q.CHECKPOINT_METRICS_SQL),
    (S.misclassified_reports, Q.MISCLASSIFIED_REPORTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES[:4] + CASES[7:10] + CASES[12:], ids=[c[0].__name__ for c in CASES[:4] + CASES[7:10] + CASES[12:]])
def test_odd_tables_match_sql(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), odd, sql)


def test_argmax_ties_nan_empty(spark):
    df = spark.createDataFrame([([1.0, 3.0, 3.0],), ([1.0, float("nan"), 3.0],), ([],), (None,)], "logits array<double>")
    got = [r.predicted for r in M.with_predictions(df).collect()]
    assert got == [1, 1, None, None]


def test_accuracy_and_confusion_by_hand(spark):
    pairs = [(0, 0), (0, 0), (0, 1), (1, 1), (2, 1), (2, 0)]
    df = spark.createDataFrame(pairs, "actual int, predicted int")
    assert M.accuracy(df).collect()[0].accuracy == 0.5
    counts = M.confusion_counts(df, 3)
    shares = {(r.predicted, r.actual): (r.n, r.share) for r in M.confusion_normalized(counts).collect()}
    assert shares[(0, 0)] == (2, pytest.approx(2 / 3))
    assert shares[(0, 1)] == (0, 0.0)
    assert shares[(0, 2)] == (1, pytest.approx(1 / 3))
    assert shares[(2, 0)] == (0, None)
    assert sum(n for n, _ in shares.values()) == 6


def test_empty_set_accuracy_is_null(spark):
    df = spark.createDataFrame([], "actual int, predicted int")
    row = M.accuracy(df).collect()[0]
    assert (row.n, row.n_correct, row.accuracy) == (0, 0, None)


def test_loss_without_overflow(spark):
    df = spark.createDataFrame([(1, [1000.0, 1000.0], 0)], "g int, logits array<double>, actual int")
    row = M.evaluate(df, ["g"], 2).collect()[0]
    assert row.loss == pytest.approx(math.log(2))


def test_best_checkpoint_uses_loss_not_accuracy(spark):
    ev = spark.createDataFrame(
        [(0, 1, "test", 0.4, 0.7), (0, 2, "test", 0.5, 0.9), (1, 1, "test", 0.3, 0.1), (1, 2, "test", 0.3, 0.2)],
        "fold int, epoch int, split string, loss double, accuracy double",
    )
    got = {r.fold: r.best_epoch for r in M.select_best_checkpoint(ev).collect()}
    assert got == {0: 1, 1: 1}


def test_probabilities_large_scores_finite(spark):
    df = spark.createDataFrame([(1, [3000.0, 1000.0, 3000.0]), (2, [1.0, float("nan")])], "score_id long, logits array<double>")
    rows = {r.score_id: r for r in M.class_probabilities(df).collect()}
    assert rows[1].probs == pytest.approx([0.5, 0.0, 0.5])
    assert rows[2].probs is None and rows[2].confidence is None


def test_metrics_sink_writes_json(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "m")
    S.metrics_sink(spark, sf001, out)
    files = [f for f in os.listdir(os.path.join(out, "metrics.json")) if f.endswith(".json")]
    record = json.loads(open(os.path.join(out, "metrics.json", files[0])).read())
    assert set(record) == {"accuracy"}

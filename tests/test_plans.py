"""Physical plans: native execution where it matters, and skew-safe shapes."""

from __future__ import annotations

from faultline.plans import profiling as PR
from faultline.plans import records as R
from faultline.plans import scoring as S
from faultline.plans import splitting as J

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_is_native_and_limits_groups_before_shuffle(spark, sf0001):
    plan = plan_of(R.cleaned_records(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)
    # Partial limit runs before the exchange, so a hot report number sends one row per task.
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_numbering_whole_files_moves_no_line(spark, sf0001):
    plan = plan_of(R.stacked_records(spark, sf0001))
    assert "Window" not in plan and "hashpartitioning" not in plan


def test_metrics_and_profiles_are_native(spark, sf0001):
    for df in (
        S.checkpoint_evaluation(spark, sf0001),
        S.scored_set_confusion_normalized(spark, sf0001),
        S.class_probabilities(spark, sf0001),
        PR.duplicate_reports(spark, sf0001),
        PR.judged_lines(spark, sf0001),
    ):
        plan = plan_of(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_splits_are_native(spark, sf0001):
    plan = plan_of(J.make_splits(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scored_set_filters_reach_the_scan(spark, sf0001):
    plan = plan_of(S.scored_set(spark, sf0001).select("actual"))
    assert "PushedFilters: [IsNotNull(fold), IsNotNull(epoch), IsNotNull(split), EqualTo(fold,5)" in plan
    assert "ReadSchema: struct<fold:int,epoch:int,split:string,actual:int>" in plan

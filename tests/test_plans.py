"""Physical plan checks for performance problems that results on small data would not reveal."""

import re

import pytest

from lacuna.plans import database, diagnosis, drift, imputation, preparation, series
from tests.support import final_plan

CROSS_JOIN_PATTERN = "CartesianProduct|BroadcastNestedLoopJoin"
PYTHON_UDF_PATTERN = "EvalPython|InArrow|InPandas"


@pytest.mark.parametrize(
    "query",
    [
        database.imputation_audit,
        diagnosis.wide_missingness_tests,
        diagnosis.pairwise_correlation,
        drift.density_curve,
        preparation.stratified_folds,
    ],
)
def test_statistics_avoid_cross_joins_and_python_udfs(spark, small_tables, query):
    assert not re.search(
        f"{CROSS_JOIN_PATTERN}|{PYTHON_UDF_PATTERN}",
        final_plan(query(spark, small_tables)),
    )


def test_nearest_donors_avoids_cross_joins_and_row_wise_udfs(spark, small_tables):
    plan = final_plan(imputation.nearest_donors(spark, small_tables))
    assert not re.search(f"{CROSS_JOIN_PATTERN}|BatchEvalPython", plan)


@pytest.mark.parametrize(
    "query",
    [
        imputation.impute_median_mode,
        preparation.stratified_holdout,
        preparation.standardize_readings,
    ],
)
def test_fitted_statistics_are_applied_without_a_shuffle(spark, small_tables, query):
    assert "ShuffleQueryStage" not in final_plan(query(spark, small_tables))


def test_moving_averages_share_one_shuffle_and_one_sort(spark, small_tables, any_size):
    plan = final_plan(series.wind_moving_averages(spark, small_tables))
    assert (
        plan.count("ShuffleQueryStage"),
        plan.count(" Sort ["),
        plan.count("Window ["),
    ) == (1, 1, 1)


def test_filters_are_pushed_down_and_unused_columns_are_pruned(
    spark, small_tables, capsys
):
    series.zoom_then_smooth(spark, small_tables).explain("formatted")
    plan = capsys.readouterr().out
    pushed_filters = re.search("PushedFilters: .*", plan).group()
    assert "EqualTo(split,train)" in pushed_filters
    assert (
        "GreaterThanOrEqual(observed_at" in pushed_filters
        and "LessThan(observed_at" in pushed_filters
    )
    assert "received_at" not in plan

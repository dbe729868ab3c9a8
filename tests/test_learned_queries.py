"""Model-based named queries, validated by holdout accuracy and invariants."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from lacuna.plans import imputation, imputation_sql, inputs
from lacuna.schemas.trial import FEATURES, MEASURES, TEXT_FEATURES
from tests.compare import assert_same_rows, run_sql
from tests.support import to_sorted_pandas


@pytest.fixture(scope="module")
def raw(spark, medium_tables):
    return to_sorted_pandas(inputs.records(spark, medium_tables), "row_id")


def auc(labels, scores) -> float:
    return (scores.rank()[labels == 1].mean() - (labels.sum() + 1) / 2) / (
        labels == 0
    ).sum()


def test_boosted_numeric_imputation_correlates_with_prior_sales(
    spark, medium_tables, raw
):
    sales = to_sorted_pandas(
        imputation.impute_boosted_numeric(spark, medium_tables), "row_id"
    )
    assert sales.sales_after[~sales.was_missing].equals(raw.sales_after.dropna())
    assert np.isfinite(sales.sales_after).all()
    assert sales.sales_after[sales.was_missing].corr(raw.sales_before) > 0.9


def test_boosted_categorical_imputation_beats_mode_baseline(spark, medium_tables, raw):
    predictions = to_sorted_pandas(
        imputation.impute_boosted_categorical(spark, medium_tables), "row_id"
    )
    for feature, cells in predictions.groupby("feature"):
        observed = raw[feature].dropna()
        assert cells.imputed.equals(raw[feature].fillna(cells.predicted))
        assert set(cells.predicted) <= set(observed)
        assert (
            cells.predicted[observed.index] == observed
        ).mean() > observed.value_counts(normalize=True).max() + 0.05


def test_boosted_predictions_for_masked_cells_correlate_with_ground_truth(
    spark, small_tables
):
    cells = to_sorted_pandas(imputation.masked_predictions_boosted(spark, small_tables))
    assert (
        len(cells)
        == to_sorted_pandas(inputs.records(spark, small_tables))[FEATURES].count().sum()
    )
    assert (cells.predicted_text.notna() == cells.true_text.notna()).all()
    for _, numeric_cells in cells.dropna(subset="true_number").groupby("feature"):
        assert numeric_cells.predicted_number.corr(numeric_cells.true_number) > 0.8


def test_masked_validation_covers_all_folds_and_gbt_beats_baseline(
    spark, medium_tables, raw
):
    scores = to_sorted_pandas(
        imputation.masked_validation(spark, medium_tables), "feature", "method", "fold"
    )
    assert len(scores) == len(FEATURES) * 3 * 5
    fold_sizes = [
        math.ceil((raw[name].count() - fold + 1) / 5) for name, _, fold in scores.index
    ]
    assert list(scores.masked_values) == fold_sizes
    numeric_scores = scores.loc[MEASURES]
    categorical_scores = scores.loc[TEXT_FEATURES]
    assert (
        numeric_scores.mae <= numeric_scores.rmse
    ).all() and numeric_scores.accuracy.isna().all()
    assert (
        categorical_scores.accuracy.between(0, 1).all()
        and categorical_scores.mae.isna().all()
    )
    mean_mae = numeric_scores.mae.groupby(["feature", "method"]).mean().unstack()
    assert (mean_mae.gbt < 0.5 * mean_mae.median_mode).all()


def test_every_method_fills_all_nulls_and_preserves_observed_values(
    spark, small_tables
):
    records = to_sorted_pandas(inputs.records(spark, small_tables), "row_id")
    all_methods_df = imputation.impute_all_methods(spark, small_tables)
    for _, imputed in to_sorted_pandas(all_methods_df, "row_id").groupby("method"):
        assert (
            imputed[FEATURES].notna().all().all()
            and ((imputed[FEATURES] == records) | records.isna()).all().all()
        )
        assert (imputed.filled_cells == records.isna().sum(axis=1)).all()
    for method, statement in (
        ("knn", imputation_sql.IMPUTE_KNN),
        ("median_mode", imputation_sql.IMPUTE_MEDIAN_MODE),
    ):
        imputed = all_methods_df.where(F.col("method") == method).select(
            "row_id", *FEATURES
        )
        assert_same_rows(imputed.toArrow(), run_sql(statement, small_tables))


def test_best_method_imputation_uses_gbt_for_numeric_features(spark, small_tables):
    imputed = to_sorted_pandas(
        imputation.impute_with_best_method(spark, small_tables), "row_id"
    )
    assert (
        set(imputed.numeric_method) == {"gbt"}
        and imputed.categorical_method.nunique() == 1
    )
    assert imputed[FEATURES].notna().all().all()
    assert imputed[MEASURES].equals(
        to_sorted_pandas(imputation.impute_boosted(spark, small_tables), "row_id")[
            MEASURES
        ]
    )

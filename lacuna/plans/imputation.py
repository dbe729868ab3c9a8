"""Queries that impute missing values and evaluate imputation methods on masked values."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.functions.columns import is_missing
from lacuna.imputation import boosted, comparison, knn, median_mode
from lacuna.imputation.blanks import MaskedCells
from lacuna.jobs.imputation import impute_with_best_methods, write_completed_copies
from lacuna.operators.fills import (
    FILLED_CELLS,
    apply_fill_values,
    fit_approximate_medians,
)
from lacuna.operators.reshape import union_with_label
from lacuna.plans import inputs
from lacuna.plans.inputs import RECORD_KEY, RESPONSE_KEY
from lacuna.schemas.trial import FEATURES, MEASURES
from lacuna.sources.workspace import new_temp_path


def impute_median_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Impute the trial table with exact medians and modes."""
    return median_mode.impute_median_mode(
        inputs.records(spark, folder), RECORD_KEY
    ).drop(FILLED_CELLS)


def impute_any_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Impute the survey table, choosing the median or mode based on each column's type."""
    return median_mode.impute_median_mode(
        inputs.read_responses(spark, folder), RESPONSE_KEY
    ).drop(FILLED_CELLS)


def impute_median_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Impute the measures with single-pass approximate medians (at most 0.1% rank error)."""
    measures = inputs.records(spark, folder).select(RECORD_KEY, *MEASURES)
    return apply_fill_values(measures, fit_approximate_medians(measures, MEASURES))


def nearest_donors(spark: SparkSession, folder: str) -> DataFrame:
    """Find each missing cell's donors: the five nearest records in which that feature is observed."""
    return knn.nearest_donors(_load_missing_cells(spark, folder))


def impute_knn(spark: SparkSession, folder: str) -> DataFrame:
    """Impute the trial table from each missing cell's five nearest donors."""
    return knn.impute_knn(inputs.records(spark, folder), RECORD_KEY).drop(FILLED_CELLS)


def impute_knn_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate KNN fill values, probing each cell's two nearest index partitions per missingness pattern."""
    fill_values = knn.donor_fills(
        _load_missing_cells(spark, folder), probes=knn.APPROXIMATE_PROBES
    )
    donor_row_ids = F.col("donor_keys").alias("donor_row_ids")
    return fill_values.select(
        RECORD_KEY, "feature", donor_row_ids, "filled_number", "filled_text"
    )


def wide_impute_knn(spark: SparkSession, folder: str) -> DataFrame:
    """Impute the mixed-type survey table from each missing cell's five nearest donors."""
    return knn.impute_knn(inputs.read_responses(spark, folder), RESPONSE_KEY)


def impute_boosted_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Impute ``sales_after`` with a gradient-boosted regressor trained on the other features."""
    records = inputs.records(spark, folder)
    target = "sales_after"
    flagged_df = records.withColumn("was_missing", is_missing(records, target))
    return boosted.impute_one_number(flagged_df, RECORD_KEY, target, FEATURES).select(
        RECORD_KEY, "was_missing", target
    )


def impute_boosted_categorical(spark: SparkSession, folder: str) -> DataFrame:
    """Return observed, predicted and imputed purchase flags and segments, using gradient-boosted classifiers."""
    missing_cells = replace(
        _load_missing_cells(spark, folder),
        targets=["purchase_made", "customer_segment"],
    )
    return boosted.predict_texts(missing_cells).select(
        "feature",
        RECORD_KEY,
        F.col("true_text").alias("observed"),
        F.col("predicted_text").alias("predicted"),
        F.coalesce("true_text", "predicted_text").alias("imputed"),
    )


def impute_boosted(spark: SparkSession, folder: str) -> DataFrame:
    """Impute the trial table with one gradient-boosted model per incomplete feature."""
    return boosted.impute_boosted(inputs.records(spark, folder), RECORD_KEY)


def impute_all_methods(spark: SparkSession, folder: str) -> DataFrame:
    """Write one imputed trial table per method and return their union, labelled by method."""
    imputed_by_method = write_completed_copies(
        inputs.records(spark, folder), RECORD_KEY, new_temp_path(spark, "copies")
    )
    return union_with_label(imputed_by_method, "method")


def masked_predictions_median_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Return each observed value with its out-of-fold median or mode prediction."""
    return median_mode.predict_median_mode(_load_masked_cells(spark, folder))


def masked_predictions_knn(spark: SparkSession, folder: str) -> DataFrame:
    """Return each observed value with its out-of-fold KNN prediction."""
    return knn.predict_knn(_load_masked_cells(spark, folder))


def masked_predictions_boosted(spark: SparkSession, folder: str) -> DataFrame:
    """Return each observed value with its out-of-fold gradient boosting prediction."""
    return boosted.predict_boosted(_load_masked_cells(spark, folder))


def masked_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute error metrics for all three imputation methods per feature and masked fold."""
    return comparison.masked_validation(_load_masked_cells(spark, folder))


def impute_with_best_method(spark: SparkSession, folder: str) -> DataFrame:
    """Impute the trial table with the methods that score best in validation for numeric and categorical features."""
    return impute_with_best_methods(
        inputs.records(spark, folder), RECORD_KEY, new_temp_path(spark, "best-method")
    )


def _load_missing_cells(spark: SparkSession, folder: str) -> MaskedCells:
    return MaskedCells.gaps(inputs.records(spark, folder), RECORD_KEY)


def _load_masked_cells(spark: SparkSession, folder: str) -> MaskedCells:
    return MaskedCells.masked(inputs.records(spark, folder), RECORD_KEY)

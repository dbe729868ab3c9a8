"""Queries that encode, scale, bin and split data for models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.functions.columns import (
    CATEGORICAL,
    column,
    feature_columns,
    explode_records,
    split_by_role,
)
from lacuna.jobs.standardized import Z_SCORES, restore_standardized, store_standardized
from lacuna.operators import encoding, features, quantiles, sampling
from lacuna.operators.missingness import missingness_labels, incomplete_columns
from lacuna.operators.reshape import select_by_role
from lacuna.operators.scaling import fit_scaling, standardize
from lacuna.plans import inputs
from lacuna.plans.inputs import RECORD_KEY, RESPONSE_KEY
from lacuna.schemas.climate import VARIABLES
from lacuna.schemas.trial import FEATURES, MEASURES
from lacuna.sources.tables import write_table
from lacuna.sources.workspace import new_temp_path

FIRST_TEST_DAY = date(2017, 1, 1)


def category_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sorted category-to-code mapping for the categorical survey columns."""
    categorical_df = select_by_role(inputs.read_responses(spark, folder), CATEGORICAL)
    return encoding.category_dictionary(categorical_df, categorical_df.columns)


def ordinal_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Ordinal-encode the categorical survey columns, saving the mapping so they can be decoded."""
    responses = inputs.read_responses(spark, folder)
    categorical_cols = select_by_role(responses, CATEGORICAL).columns
    mapping_df = write_table(
        encoding.category_dictionary(responses, categorical_cols),
        new_temp_path(spark, "encoding"),
        "code_book",
    )
    encoded_df = encoding.CategoryEncoder.of(mapping_df).encode(
        responses, categorical_cols
    )
    return encoded_df.select(
        RESPONSE_KEY, *(column(name).alias(f"{name}_code") for name in categorical_cols)
    )


def standardize_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Convert all readings to z-scores using per-station training statistics, saved for the inverse transform."""
    scaling_params = fit_scaling(
        inputs.read_training_readings(spark, folder), VARIABLES, ["station_id"]
    )
    saved_params = write_table(
        scaling_params, new_temp_path(spark, "scaling"), "station_scaling"
    )
    scaled_df = standardize(
        inputs.readings(spark, folder), VARIABLES, saved_params, ["station_id"]
    )
    return scaled_df.select(
        "reading_id",
        "station_id",
        "split",
        *(F.col(name).alias(f"{name}_z") for name in VARIABLES),
    )


def restore_scaled_values(spark: SparkSession, folder: str) -> DataFrame:
    """Write the survey table as z-scores, then restore each cell's original value using only the saved data."""
    output_path = new_temp_path(spark, "standardized")
    store_standardized(inputs.read_responses(spark, folder), RESPONSE_KEY, output_path)
    restored_df = restore_standardized(spark, output_path)
    numeric_cols, categorical_cols = split_by_role(
        restored_df, feature_columns(restored_df, [RESPONSE_KEY])
    )
    cell_exprs = [
        {
            "feature": F.lit(name),
            "z": F.col(Z_SCORES)[name],
            "restored_number": (
                column(name) if name in numeric_cols else F.lit(None).cast("double")
            ),
            "restored_text": (
                column(name) if name in categorical_cols else F.lit(None).cast("string")
            ),
        }
        for name in numeric_cols + categorical_cols
    ]
    return restored_df.select(RESPONSE_KEY, explode_records(cell_exprs))


def prepare_model_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build linear model features for all responses, fitting only on those submitted before the test period."""
    responses = inputs.read_responses(spark, folder)
    feature_cols = feature_columns(responses, [RESPONSE_KEY])
    return features.prepare_features(
        responses, RESPONSE_KEY, feature_cols, F.col("submitted_on") < FIRST_TEST_DAY
    )


def prepare_tree_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature matrix for a tree model that predicts ``sales_after``."""
    return features.prepare_tree_features(
        inputs.records(spark, folder), RECORD_KEY, FEATURES, "sales_after"
    )


def quantile_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each measure's values to exact quintile bins."""
    return quantiles.quantile_bins(
        inputs.records(spark, folder), MEASURES, [RECORD_KEY]
    )


def quantile_bins_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quintile bins for the climate variables, with exact counts per bin."""
    bins = quantiles.approximate_bin_counts(inputs.readings(spark, folder), VARIABLES)
    return bins.withColumnRenamed("feature", "variable")


def stratified_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """For each incomplete feature, a 25% holdout of the records that keeps the share of gaps."""
    records = inputs.records(spark, folder)
    labelled_df = missingness_labels(
        records, incomplete_columns(records, FEATURES), [RECORD_KEY]
    )
    split_df = sampling.stratified_split(
        labelled_df, RECORD_KEY, "label", ["missing_feature"]
    )
    return split_df.select("missing_feature", RECORD_KEY, "label", "split")


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each feature's observed cells to five stratified folds that preserve its distribution."""
    return sampling.stratified_folds(
        inputs.records(spark, folder), RECORD_KEY, FEATURES
    )

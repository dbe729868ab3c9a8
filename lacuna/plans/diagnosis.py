"""Queries that analyze missing-value patterns and their dependence on other features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.functions.columns import feature_columns, split_by_role
from lacuna.operators import correlation, dependence, missingness
from lacuna.operators.reshape import unpivot_numeric
from lacuna.operators.significance import chi_square, mann_whitney
from lacuna.operators.slicing import repartition_for_parallelism
from lacuna.plans import inputs
from lacuna.plans.inputs import RECORD_KEY, RESPONSE_KEY
from lacuna.schemas.climate import SPLITS, VARIABLES
from lacuna.schemas.trial import FEATURES, MEASURES


def missing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the trial features by missing-value count."""
    return missingness.missing_summary(inputs.records(spark, folder), FEATURES)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each survey column's role and missing-value count, along with the table dimensions."""
    return missingness.column_profile(
        inputs.read_responses(spark, folder), [RESPONSE_KEY]
    )


def missing_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Return 0/1 missing-value indicators for the trial table."""
    return missingness.missing_indicators(
        inputs.records(spark, folder), FEATURES, [RECORD_KEY]
    )


def complete_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Drop records missing any of the four measures, as an alternative to imputation."""
    return missingness.drop_missing(inputs.records(spark, folder), MEASURES)


def missingness_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute correlations between the survey columns' missing-value indicators."""
    responses = inputs.read_responses(spark, folder)
    return missingness.missingness_correlation(
        responses, feature_columns(responses, [RESPONSE_KEY])
    )


def pairwise_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute correlations between numeric survey columns using pairwise-complete observations."""
    responses = repartition_for_parallelism(
        inputs.read_responses(spark, folder), [RESPONSE_KEY]
    )
    numeric_cols, _ = split_by_role(
        responses, feature_columns(responses, [RESPONSE_KEY])
    )
    return correlation.pairwise_correlation(responses, numeric_cols)


def observed_vs_missing_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether each measure differs between records where another feature is observed vs. missing."""
    return dependence.observed_vs_missing_numeric(
        inputs.records(spark, folder), FEATURES
    )


def observed_vs_missing_categorical(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether each categorical feature differs between records where another feature is observed vs. missing."""
    return dependence.observed_vs_missing_categorical(
        inputs.records(spark, folder), FEATURES
    )


def wide_missingness_tests(spark: SparkSession, folder: str) -> DataFrame:
    """For each pair of survey columns, test whether missingness in one depends on the values of the other."""
    responses = inputs.read_responses(spark, folder)
    return dependence.missingness_tests(
        responses, feature_columns(responses, [RESPONSE_KEY])
    )


def split_shift_rank_test(spark: SparkSession, folder: str) -> DataFrame:
    """Run a Mann-Whitney U test for train/test distribution shift per station and variable."""
    readings = inputs.readings(spark, folder).filter(F.col("split").isin(SPLITS))
    long_df = unpivot_numeric(readings, VARIABLES, ["station_id", "split"], "variable")
    return mann_whitney(
        long_df, "value", F.col("split") == "test", ["station_id", "variable"]
    ).select(
        "station_id",
        "variable",
        F.col("first_count").alias("train_count"),
        F.col("second_count").alias("test_count"),
        "u_statistic",
        "p_value",
    )


def group_purchase_chi_square(spark: SparkSession, folder: str) -> DataFrame:
    """Run a chi-square test of independence between trial group and purchase within each segment."""
    records = inputs.records(spark, folder).dropna(subset=["customer_segment"])
    return chi_square(records, "group_name", "purchase_made", ["customer_segment"])

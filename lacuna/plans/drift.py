"""Queries that measure drift between the observed data and each imputed dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.operators import density, drift
from lacuna.operators.ordering import rank_report
from lacuna.operators.reshape import unpivot_text
from lacuna.plans import inputs
from lacuna.schemas.trial import (
    CUSTOMER_FEATURES,
    CUSTOMERS,
    MEASURES,
    RESULTS,
    TEXT_FEATURES,
)


def numeric_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each measure's mean, median and standard deviation in the observed and imputed datasets."""
    return drift.numeric_distribution(_versions(spark, folder), MEASURES)


def categorical_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute category proportions per categorical feature in the observed and imputed datasets."""
    customers, results = inputs.read_staged_tables(
        spark, folder, CUSTOMERS, RESULTS
    ).values()
    observed = unpivot_text(customers, CUSTOMER_FEATURES).unionByName(
        unpivot_text(results, ["purchase_made"])
    )
    imputed = unpivot_text(
        inputs.read_imputed_results(spark, folder), TEXT_FEATURES, ["method"]
    )
    return drift.category_proportions(drift.with_observed(observed, imputed))


def correlation_preservation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how much each imputation method changes the correlations between measures."""
    return drift.correlation_preservation(_versions(spark, folder), MEASURES)


def method_drift_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rank imputation methods by correlation drift, lowest first, and report the shift in feature means."""
    combined_df = _versions(spark, folder)
    correlations = drift.correlation_preservation(combined_df, MEASURES)
    summary = drift.drift_summary(
        drift.feature_means(combined_df, MEASURES), correlations
    )
    return rank_report(
        summary, [F.asc_nulls_last("mean_absolute_correlation_change"), "method"]
    )


def density_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each measure's histogram in the observed and imputed datasets."""
    return density.density_histogram(_versions(spark, folder), MEASURES, ["method"])


def density_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each measure's kernel density estimate (KDE) in the observed and imputed datasets."""
    return density.density_curve(_versions(spark, folder), MEASURES, ["method"])


def density_curve_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the trial table's KDE curves to within 1% of peak density, at a lower cost per value."""
    return density.density_curve(
        inputs.records(spark, folder), MEASURES, precision=density.APPROXIMATE
    )


def _versions(spark: SparkSession, folder: str) -> DataFrame:
    return drift.with_observed(
        inputs.read_staged_tables(spark, folder, RESULTS)[RESULTS],
        inputs.read_imputed_results(spark, folder),
    )

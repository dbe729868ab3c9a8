"""Missingness analysis: profile missing values and test whether the other columns predict their missingness."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from lacuna.functions.columns import column, feature_columns
from lacuna.jobs.ingest import ingest_customer_files, without_position
from lacuna.jobs.notes import write_notes
from lacuna.models.predictability import best_auc, missingness_predictability
from lacuna.operators.correlation import correlation_matrix
from lacuna.operators.dependence import (
    observed_vs_missing_categorical,
    observed_vs_missing_numeric,
)
from lacuna.operators.missingness import (
    missing_counts,
    missing_summary,
    missingness_correlation,
    table_profile,
)
from lacuna.operators.ordering import sort_report
from lacuna.schemas import trial
from lacuna.sources.csv import export_concurrently, write_reports
from lacuna.sources.workspace import materialize


def run_missingness_analysis(
    spark: SparkSession,
    source: str,
    output: str,
    schema: StructType | None = trial.RECORD_SCHEMA,
    types: Mapping[str, DataType] | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Ingest raw files and run :func:`analyse_missingness` on them. The schema is inferred if ``schema`` is None."""
    records = without_position(
        ingest_customer_files(spark, source, output, schema, types, multiline)
    )
    return analyse_missingness(records, "customer_id", output)


def analyse_missingness(
    df: DataFrame, key: str, output: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Write five CSV reports and notes for any table; return each feature's missing counts and ``best_roc_auc``."""
    spark, columns = df.sparkSession, columns or feature_columns(df, [key])
    profiles = {
        "missing_summary": sort_report(missing_summary(df, columns), ["position"]),
        "missingness_indicator_correlation": correlation_matrix(
            missingness_correlation(df, columns), columns
        ),
    }
    write_reports(spark, profiles, output)
    comparisons = {
        "observed_vs_missing_numeric": lambda: observed_vs_missing_numeric(df, columns),
        "observed_vs_missing_categorical": lambda: observed_vs_missing_categorical(
            df, columns
        ),
        "missingness_model_results": lambda: missingness_predictability(
            df, key, columns
        ),
    }
    best_scores = best_auc(
        export_concurrently(spark, comparisons, output)["missingness_model_results"]
    )
    counts = missing_counts(df, columns)
    overview = materialize(
        counts.join(
            best_scores.withColumnRenamed("missing_feature", "feature"),
            "feature",
            "left",
        )
    )

    feature_stats = overview.collect()
    profile = table_profile(df.select(*map(column, columns))).first()
    sections = {
        "Table": dict(zip(["Rows", "Columns", "Total missing cells"], profile)),
        "Percent missing": {row.feature: row.missing_percent for row in feature_stats},
        "Best ROC AUC": {
            row.feature: row.best_roc_auc for row in feature_stats if row.missing_count
        },
    }
    write_notes(spark, output, sections)
    return overview

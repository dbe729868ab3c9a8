"""Readers that load the named queries' input tables from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.jobs.database import publish_with_quarantine
from lacuna.jobs.trial_reports import with_method_names
from lacuna.schemas import trial
from lacuna.sources.tables import read_table
from lacuna.sources.workspace import new_temp_path

RECORD_KEY = "row_id"
RESPONSE_KEY = "response_id"
RECORDS_TABLE = "intervention_rows"
CUSTOMER_LINES_TABLE = "intervention_csv"
CLIMATE_LINES_TABLE = "climate_csv"
PARTNER_LINES_TABLE = "partner_csv"


def records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the denormalized trial table before imputation, one row per customer."""
    return read_table(spark, folder, RECORDS_TABLE)


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read the wide, mixed-type survey table."""
    return read_table(spark, folder, "customer_survey")


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the station readings, including late-arriving and duplicate records."""
    return read_table(spark, folder, "climate_readings")


def read_training_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the training split of the station readings, the only split that statistics may be fitted on."""
    return readings(spark, folder).filter(F.col("split") == "train")


def read_staged_tables(
    spark: SparkSession, folder: str, *table_names: str
) -> dict[str, DataFrame]:
    """Read the requested unvalidated trial staging tables (all by default), keyed by published table name."""
    return {
        name: read_table(spark, folder, trial.STAGED_NAMES[name])
        for name in table_names or trial.STAGED_NAMES
    }


def published(spark: SparkSession, folder: str) -> str:
    """Publish the staged rows that pass constraint checks to a new location and return its path."""
    database_path = new_temp_path(spark, "published")
    publish_with_quarantine(read_staged_tables(spark, folder), database_path)
    return database_path


def read_imputed_results(spark: SparkSession, folder: str) -> DataFrame:
    """Read the staged imputed rows for known methods, adding the method name as ``method``."""
    return with_method_names(
        *read_staged_tables(spark, folder, trial.IMPUTED, trial.METHODS).values()
    )

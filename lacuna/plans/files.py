"""Queries that read and write CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lacuna.jobs.ingest import ingest_climate_files, ingest_customer_files
from lacuna.jobs.partner_files import ingest_dated_files, split_records
from lacuna.plans import inputs
from lacuna.sources.csv import read_csv, read_export, write_csv
from lacuna.sources.lines import infer_roles
from lacuna.sources.tables import read_table, table_path
from lacuna.sources.workspace import new_temp_path


def ingest_intervention_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw CSV lines into typed customer records with consecutive IDs, quarantining malformed lines."""
    return ingest_customer_files(
        spark,
        table_path(folder, inputs.CUSTOMER_LINES_TABLE),
        new_temp_path(spark, "ingest"),
    )


def ingest_inferred_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest customer CSVs by header with an inferred schema. Any non-numeric value makes its column a string."""
    source_path = table_path(folder, inputs.CUSTOMER_LINES_TABLE)
    return ingest_customer_files(
        spark, source_path, new_temp_path(spark, "ingest"), schema=None
    )


def ingest_climate_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each station's train and test files into typed daily readings, quarantining malformed lines."""
    return ingest_climate_files(
        spark,
        table_path(folder, inputs.CLIMATE_LINES_TABLE),
        new_temp_path(spark, "ingest"),
    )


def read_multiline_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read partner CSV records with line breaks in quoted fields, quarantining malformed records."""
    return split_records(
        spark,
        table_path(folder, inputs.PARTNER_LINES_TABLE),
        new_temp_path(spark, "records"),
    )


def ingest_partner_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest partner CSVs into one typed table, mapping fields by each file's header."""
    source_path = table_path(folder, inputs.PARTNER_LINES_TABLE)
    return ingest_customer_files(
        spark, source_path, new_temp_path(spark, "ingest"), schema=None, multiline=True
    )


def ingest_dated_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse partner record dates using each file's date format, quarantining ambiguous files and invalid dates."""
    return ingest_dated_files(
        spark,
        table_path(folder, inputs.PARTNER_LINES_TABLE),
        new_temp_path(spark, "dated"),
    )


def infer_csv_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each customer file's columns as numeric or categorical from the raw text alone."""
    return infer_roles(
        read_table(spark, folder, inputs.CUSTOMER_LINES_TABLE), ["file_name"]
    )


def export_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the responses to CSV, overwrite that export, and read it back."""
    responses = inputs.read_responses(spark, folder)
    output_path = new_temp_path(spark, "export")
    write_csv(responses, output_path)
    write_csv(responses, output_path)
    return read_export(spark, output_path, responses.schema)


def reread_exported_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the responses to CSV and read them back without the original schema, including multiline remarks."""
    output_path = new_temp_path(spark, "export")
    write_csv(inputs.read_responses(spark, folder), output_path)
    return read_csv(spark, output_path, multiline=True)

"""Ingest third-party files with no fixed schema: records may span lines, and date formats vary by file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.functions.csv_fields import record_values, nullify_missing_tokens
from lacuna.functions.dates import DATE_FORMATS
from lacuna.operators.dates import (
    DATE_FAULT,
    DATE_FORM,
    DATE_STATUS,
    PARSED_AT,
    infer_date_formats,
    parse_dates,
)
from lacuna.operators.joins import join_lookup, join_null_safe
from lacuna.sources.lines import REJECT_REASON
from lacuna.sources.records import (
    ACCEPTED,
    HEADER,
    malformed_records,
    read_records,
    record_files,
)
from lacuna.sources.tables import stage, write_tables
from lacuna.sources.workspace import materialize

RECORDS = "csv_records"
REJECTED_RECORDS = "rejected_records"
DATED_RECORDS = "dated_records"
REJECTED_DATES = "rejected_dates"
DATED_FILES = "dated_files"


def split_records(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Split CSV files or a line table into numbered records, write them, and return them all as read back.

    Headers and accepted records go to ``csv_records``; the rest go to ``rejected_records`` with a reject reason.
    """
    records = stage(read_records(spark, source))
    valid_records = records.filter(F.col("status").isin(HEADER, ACCEPTED))
    written = write_tables(
        spark,
        {RECORDS: valid_records, REJECTED_RECORDS: malformed_records(records)},
        output,
    )
    return written[RECORDS].unionByName(written[REJECTED_RECORDS].drop(REJECT_REASON))


def ingest_dated_files(
    spark: SparkSession,
    source: str,
    output: str,
    date_column: str = "date",
    forms: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Parse a date column in files with headers, using the format that matches the most values in each file.

    Writes ``dated_records``, with their ``fields`` and ``parsed_at``, which is null for a missing date;
    ``rejected_dates``, for invalid dates and dates in files whose format is ambiguous; ``rejected_records``; and
    ``dated_files``, with each file's header, date format and error. A file without exactly one ``date_column`` in its
    header appears only in ``dated_files``. Returns the ``status`` of every other file's well-formed records.
    """
    records = stage(read_records(spark, source))
    file_keys = record_files(records)
    values = record_values("record_text")
    headers = materialize(
        records.filter(F.col("status") == HEADER).select(
            *file_keys, values.alias("headings")
        )
    )
    has_one_date_column = (
        F.size(F.filter("headings", lambda name: name == date_column)) == 1
    )
    date_positions = headers.filter(has_one_date_column).select(
        *file_keys, F.array_position("headings", date_column).cast("int").alias("_at")
    )

    accepted = records.filter(F.col("status") == ACCEPTED).select(
        *file_keys, "line_no", values.alias("fields")
    )
    date_text = nullify_missing_tokens(F.try_element_at("fields", "_at"))
    raw_dates = stage(
        join_lookup(accepted, date_positions, file_keys, "inner")
        .withColumn("date_text", date_text)
        .drop("_at")
    )
    inferred_formats = materialize(
        infer_date_formats(raw_dates, "date_text", file_keys, forms)
    )
    parsed_df = parse_dates(
        raw_dates, "date_text", inferred_formats, file_keys, forms
    ).withColumnRenamed(DATE_STATUS, "status")

    file_error = F.when(
        ~has_one_date_column, f"not exactly one heading {date_column}"
    ).otherwise(F.col(DATE_FAULT))
    tables = {
        DATED_RECORDS: parsed_df.filter(F.isnull(DATE_FAULT)).drop(
            DATE_FAULT, "date_text"
        ),
        REJECTED_DATES: parsed_df.filter(F.isnotnull(DATE_FAULT)).withColumnRenamed(
            DATE_FAULT, REJECT_REASON
        ),
        REJECTED_RECORDS: malformed_records(records),
        DATED_FILES: join_null_safe(
            headers, inferred_formats, file_keys, "left"
        ).withColumn(DATE_FAULT, file_error),
    }
    written = write_tables(spark, tables, output)
    output_cols = [*file_keys, "line_no", DATE_FORM, "status", PARSED_AT]
    return (
        written[DATED_RECORDS]
        .select(output_cols)
        .union(written[REJECTED_DATES].select(output_cols))
    )

"""Read and write CSV files with headers using Spark's built-in reader and writer.

To track malformed input lines individually, see :mod:`lacuna.sources.lines`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from lacuna.functions.columns import column, present, unique_column_name
from lacuna.functions.csv_fields import (
    parse_as,
    parse_number,
    record_values,
    nullify_missing_tokens,
)
from lacuna.functions.dates import DATE_FORMATS
from lacuna.operators.dates import (
    DATE_FAULT,
    DATE_FORM,
    PARSED_AT,
    infer_date_formats,
    parse_dates,
)
from lacuna.operators.reshape import union_with_label
from lacuna.session import run_concurrently
from lacuna.sources.files import require_safe_overwrite
from lacuna.sources.lines import REJECT_REASON
from lacuna.sources.records import (
    ACCEPTED,
    HEADER,
    malformed_records,
    read_records,
    record_files,
)
from lacuna.sources.tables import stage
from lacuna.sources.workspace import materialize

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_EXPORT_OPTIONS = {
    **_CSV_OPTIONS,
    "lineSep": "\n",
    "emptyValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files with headers, treating tokens such as ``NA`` as null.

    Without a schema, each column is inferred as the first of bigint, double and boolean that fits all its non-null
    values, falling back to string. With a schema, fields are matched by position and unparseable values become null.
    ``multiline`` allows line breaks in quoted fields while keeping large files splittable. In that mode, a record with
    an unclosed quote or more fields than its header raises an error.
    """
    raw_df = _read_text(
        spark, path, None if schema is None else schema.names, multiline
    )
    return _cast_columns(raw_df, _infer_schema(raw_df) if schema is None else schema)


def read_time_series(
    spark: SparkSession,
    paths_by_split: Mapping[str, str],
    date_column: str = "date",
    split_column: str = "split",
    forms: Sequence[str] = DATE_FORMATS,
    multiline: bool = False,
) -> DataFrame:
    """Read the CSV files of all splits into one DataFrame with a parsed date and a split label.

    Each split's dates are parsed with the format in ``forms`` that matches the most values, as timestamps if any value
    has a time component. Ambiguous or non-matching dates raise ``ValueError``; pass fewer formats to resolve ambiguity.
    To quarantine these rows instead, see :func:`lacuna.jobs.partner_files.ingest_dated_files`.
    """
    splits = {
        split: _read_text(spark, path, None, multiline)
        for split, path in paths_by_split.items()
    }
    raw_df = union_with_label(splits, split_column)
    formats_df = materialize(
        infer_date_formats(raw_df, date_column, [split_column], forms)
    )
    format_rows = formats_df.collect()
    for row in format_rows:
        if row[DATE_FAULT] or row.fitting_values < row.date_values:
            reason = (
                row[DATE_FAULT]
                or f"{row.date_values - row.fitting_values} are not {row[DATE_FORM]}"
            )
            raise ValueError(
                f"Cannot read the dates of {paths_by_split[row[split_column]]}: {reason}."
            )
    parsed_date = F.col(PARSED_AT).cast(
        "timestamp_ntz" if any(row.have_times for row in format_rows) else "date"
    )
    parsed_df = parse_dates(
        raw_df, date_column, formats_df, [split_column], forms
    ).withColumn(date_column, parsed_date)
    value_fields = [
        field
        for field in _infer_schema(raw_df)
        if field.name not in (date_column, split_column)
    ]
    return _cast_columns(parsed_df, value_fields).select(
        *map(column, raw_df.columns[1:]), column(split_column)
    )


def write_csv(df: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with UTF-8 CSV files with headers. Nulls, NaNs and empty strings all become empty fields.

    Nested values are serialized as JSON. Sort order is preserved when the part files are read in filename order.
    """
    positional_df = df.toDF(*(f"_{position}" for position in range(len(df.columns))))
    output_df = positional_df.select(
        *(_to_csv_column(positional_df, field) for field in positional_df.schema)
    ).toDF(*df.columns)
    require_safe_overwrite(df.sparkSession, folder)
    output_df.write.mode("overwrite").options(**_CSV_EXPORT_OPTIONS).csv(folder)


def write_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], folder: str
) -> None:
    """Write each report as CSV to a subdirectory named after it."""
    run_concurrently(
        spark,
        *(
            partial(write_csv, report, f"{folder}/{name}")
            for name, report in reports.items()
        ),
    )


def read_export(
    spark: SparkSession, folder: str, schema: StructType | None = None
) -> DataFrame:
    """Read the output of :func:`write_csv`. Only empty fields become null; ``NA`` remains a string."""
    return spark.read.options(
        **_CSV_EXPORT_OPTIONS, multiLine=True, mode="FAILFAST"
    ).csv(folder, schema)


def export(
    df: DataFrame, folder: str, order_by: Sequence[str | Column] = ()
) -> DataFrame:
    """Materialize a DataFrame, optionally sort it, write it as CSV and return it."""
    result = materialize(df)
    if order_by:
        result = result.orderBy(*order_by)
    write_csv(result, folder)
    return result


def export_concurrently(
    spark: SparkSession,
    report_builders: Mapping[str, Callable[[], DataFrame]],
    folder: str,
) -> dict[str, DataFrame]:
    """Build and :func:`export` reports concurrently, each to its own subdirectory and sorted by all its columns."""

    def build_and_export(name: str) -> DataFrame:
        report = report_builders[name]()
        return export(report, f"{folder}/{name}", report.columns)

    return dict(
        zip(
            report_builders,
            run_concurrently(
                spark, *(partial(build_and_export, name) for name in report_builders)
            ),
        )
    )


def export_query(spark: SparkSession, sql: str, folder: str) -> DataFrame:
    """Run SQL over the session's tables, write the result as CSV and return it."""
    return export(spark.sql(sql), folder)


def _to_csv_column(df: DataFrame, field: StructField) -> Column:
    if isinstance(field.dataType, (ArrayType, MapType, StructType, VariantType)):
        return F.to_json(field.name)
    return (
        F.col(field.name).cast("string")
        if isinstance(field.dataType, NullType)
        else present(df, field.name)
    )


def _read_text(
    spark: SparkSession, path: str, column_names: Sequence[str] | None, multiline: bool
) -> DataFrame:
    """Read all fields as strings, with missing values as null. Column names default to those in the first header."""
    if multiline:
        raw_df = _split_record_fields(stage(read_records(spark, path)), column_names)
    else:
        schema = (
            None
            if column_names is None
            else StructType([StructField(name, StringType()) for name in column_names])
        )
        raw_df = spark.read.options(**_CSV_OPTIONS).csv(path, schema)
    return raw_df.withColumns(
        {name: nullify_missing_tokens(column(name)) for name in raw_df.columns}
    )


def _split_record_fields(
    records: DataFrame, column_names: Sequence[str] | None
) -> DataFrame:
    file_columns = record_files(records)
    values = record_values("record_text").alias("values")
    if (
        malformed_row := malformed_records(records)
        .select(*file_columns, "line_no", REJECT_REASON)
        .first()
    ):
        raise ValueError(
            f"Line {malformed_row.line_no} of {malformed_row[0]} cannot be read: {malformed_row[REJECT_REASON]}."
        )
    if column_names is None:
        column_names = []
        for (headers,) in (
            records.filter(F.col("status") == HEADER)
            .orderBy(*file_columns)
            .select(values)
            .take(1)
        ):
            for header in headers:
                column_names.append(unique_column_name(header, column_names))
    accepted_df = records.filter(F.col("status") == ACCEPTED).select(values)
    return accepted_df.select(
        *(
            F.get("values", position).alias(name)
            for position, name in enumerate(column_names)
        )
    )


def _cast_columns(df: DataFrame, fields: Iterable[StructField]) -> DataFrame:
    return df.withColumns(
        {field.name: parse_as(column(field.name), field.dataType) for field in fields}
    )


def _infer_schema(df: DataFrame) -> StructType:
    def build_type_checks(name: str) -> Column:
        value = column(name)
        checks = [value.try_cast("bigint").isNotNull(), parse_number(value).isNotNull()]
        checks.append(F.lower(value).isin("true", "false"))
        return F.array(
            *(F.bool_and(F.when(value.isNotNull(), check)) for check in checks)
        )

    def get_narrowest_type(
        is_integer: bool | None, is_numeric: bool | None, is_boolean: bool | None
    ) -> DataType:
        if is_integer:
            return LongType()
        if is_numeric is not False:
            return DoubleType()
        return BooleanType() if is_boolean else StringType()

    type_flags = df.agg(*map(build_type_checks, df.columns)).first()
    return StructType(
        [
            StructField(name, get_narrowest_type(*flags))
            for name, flags in zip(df.columns, type_flags)
        ]
    )

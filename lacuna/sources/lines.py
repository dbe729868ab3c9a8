"""Read raw CSV files as tables of numbered lines, so that every line is accounted for.

A line table has ``line_no`` (1-based), ``line_text`` and any columns that identify the source file. Line 1 is the
header, and each record must fit on one line. For multiline records, see :mod:`lacuna.sources.records`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from lacuna.functions.columns import CATEGORICAL, NUMERIC, column, projection_barrier
from lacuna.functions.csv_fields import (
    parse_as,
    parse_number,
    split_fields,
    unquote,
    nullify_missing_tokens,
)
from lacuna.operators.joins import join_lookup
from lacuna.operators.slicing import running_totals, slice_groups
from lacuna.sources.tables import stage
from lacuna.sources.workspace import materialize

REJECT_REASON = "reject_reason"
# Struct column holding a file's column count (``width``) and the 1-based ``positions`` of the schema's columns in it.
LAYOUT = "_layout"


def is_line_table(path: str) -> bool:
    """Return whether the path points to a Parquet line table rather than text files."""
    return path.rstrip("/").endswith(".parquet")


def get_file_columns(lines_df: DataFrame) -> list[str]:
    """Return the columns that identify a line's source file."""
    return [name for name in lines_df.columns if name not in ("line_no", "line_text")]


def read_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read a line table from Parquet if the path ends in ``.parquet``, otherwise build one from text files.

    Large text files are read once, in parallel blocks. Each task assigns sequential IDs, which are converted to
    line numbers using per-block line counts. This avoids sorting the text or shuffling it by file.
    If ``line_sep`` is not set, LF, CR and CRLF are all treated as line separators.
    """
    if is_line_table(path):
        return spark.read.parquet(path)
    block_key = ["file_name", "block_start"]
    text_df = spark.read.text(path, lineSep=line_sep, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line_text"),
        F.monotonically_increasing_id().alias("read_order"),
    )
    text_df = stage(text_df)
    blocks_df = text_df.groupBy(*block_key).agg(
        F.count("*").alias("count"), F.max("read_order").alias("last")
    )
    running_count = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    joined_df = join_lookup(
        text_df,
        blocks_df.select(*block_key, (running_count - F.col("last")).alias("offset")),
        block_key,
    )
    return joined_df.select(
        "file_name",
        (F.col("offset") + F.col("read_order")).alias("line_no"),
        "line_text",
    )


def renumber_lines_across_files(
    lines_df: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    """Make ``line_no`` continuous across all files in a series, ordered by file name."""
    lengths_df = materialize(
        lines_df.groupBy(*series_keys, "file_name").agg(
            F.max("line_no").alias("_length")
        )
    )
    end_offsets_df = running_totals(
        slice_groups(lengths_df, series_keys, ["file_name"]), {"_end": F.col("_length")}
    )
    joined_df = join_lookup(lines_df, end_offsets_df, [*series_keys, "file_name"])
    return joined_df.withColumn("line_no", F.expr("_end - _length + line_no")).drop(
        "_end", "_length"
    )


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Add the schema's typed columns and ``reject_reason`` to the data lines. Supports streaming DataFrames.

    Headers and empty lines are dropped, and missing trailing fields are null. A line is rejected if it has
    malformed quotes, too many fields or a value that cannot be parsed as its type. Fields are mapped by position
    unless the input has a ``LAYOUT`` column.
    """
    default_layout = F.struct(
        F.sequence(F.lit(1), F.lit(len(schema))).alias("positions"),
        F.lit(len(schema)).alias("width"),
    )
    layout = F.col(LAYOUT) if LAYOUT in lines_df.columns else default_layout
    split_df = _with_fields(
        lines_df.filter((F.col("line_no") != 1) & (F.col("line_text") != ""))
    )
    text_columns = {
        field.name: f"_text_{position}" for position, field in enumerate(schema)
    }
    fields = (
        F.try_element_at("_fields", layout["positions"][position])
        for position in range(len(schema))
    )
    text_df = split_df.withColumns(
        {
            name: nullify_missing_tokens(unquote(field))
            for name, field in zip(text_columns.values(), fields)
        }
    )
    typed_df = text_df.withColumns(
        {
            field.name: parse_as(F.col(text_columns[field.name]), field.dataType)
            for field in schema
        }
    )
    reason = F.when(F.isnull("_fields"), "misplaced quote").when(
        layout.isNull(), "no readable header"
    )
    reason = reason.when(F.size("_fields") > layout["width"], "too many fields")
    for field in schema:
        if not isinstance(field.dataType, StringType):
            reason = reason.when(
                F.isnotnull(text_columns[field.name]) & column(field.name).isNull(),
                f"bad {field.name}",
            )
    parsed_columns = {
        **{name: column(name) for name in schema.names},
        REJECT_REASON: reason,
    }
    return typed_df.select(
        *lines_df.drop(LAYOUT).columns, projection_barrier(**parsed_columns)
    )


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the typed records that :func:`parse_lines` did not reject."""
    return parsed_df.filter(F.isnull(REJECT_REASON)).drop(REJECT_REASON, "line_text")


def get_rejected_lines(parsed_df: DataFrame, file_columns: Sequence[str]) -> DataFrame:
    """Return the source file, line number, text and reject reason of each rejected line."""
    return parsed_df.filter(F.isnotnull(REJECT_REASON)).select(
        *file_columns, "line_no", "line_text", REJECT_REASON
    )


def infer_roles(lines_df: DataFrame, file_columns: Sequence[str]) -> DataFrame:
    """Classify each file's columns as numeric or categorical by counting their missing, numeric and text values.

    Empty lines, lines with malformed quotes and lines with more fields than the header are ignored.
    """
    split_df = _with_fields(lines_df.filter(F.col("line_text") != "")).filter(
        F.isnotnull("_fields")
    )
    headers_df = split_df.filter(F.col("line_no") == 1).select(
        *file_columns, F.col("_fields").alias("_header")
    )
    valid_df = join_lookup(split_df, headers_df, file_columns, "inner").filter(
        F.size("_fields") <= F.size("_header")
    )
    cells_df = valid_df.select(
        *file_columns,
        "line_no",
        "_fields",
        F.posexplode("_header").alias("index", "heading"),
    )
    text = nullify_missing_tokens(unquote(F.get("_fields", "index")))
    kind = (
        F.when(F.col("line_no") == 1, "header")
        .when(F.isnull("text"), "missing")
        .when(parse_number(F.col("text")).isNotNull(), "numeric")
        .otherwise("text")
    )
    counts_df = (
        cells_df.withColumn("text", text)
        .withColumn("kind", kind)
        .groupBy(*file_columns, "index", "heading")
        .agg(
            *(
                F.count_if(F.col("kind") == name).alias(f"{name}_count")
                for name in ("missing", "numeric", "text")
            )
        )
    )
    return counts_df.select(
        *file_columns,
        (F.col("index") + 1).alias("position"),
        unquote(F.col("heading")).alias("column_name"),
        F.when(F.col("text_count") == 0, NUMERIC).otherwise(CATEGORICAL).alias("role"),
        "missing_count",
        "numeric_count",
        "text_count",
    )


def _with_fields(lines_df: DataFrame) -> DataFrame:
    return lines_df.select(
        "*", projection_barrier(_fields=split_fields(F.col("line_text")))
    )

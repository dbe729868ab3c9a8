"""Incrementally maintain missing-value counts over a stream.

Running counts live in Spark's state store, with at most one entry per day, and each micro-batch upserts those that
changed. Counts never decrease and the upsert keeps the highest, so replaying a batch after a failure is idempotent.
Spark opens one store per shuffle partition, so start these queries with ``spark.sql.shuffle.partitions`` set low.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lacuna.operators.missingness import missing_counts
from lacuna.sources.keyed_table import KeyedTable, month_partition
from lacuna.sources.workspace import materialize

DAY = "observed_on"
_COUNTS_SCHEMA = (
    "feature string, rows bigint, missing_count bigint, missing_percent double"
)


def open_summary_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the target table for :func:`monitor_missing`."""
    return KeyedTable(
        spark,
        folder,
        StructType.fromDDL(_COUNTS_SCHEMA),
        ["feature"],
        ["rows"],
        part=F.lit(0),
    )


def monitor_missing(
    stream_df: DataFrame, columns: Sequence[str], target: KeyedTable
) -> DataStreamWriter:
    """Return a writer that maintains a running missing-value count for each column."""
    return _upsert_changes(missing_counts(stream_df, columns), target)


def open_daily_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the target table for :func:`monitor_missing_by_day`."""
    schema = StructType.fromDDL(f"{DAY} date, {_COUNTS_SCHEMA}")
    return KeyedTable(
        spark, folder, schema, [DAY, "feature"], ["rows"], month_partition(DAY)
    )


def monitor_missing_by_day(
    stream_df: DataFrame, time_column: str, columns: Sequence[str], target: KeyedTable
) -> DataStreamWriter:
    """Return a writer that maintains daily missing-value counts. There is no watermark, so late rows always count."""
    dated_df = stream_df.filter(F.isnotnull(time_column)).withColumn(
        DAY, F.col(time_column).cast("date")
    )
    return _upsert_changes(missing_counts(dated_df, columns, [DAY]), target)


def _upsert_changes(counts_df: DataFrame, target: KeyedTable) -> DataStreamWriter:
    return counts_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: target.merge(materialize(batch_df))
    )

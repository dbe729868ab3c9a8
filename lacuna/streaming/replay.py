"""Backfill a streaming query by replaying a stored table as a sequence of batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

DEFAULT_BATCH_COUNT = 3


def split_batches_by_time(
    df: DataFrame, time_column: str, batch_count: int = DEFAULT_BATCH_COUNT
) -> list[DataFrame]:
    """Split ``df`` into roughly equal batches by time range. The time column must not contain nulls."""
    quantiles = [i / batch_count for i in range(1, batch_count)]
    # Collect the split points as strings so that the Python process's time zone cannot shift them.
    split_points = (
        df.agg(
            F.percentile_approx(time_column, quantiles).cast("array<string>")
        ).first()[0]
        or []
    )
    bounds = [
        F.lit(point).cast(df.schema[time_column].dataType) for point in split_points
    ]
    lower_filters = [F.lit(True), *(F.col(time_column) > bound for bound in bounds)]
    upper_filters = [*(F.col(time_column) <= bound for bound in bounds), F.lit(True)]
    return [
        df.filter(lower & upper) for lower, upper in zip(lower_filters, upper_filters)
    ]


def split_batches_by_hash(
    df: DataFrame, key_columns: Sequence[str], batch_count: int = DEFAULT_BATCH_COUNT
) -> list[DataFrame]:
    """Split ``df`` into roughly equal batches by key hash, for tables without arrival times."""
    batch_id = F.pmod(F.xxhash64(*key_columns), F.lit(batch_count))
    return [df.filter(batch_id == i) for i in range(batch_count)]


def run_available_now(writer: DataStreamWriter, checkpoint_path: str) -> None:
    """Start a streaming query from its checkpoint and block until it has processed all available data."""
    writer.option("checkpointLocation", checkpoint_path).trigger(
        availableNow=True
    ).start().awaitTermination()


def replay(
    batches: Sequence[DataFrame],
    folder: str,
    build_writer: Callable[[DataFrame], DataStreamWriter],
) -> None:
    """Append each batch to a landing directory and restart the streaming query to process it."""
    landing_path = f"{folder}/landing"
    for batch_df in batches:
        batch_df.write.mode("append").parquet(landing_path)
        stream_df = batch_df.sparkSession.readStream.schema(batch_df.schema).parquet(
            landing_path
        )
        run_available_now(build_writer(stream_df), f"{folder}/checkpoint")

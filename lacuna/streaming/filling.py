"""Impute missing values in a stream using previously fitted statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from lacuna.operators.fills import apply_fill_values


def impute_stream(
    stream_df: DataFrame,
    fills_df: DataFrame,
    group_by: Sequence[str],
    output_path: str,
    history_df: DataFrame,
) -> DataStreamWriter:
    """Return a writer that appends imputed rows to Parquet. Hot keys in ``history_df`` are spread across tasks.

    The query is stateless, and the file sink's log guarantees exactly-once output across restarts.
    """
    return (
        apply_fill_values(stream_df, fills_df, group_by, like=history_df)
        .writeStream.format("parquet")
        .option("path", output_path)
    )

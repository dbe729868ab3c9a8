"""Helpers for validating output folders and sizing the binary part files that tasks write."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.sources.files import list_folder, to_qualified_uri

MIN_PART_BYTES = 1 << 20


def require_empty_folder(spark: SparkSession, folder: str) -> str:
    """Return the folder's qualified URI. Raise if it is not empty, to avoid mixing part files from different runs."""
    if list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")
    return to_qualified_uri(spark, folder).rstrip("/")


def part_count(df: DataFrame, row_bytes: Column, part_bytes: int) -> int:
    """Return the number of parts of about ``part_bytes`` each, using smaller parts if that keeps all cores busy."""
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(total_bytes / part_bytes),
        min(parallelism, total_bytes // MIN_PART_BYTES),
        1,
    )

"""Shared test helpers."""

from __future__ import annotations

import csv
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from lacuna.imputation import donors
from lacuna.models import boosting
from lacuna.operators import joins, slicing

NAN = float("nan")


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Set Spark session configs for the duration of a ``with`` block and unset them on exit."""
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def simulate_large_data(spark: SparkSession) -> AbstractContextManager:
    """Lower size thresholds to force group slicing, salted joins, and multiple donor and training blocks."""
    limits = {
        slicing.SLICE_ROWS_SETTING: 60,
        joins.BROADCAST_BYTES_SETTING: 0,
        donors.BLOCK_ROWS_SETTING: 25,
    }
    return configured(spark, limits | {boosting.BLOCK_ROWS_SETTING: 300})


def values(df: DataFrame, column: str, order: str | None = None) -> list:
    """Collect one column as a list, optionally sorted by the ``order`` column."""
    return [row[column] for row in (df.orderBy(order) if order else df).collect()]


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def to_sorted_pandas(df: DataFrame, *index_cols: str) -> pd.DataFrame:
    """Convert to a pandas DataFrame, indexed and sorted by ``index_cols`` if given."""
    pdf = df.toArrow().to_pandas()
    return pdf.set_index(list(index_cols)).sort_index() if index_cols else pdf


def exported(folder: str | Path) -> list[dict[str, str]]:
    """Read the records of a CSV export in part-file order."""
    records = []
    for part_path in sorted(Path(folder).glob("part-*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )

"""First differences and centred moving averages over many series, including very long ones.

Window sizes are in rows, not days. A centred window of even size has one more preceding row than following
rows, and an average is null unless its window is complete and has no missing values. A series that is too long
for one task is split into overlapping slices, so every operator still shuffles its rows only once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from lacuna.functions.columns import as_number, column, explode_records
from lacuna.operators.ordering import first_per_group
from lacuna.operators.slicing import SLICE, Slices, slice_groups
from lacuna.sources.workspace import materialize

TREND_WINDOW = 14
SMOOTHING_WINDOWS = (7, 14, 30)


@dataclass(frozen=True)
class SeriesLayout:
    """Key and sort columns of a series. ``time`` and ``tie_break`` together must be unique within each series."""

    keys: tuple[str, ...]
    time: str
    tie_break: tuple[str, ...] = ()

    @property
    def order(self) -> list[str]:
        return [self.time, *self.tie_break]

    @property
    def columns(self) -> list[str]:
        return [*self.keys, *self.order]


def slice_series(
    df: DataFrame,
    layout: SeriesLayout,
    columns: Sequence[str],
    sizes: Sequence[int] = (),
) -> Slices:
    """Slice each series with enough overlap for lags and centred windows of the given sizes.

    Rows with a null time are dropped and ``columns`` are cast to double.
    """
    valid_df = df.filter(F.isnotnull(layout.time)).withColumns(
        {name: as_number(df, name) for name in columns}
    )
    return slice_groups(
        valid_df,
        layout.keys,
        layout.order,
        overlap=max([1, *(size // 2 for size in sizes)]),
    )


def change(name: str, window: WindowSpec) -> Column:
    """Return the difference from the previous row, or null if either value is missing."""
    return column(name) - F.lag(column(name)).over(window)


def centered_mean(name: str, size: int, window: WindowSpec) -> Column:
    """Return the centred mean of ``size`` rows, or null if the window is incomplete or has missing values."""
    preceding, following = size // 2, (size - 1) // 2
    is_full_window = F.lag(F.lit(True), preceding).over(window) & F.lead(
        F.lit(True), following
    ).over(window)
    # Nulls become NaN and propagate through the sum, which costs half as much as also counting the values.
    total = F.sum(F.coalesce(column(name), F.lit(math.nan))).over(
        window.rowsBetween(-preceding, following)
    )
    return F.when(is_full_window, F.nanvl(total, F.lit(None)) / size)


def average_name(signal: str, size: int) -> str:
    """Return the column name for a signal's moving average."""
    return f"{signal}_ma_{size}_day"


def average_columns(
    signals: Sequence[str], sizes: Sequence[int], window: WindowSpec
) -> dict[str, Column]:
    """Build a moving average expression for each signal and window size, keyed by output column name."""
    return {
        average_name(signal, size): centered_mean(signal, size, window)
        for signal in signals
        for size in sizes
    }


def first_differences(
    df: DataFrame, layout: SeriesLayout, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_change`` for each column, dropping rows with a null time."""
    series = slice_series(df, layout, columns)
    return series.with_window_columns(
        {f"{name}_change": change(name, series.window) for name in columns}
    ).drop(SLICE)


def moving_averages(
    df: DataFrame,
    layout: SeriesLayout,
    columns: Sequence[str],
    sizes: Sequence[int] = SMOOTHING_WINDOWS,
) -> DataFrame:
    """Add ``<column>_ma_<size>_day`` for each column and size using a single sort, dropping rows with a null time."""
    series = slice_series(df, layout, columns, sizes)
    return series.with_window_columns(
        average_columns(columns, sizes, series.window)
    ).drop(SLICE)


def with_residuals(
    smoothed: DataFrame, signal: str, sizes: Sequence[int] = SMOOTHING_WINDOWS
) -> DataFrame:
    """Add ``residual_<size>_day``, the signal minus its average, to the output of :func:`moving_averages`."""
    return smoothed.withColumns(
        {
            f"residual_{size}_day": column(signal) - column(average_name(signal, size))
            for size in sizes
        }
    )


def trend_and_residuals(
    df: DataFrame,
    layout: SeriesLayout,
    columns: Sequence[str],
    size: int = TREND_WINDOW,
) -> DataFrame:
    """Return ``value``, centred ``trend`` and ``residual`` for each ``variable`` and row with a non-null time."""
    smoothed = moving_averages(df, layout, columns, [size])
    records = [
        {
            "variable": F.lit(name),
            "value": column(name),
            "trend": column(average_name(name, size)),
        }
        for name in columns
    ]
    return smoothed.select(*layout.columns, explode_records(records)).withColumn(
        "residual", F.col("value") - F.col("trend")
    )


def filter_date_range(
    df: DataFrame, time_col: str, start: date, end: date
) -> DataFrame:
    """Return the rows from ``start`` to ``end``, including both days in full."""
    lower_bound, upper_bound = _date_bounds(df, time_col, start, end)
    return df.filter((F.col(time_col) >= lower_bound) & (F.col(time_col) < upper_bound))


def filter_then_smooth(
    df: DataFrame,
    layout: SeriesLayout,
    columns: Sequence[str],
    start: date,
    end: date,
    size: int = TREND_WINDOW,
) -> DataFrame:
    """Compute the trend using only rows in the date range, leaving it null at both ends of the range."""
    return trend_and_residuals(
        filter_date_range(df, layout.time, start, end), layout, columns, size
    ).drop("residual")


def smooth_then_filter(
    df: DataFrame,
    layout: SeriesLayout,
    signal: str,
    start: date,
    end: date,
    sizes: Sequence[int] = SMOOTHING_WINDOWS,
) -> DataFrame:
    """Return a date range with moving averages and residuals as if computed over the whole series.

    Outside the range, only the few nearest rows of each series are shuffled.
    """
    lower_bound, upper_bound = _date_bounds(df, layout.time, start, end)
    time = F.col(layout.time)
    half_window = max(sizes) // 2
    preceding_df = first_per_group(
        df.filter(time < lower_bound),
        layout.keys,
        [F.desc(name) for name in layout.order],
        half_window,
    )
    following_df = first_per_group(
        df.filter(time >= upper_bound), layout.keys, layout.order, half_window
    )
    padded_df = filter_date_range(df, layout.time, start, end).unionByName(
        materialize(preceding_df.unionByName(following_df))
    )
    smoothed = moving_averages(padded_df, layout, [signal], sizes)
    return with_residuals(
        filter_date_range(smoothed, layout.time, start, end), signal, sizes
    )


def _date_bounds(
    df: DataFrame, time_col: str, start: date, end: date
) -> tuple[Column, Column]:
    """Return inclusive lower and exclusive upper bounds, cast to the column's type to allow predicate pushdown."""
    time_type = df.schema[time_col].dataType
    return F.lit(str(start)).cast(time_type), F.lit(str(end + timedelta(days=1))).cast(
        time_type
    )

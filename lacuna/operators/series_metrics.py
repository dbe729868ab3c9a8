"""Series-level metrics for sampling intervals, noise and the effect of smoothing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lacuna.functions.columns import as_number, column, is_missing, explode_records
from lacuna.functions.statistics import sample_std
from lacuna.operators.fills import modes
from lacuna.operators.joins import join_lookup, join_null_safe
from lacuna.operators.slicing import SLICE
from lacuna.operators.timeseries import (
    SMOOTHING_WINDOWS,
    TREND_WINDOW,
    SeriesLayout,
    average_name,
    centered_mean,
    change,
    moving_averages,
    slice_series,
)

NOISE_DECIMALS = 9


def sampling_interval(
    df: DataFrame, layout: SeriesLayout, time_col: str | None = None
) -> DataFrame:
    """Return each series' most common interval between rows, in elapsed whole days.

    Ties resolve to the smallest interval. Set ``time_col`` if the series is ordered by something other than
    time, such as line number.
    """
    timestamp_expr = F.col(time_col or layout.time).cast("timestamp_ntz").alias("_time")
    series = slice_series(df.select(*layout.columns, timestamp_expr), layout, [])
    time = F.col("_time")
    intervals = series.with_window_columns(
        {"_days": F.extract(F.lit("DAY"), time - F.lag(time).over(series.window))}
    )
    return modes(intervals, "_days", layout.keys).withColumnRenamed(
        "mode", "most_common_interval_days"
    )


def series_summary(
    df: DataFrame,
    layout: SeriesLayout,
    columns: Sequence[str],
    time_col: str | None = None,
) -> DataFrame:
    """Return each series' row count, date range, missing value count (including timestamps) and sampling interval."""
    time = time_col or layout.time
    missing_per_row = sum(is_missing(df, name).cast("int") for name in [time, *columns])
    summary = df.groupBy(*layout.keys).agg(
        F.count("*").alias("rows"),
        F.min(time).cast("date").alias("start_date"),
        F.max(time).cast("date").alias("end_date"),
        F.sum(missing_per_row).alias("missing_values"),
    )
    return join_null_safe(
        summary, sampling_interval(df, layout, time), layout.keys, "left"
    )


def screening_metrics(
    df: DataFrame,
    layout: SeriesLayout,
    columns: Sequence[str],
    size: int = TREND_WINDOW,
) -> DataFrame:
    """Compute standard deviation, mean absolute change, residual spread and their ratios per series and variable.

    Within each series, ``noise_rank`` is 1 for the variable with the highest ``residual_to_std_ratio``.
    """
    series = slice_series(df, layout, columns, [size])
    window_exprs, records = {}, []
    for index, name in enumerate(columns):
        change_col = f"_change_{index}"
        trend_col = f"_trend_{index}"
        window_exprs |= {
            change_col: change(name, series.window),
            trend_col: centered_mean(name, size, series.window),
        }
        records.append(
            {
                "variable": F.lit(name),
                "value": column(name),
                "change": F.col(change_col),
                "trend": F.col(trend_col),
            }
        )
    long_df = series.with_window_columns(window_exprs).select(
        *layout.keys, explode_records(records)
    )

    original_std = sample_std("value")
    mean_abs_change = F.avg(F.abs("change"))
    residual_std = sample_std(F.col("value") - F.col("trend"))
    metrics = long_df.groupBy(*layout.keys, "variable").agg(
        original_std.alias("original_std"),
        mean_abs_change.alias("mean_absolute_daily_change"),
        F.try_divide(mean_abs_change, original_std).alias("daily_change_to_std_ratio"),
        residual_std.alias(f"residual_std_{size}_day"),
        F.try_divide(residual_std, original_std).alias("residual_to_std_ratio"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
    )
    noise_ratio = F.round("residual_to_std_ratio", NOISE_DECIMALS)
    rank_window = Window.partitionBy(*layout.keys).orderBy(
        noise_ratio.desc_nulls_last(), "variable"
    )
    return metrics.withColumn("noise_rank", F.row_number().over(rank_window))


def smoothing_metrics(
    df: DataFrame,
    layout: SeriesLayout,
    columns: Sequence[str],
    sizes: Sequence[int] = SMOOTHING_WINDOWS,
) -> DataFrame:
    """Compute the reduction in row-to-row change and residual statistics per series, variable and window size.

    The original change is measured between adjacent rows of the whole series. The smoothed change is measured
    between consecutive non-null moving averages, so it spans gaps.
    """
    group_keys = [*layout.keys, "variable", "window_days"]
    slice_window = Window.partitionBy(*group_keys).orderBy(SLICE)
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    previous_average = F.last("last_average", ignorenulls=True).over(
        slice_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    point_count = F.col("points")
    residual_mean = F.col("residual_mean")
    overall_mean = F.try_divide(
        F.sum(point_count * residual_mean).over(full_window),
        F.sum(point_count).over(full_window),
    )
    slice_stats = _partial_smoothing_sums(df, layout, columns, sizes).withColumns(
        {
            "bridge": F.abs(F.col("first_average") - previous_average),
            "offset": residual_mean - overall_mean,
        }
    )

    step_count = F.when(F.sum(point_count) > 1, F.sum(point_count) - 1)
    original_change = F.try_divide(F.sum("original_travel"), F.sum("original_steps"))
    smoothed_change = (
        F.zeroifnull(F.sum("smoothed_travel")) + F.zeroifnull(F.sum("bridge"))
    ) / step_count
    sum_of_squares = F.sum(
        point_count * (F.col("residual_variance") + F.col("offset") ** 2)
    )
    return slice_stats.groupBy(*group_keys).agg(
        F.sum(point_count).alias("valid_points"),
        original_change.alias("original_mean_abs_daily_change"),
        smoothed_change.alias("smoothed_mean_abs_daily_change"),
        ((1 - F.try_divide(smoothed_change, original_change)) * 100).alias(
            "daily_change_reduction_percent"
        ),
        F.sqrt(sum_of_squares / step_count).alias("residual_std"),
        F.max("largest_residual").alias("max_absolute_residual"),
    )


def smooth_noisiest_signal(
    df: DataFrame,
    layout: SeriesLayout,
    columns: Sequence[str],
    is_training: Column,
    source_keys: Sequence[str],
    sizes: Sequence[int] = SMOOTHING_WINDOWS,
) -> DataFrame:
    """Select each source's noisiest variable from its training series and smooth it in all of the source's series.

    ``source_keys`` identifies the source, such as a station. Sources with an undefined noise ratio are omitted.
    """
    metrics = screening_metrics(df.filter(is_training), layout, columns)
    noisiest = metrics.filter(
        (F.col("noise_rank") == 1) & F.isnotnull("residual_to_std_ratio")
    )
    signal_df = join_lookup(
        df,
        noisiest.select(*source_keys, F.col("variable").alias("signal")),
        source_keys,
        "inner",
    )
    value = F.coalesce(
        *(F.when(F.col("signal") == name, as_number(df, name)) for name in columns)
    )
    smoothed = moving_averages(
        signal_df.select(*layout.columns, "signal", value.alias("value")),
        layout,
        ["value"],
        sizes,
    )
    return smoothed.withColumnsRenamed(
        {average_name("value", size): f"ma_{size}_day" for size in sizes}
    )


def _partial_smoothing_sums(
    df: DataFrame, layout: SeriesLayout, columns: Sequence[str], sizes: Sequence[int]
) -> DataFrame:
    """Compute partial aggregates per slice, variable and window size, to be merged into series-level metrics."""
    series = slice_series(df, layout, columns, sizes)
    preceding_window = series.window.rowsBetween(Window.unboundedPreceding, -1)
    window_exprs = {}
    second_pass_exprs = {"_position": F.row_number().over(series.window)}
    records = []
    for index, name in enumerate(columns):
        change_col = f"_change_{index}"
        window_exprs[change_col] = change(name, series.window)
        for size in sizes:
            average_col = f"_average_{index}_{size}"
            previous_col = f"_previous_{index}_{size}"
            window_exprs[average_col] = centered_mean(name, size, series.window)
            second_pass_exprs[previous_col] = F.last(
                average_col, ignorenulls=True
            ).over(preceding_window)
            records.append(
                {
                    "variable": F.lit(name),
                    "window_days": F.lit(size),
                    "value": column(name),
                    "change": F.col(change_col),
                    "average": F.col(average_col),
                    "previous": F.col(previous_col),
                }
            )
    long_df = (
        series.with_window_columns(window_exprs)
        .withColumns(second_pass_exprs)
        .select(*series.keys, "_position", explode_records(records))
    )

    residual = F.col("value") - F.col("average")
    valid_position = F.when(F.isnotnull("average"), F.col("_position"))
    slice_stats = long_df.groupBy(*series.keys, "variable", "window_days").agg(
        F.count("average").alias("points"),
        F.count("change").alias("original_steps"),
        F.sum(F.abs("change")).alias("original_travel"),
        F.sum(F.abs(F.col("average") - F.col("previous"))).alias("smoothed_travel"),
        F.min_by("average", valid_position).alias("first_average"),
        F.max_by("average", valid_position).alias("last_average"),
        F.avg(residual).alias("residual_mean"),
        F.var_pop(residual).alias("residual_variance"),
        F.max(F.abs(residual)).alias("largest_residual"),
    )
    return slice_stats if series.cut else slice_stats.withColumn(SLICE, F.lit(0))

"""DuckDB SQL for the time-series queries."""

from lacuna.plans.shared_sql import (
    WINDOW_FRAMES,
    READINGS,
    centred_mean_sql,
    format_each,
    union_all_sql,
)
from lacuna.schemas.climate import VARIABLES

_DATED_READINGS = f"(SELECT * FROM {READINGS} WHERE observed_at IS NOT NULL)"
_TRAINING_READINGS = f"(SELECT * FROM {_DATED_READINGS} WHERE split = 'train')"
_ORDER = "observed_at, reading_id"
_SERIES_WINDOW = f"PARTITION BY station_id, split ORDER BY {_ORDER}"
_DATE_RANGE_FILTER = "observed_at::DATE BETWEEN DATE '2015-04-01' AND DATE '2015-06-30'"


def wind_averages_sql(window_spec: str) -> str:
    """Build expressions for the three wind speed moving averages over a window specification."""
    return ", ".join(
        f"{centred_mean_sql('wind_speed', size, window_spec)} AS wind_speed_ma_{size}_day"
        for size in WINDOW_FRAMES
    )


def points(table: str, order_by: str) -> str:
    """Build a subquery that unpivots the variables and adds the first difference and three moving averages."""
    window_spec = f"PARTITION BY station_id, split, variable ORDER BY {order_by}"
    unpivoted = union_all_sql(
        f"SELECT station_id, split, {order_by}, '{{0}}' AS variable, {{0}} AS value FROM source",
        VARIABLES,
    )
    averages = ", ".join(
        f"{centred_mean_sql('value', size, window_spec)} AS ma_{size}_day"
        for size in WINDOW_FRAMES
    )
    return f"(WITH source AS {table} SELECT *, value - lag(value) OVER ({window_spec}) AS change, {averages} FROM {unpivoted})"


def screening(table: str, order_by: str) -> str:
    """Build a query for noise metrics per station and variable."""
    return f"""
    SELECT station_id, variable,
        stddev_samp(value) * (min(value) < max(value))::INT AS original_std,
        avg(abs(change)) AS mean_absolute_daily_change,
        mean_absolute_daily_change / nullif(original_std, 0) AS daily_change_to_std_ratio,
        stddev_samp(value - ma_14_day) AS residual_std_14_day,
        residual_std_14_day / nullif(original_std, 0) AS residual_to_std_ratio,
        min(value) AS minimum, max(value) AS maximum
    FROM {points(table, order_by)} GROUP BY station_id, variable"""


def smoothing(table: str, order_by: str) -> str:
    """Build a query for noise reduction metrics per series, variable and window size."""
    return f"""
    WITH points AS {points(table, order_by)},
    bridged AS (
        SELECT *, average - lag(average) OVER (
            PARTITION BY station_id, split, variable, window_days, average IS NULL ORDER BY {order_by}) AS step
        FROM {union_all_sql("SELECT *, {0} AS window_days, ma_{0}_day AS average FROM points", WINDOW_FRAMES)})
    SELECT station_id, split, variable, window_days, count(average) AS valid_points,
        avg(abs(change)) AS original_mean_abs_daily_change,
        avg(abs(step)) AS smoothed_mean_abs_daily_change,
        (1 - avg(abs(step)) / nullif(avg(abs(change)), 0)) * 100 AS daily_change_reduction_percent,
        stddev_samp(value - average) AS residual_std,
        max(abs(value - average)) AS max_absolute_residual
    FROM bridged GROUP BY ALL"""


SERIES_SUMMARY = f"""
WITH gaps AS (
    SELECT station_id, split,
        (epoch_us(observed_at) - lag(epoch_us(observed_at)) OVER ({_SERIES_WINDOW})) // 86400000000 AS days
    FROM {_DATED_READINGS}),
usual AS (
    SELECT station_id, split, days::INT AS most_common_interval_days
    FROM gaps WHERE days IS NOT NULL GROUP BY station_id, split, days
    QUALIFY row_number() OVER (PARTITION BY station_id, split ORDER BY count(*) DESC, days) = 1),
extents AS (
    SELECT station_id, split, count(*) AS rows,
        min(observed_at)::DATE AS start_date, max(observed_at)::DATE AS end_date,
        {format_each("count(*) - count({0})", ["observed_at", *VARIABLES], " + ")} AS missing_values
    FROM {READINGS} GROUP BY ALL)
SELECT * FROM extents LEFT JOIN usual USING (station_id, split)
"""

FIRST_DIFFERENCES = f"""
SELECT reading_id, station_id, split, observed_at,
    {format_each(f"{{0}} - lag({{0}}) OVER ({_SERIES_WINDOW}) AS {{0}}_change", VARIABLES)}
FROM {_DATED_READINGS}
"""

TREND_AND_RESIDUALS = f"""
SELECT reading_id, variable, station_id, observed_at, value, ma_14_day AS trend, value - ma_14_day AS residual
FROM {points(_TRAINING_READINGS, _ORDER)}
"""

WIND_MOVING_AVERAGES = f"""
SELECT reading_id, station_id, split, observed_at, {format_each("{0}", VARIABLES)}, {wind_averages_sql(_SERIES_WINDOW)} FROM {_DATED_READINGS}
"""

SCREENING_METRICS = f"""
SELECT *, row_number() OVER (
    PARTITION BY station_id ORDER BY round(residual_to_std_ratio, 9) DESC NULLS LAST, variable)::INT AS noise_rank
FROM ({screening(_TRAINING_READINGS, _ORDER)})
"""

SMOOTHING_METRICS = smoothing(_DATED_READINGS, _ORDER)

ZOOM_THEN_SMOOTH = f"""
SELECT reading_id, variable, station_id, observed_at, value, ma_14_day AS trend
FROM {points(f"(SELECT * FROM {_TRAINING_READINGS} WHERE {_DATE_RANGE_FILTER})", _ORDER)}
"""

WIND_RESIDUALS = f"""
SELECT *, {format_each("wind_speed - wind_speed_ma_{0}_day AS residual_{0}_day", WINDOW_FRAMES)}
FROM (SELECT reading_id, station_id, observed_at, wind_speed, {wind_averages_sql(_SERIES_WINDOW)} FROM {_TRAINING_READINGS})
"""

SMOOTH_THEN_ZOOM = f"SELECT * FROM ({WIND_RESIDUALS}) WHERE {_DATE_RANGE_FILTER}"

SMOOTH_NOISIEST_SIGNAL = f"""
SELECT reading_id, station_id, split, observed_at, variable AS signal, value, {format_each("ma_{0}_day", WINDOW_FRAMES)}
FROM {points(_DATED_READINGS, _ORDER)} JOIN ({SCREENING_METRICS}) USING (station_id, variable)
WHERE noise_rank = 1 AND residual_to_std_ratio IS NOT NULL
"""

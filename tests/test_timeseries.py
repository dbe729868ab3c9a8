from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from lacuna.operators import timeseries
from lacuna.operators.series_metrics import sampling_interval, smoothing_metrics
from lacuna.sources.tables import create_literal_table
from tests.support import NAN, values

START = date(2020, 1, 1)
SINGLE_SERIES_LAYOUT = timeseries.SeriesLayout(keys=(), time="at")


def make_daily_series(spark, readings):
    return create_literal_table(
        spark,
        [(START + timedelta(day), x) for day, x in enumerate(readings)],
        "at date, x double",
    )


@pytest.mark.parametrize(
    "readings, size, expected",
    [
        ([1, 2, 3, 4, 5, 6], 4, [None, None, 2.5, 3.5, 4.5, None]),
        ([1, 2, 3, NAN, 5, 6, 7], 3, [None, 2, None, None, None, 6, None]),
        ([1, 2], 3, [None, None]),
    ],
)
def test_even_windows_include_extra_preceding_row_and_incomplete_windows_are_null(
    spark, readings, size, expected
):
    smoothed_df = timeseries.moving_averages(
        make_daily_series(spark, readings), SINGLE_SERIES_LAYOUT, ["x"], [size]
    )
    assert values(smoothed_df, f"x_ma_{size}_day", "at") == expected


def test_edge_values_are_null_only_when_filtering_before_smoothing(spark):
    series_df = make_daily_series(spark, range(1, 8))
    start = START + timedelta(2)
    end = START + timedelta(4)
    filtered_first_df = timeseries.filter_then_smooth(
        series_df, SINGLE_SERIES_LAYOUT, ["x"], start, end, size=3
    )
    smoothed_first_df = timeseries.smooth_then_filter(
        series_df, SINGLE_SERIES_LAYOUT, "x", start, end, sizes=[3]
    )
    assert values(filtered_first_df, "trend", "at") == [None, 4, None]
    assert values(smoothed_first_df, "x_ma_3_day", "at") == [3, 4, 5]


@pytest.mark.parametrize(
    "hours, days", [([48, 48, 24, 24], 1), ([23, 23, 25], 0), ([24], 1), ([], None)]
)
def test_sampling_interval_counts_elapsed_days(spark, hours, days):
    # Daylight saving time skipped the hour after this midnight in the session time zone.
    timestamps = [
        datetime(2016, 10, 16) + timedelta(hours=int(elapsed))
        for elapsed in np.cumsum([0, *hours])
    ]
    series_df = create_literal_table(
        spark, [(timestamp,) for timestamp in timestamps], "at timestamp_ntz"
    )
    assert sampling_interval(series_df, SINGLE_SERIES_LAYOUT).first()[0] == days


def test_smoothing_metrics_handle_gaps_longer_than_a_slice(spark, any_size):
    readings = pd.Series(np.random.default_rng(3).normal(size=2_000).cumsum())
    readings[[100, 480, 1_900, *range(700, 1_500)]] = NAN
    for row in smoothing_metrics(
        make_daily_series(spark, readings), SINGLE_SERIES_LAYOUT, ["x"]
    ).collect():
        averages = readings.rolling(row.window_days, center=True).mean()
        assert row.valid_points == averages.count()
        assert row.original_mean_abs_daily_change == pytest.approx(
            readings.diff().abs().mean()
        )
        assert row.smoothed_mean_abs_daily_change == pytest.approx(
            averages.dropna().diff().abs().mean()
        )
        assert row.residual_std == pytest.approx((readings - averages).std())

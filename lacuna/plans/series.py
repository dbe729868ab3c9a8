"""Queries that summarize, screen and smooth the time series in the station feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.operators import series_metrics, timeseries
from lacuna.operators.reshape import nan_to_null
from lacuna.plans import inputs
from lacuna.schemas.climate import FEED_LAYOUT, SIGNAL, VARIABLES, ZOOM_END, ZOOM_START

_READING_COLUMNS = ["reading_id", "station_id", "split", "observed_at"]
_TREND_COLUMNS = [
    "reading_id",
    "variable",
    "station_id",
    "observed_at",
    "value",
    "trend",
]


def series_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count, date range, missing-value count and most common sampling interval per series."""
    return series_metrics.series_summary(
        inputs.readings(spark, folder), FEED_LAYOUT, VARIABLES
    )


def first_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the difference between each reading and the previous one in its series."""
    differences = timeseries.first_differences(
        inputs.readings(spark, folder), FEED_LAYOUT, VARIABLES
    )
    return differences.select(
        *_READING_COLUMNS, *(f"{name}_change" for name in VARIABLES)
    )


def trend_and_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each training value into a trend (centred 14-row moving average) and a residual."""
    train_df = inputs.read_training_readings(spark, folder)
    return timeseries.trend_and_residuals(train_df, FEED_LAYOUT, VARIABLES).select(
        *_TREND_COLUMNS, "residual"
    )


def wind_moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Return all timestamped readings with centred 7-, 14- and 30-row moving averages of wind speed."""
    readings = nan_to_null(
        inputs.readings(spark, folder).select(*_READING_COLUMNS, *VARIABLES)
    )
    return timeseries.moving_averages(readings, FEED_LAYOUT, [SIGNAL])


def wind_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute wind speed residuals for the three moving averages over each full training series."""
    wind_df = inputs.read_training_readings(spark, folder).select(
        *_READING_COLUMNS, SIGNAL
    )
    return timeseries.with_residuals(
        timeseries.moving_averages(wind_df, FEED_LAYOUT, [SIGNAL]), SIGNAL
    ).drop("split")


def screening_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the variables of each training series by their noise around the trend."""
    return series_metrics.screening_metrics(
        inputs.read_training_readings(spark, folder), FEED_LAYOUT, VARIABLES
    ).drop("split")


def smoothing_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute noise reduction metrics for the three moving averages, per series and variable."""
    return series_metrics.smoothing_metrics(
        inputs.readings(spark, folder), FEED_LAYOUT, VARIABLES
    )


def zoom_then_smooth(spark: SparkSession, folder: str) -> DataFrame:
    """Filter each training series to one calendar quarter, then smooth using only those rows."""
    train_df = inputs.read_training_readings(spark, folder)
    return timeseries.filter_then_smooth(
        train_df, FEED_LAYOUT, VARIABLES, ZOOM_START, ZOOM_END
    ).select(*_TREND_COLUMNS)


def smooth_then_zoom(spark: SparkSession, folder: str) -> DataFrame:
    """Compute wind moving averages and residuals on each full training series, then filter to one calendar quarter."""
    wind_df = inputs.read_training_readings(spark, folder).select(
        *_READING_COLUMNS, SIGNAL
    )
    return timeseries.smooth_then_filter(
        wind_df, FEED_LAYOUT, SIGNAL, ZOOM_START, ZOOM_END
    ).drop("split")


def smooth_noisiest_signal(spark: SparkSession, folder: str) -> DataFrame:
    """Select each station's noisiest variable from the training data and smooth it in all splits."""
    readings = inputs.readings(spark, folder)
    is_training = F.col("split") == "train"
    smoothed = series_metrics.smooth_noisiest_signal(
        readings, FEED_LAYOUT, VARIABLES, is_training, ["station_id"]
    )
    return smoothed.select("reading_id", *smoothed.drop("reading_id").columns)

"""Jobs for daily weather files: identify the noisiest variable and smooth the wind speed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.jobs.ingest import ingest_climate_files, ingest_climate_pair
from lacuna.operators import timeseries
from lacuna.operators.reshape import unpivot_numeric, union_with_label
from lacuna.operators.series_metrics import (
    screening_metrics,
    series_summary,
    smoothing_metrics,
)
from lacuna.schemas.climate import (
    DAILY_FILES_LAYOUT,
    FILE_PAIR_LAYOUT,
    SIGNAL,
    SPLITS,
    VARIABLES,
    ZOOM_END,
    ZOOM_START,
)
from lacuna.session import run_concurrently
from lacuna.sources.csv import export, write_reports
from lacuna.sources.tables import create_literal_table
from lacuna.sources.workspace import materialize


def run_climate_screening(
    spark: SparkSession, source: str, output: str, date_forms: Sequence[str] = ()
) -> DataFrame:
    """Screen the weather variables for noise and return the metrics.

    Writes a summary of all series, plus metrics, trends and a date-range extract for the training split.
    """
    daily_df = ingest_climate_files(spark, source, output, date_forms)
    train_df = daily_df.filter(F.col("split") == "train")

    def write_metrics() -> DataFrame:
        metrics_df = screening_metrics(train_df, DAILY_FILES_LAYOUT, VARIABLES).drop(
            "split", "noise_rank"
        )
        return export(
            metrics_df,
            f"{output}/time_series_screening_metrics",
            ["station_id", "variable"],
        )

    def write_views() -> None:
        views = {
            "dataset_summary": series_summary(daily_df, DAILY_FILES_LAYOUT, VARIABLES),
            "train_trend_and_residuals": timeseries.trend_and_residuals(
                train_df, DAILY_FILES_LAYOUT, VARIABLES
            ),
            "train_zoom": timeseries.filter_then_smooth(
                train_df, DAILY_FILES_LAYOUT, VARIABLES, ZOOM_START, ZOOM_END
            ),
        }
        write_reports(spark, views, output)

    return run_concurrently(spark, write_metrics, write_views)[0]


def run_wind_smoothing(
    spark: SparkSession,
    source: str,
    output: str,
    signal: str = SIGNAL,
    date_forms: Sequence[str] = (),
) -> DataFrame:
    """Smooth ``signal`` with moving averages and return the metrics.

    Writes the metrics and each smoothed split, plus residuals and a date-range extract for the training split.
    """
    daily_df = ingest_climate_files(spark, source, output, date_forms)

    def write_metrics() -> DataFrame:
        metrics_df = smoothing_metrics(daily_df, DAILY_FILES_LAYOUT, [signal]).drop(
            "variable"
        )
        return export(
            metrics_df,
            f"{output}/moving_average_metrics",
            [*DAILY_FILES_LAYOUT.keys, "window_days"],
        )

    def write_views() -> None:
        smoothed_df = materialize(
            timeseries.moving_averages(daily_df, DAILY_FILES_LAYOUT, [signal])
        )
        splits = {
            split: smoothed_df.filter(F.col("split") == split) for split in SPLITS
        }
        other_variables = [name for name in VARIABLES if name != signal]
        residuals_df = timeseries.with_residuals(
            splits["train"].drop(*other_variables), signal
        )
        views = {
            **{
                f"{split}_{signal}_moving_average": split_df
                for split, split_df in splits.items()
            },
            f"train_{signal}_residuals": residuals_df,
            f"train_{signal}_zoom": timeseries.filter_date_range(
                residuals_df, DAILY_FILES_LAYOUT.time, ZOOM_START, ZOOM_END
            ),
        }
        write_reports(spark, views, output)

    return run_concurrently(spark, write_metrics, write_views)[0]


def run_climate_pair(
    spark: SparkSession,
    train: str,
    test: str,
    output: str,
    signal: str = SIGNAL,
    date_forms: Sequence[str] = (),
) -> DataFrame:
    """Screen and smooth a train and a test file, each as one series in file order, keeping null and duplicate dates.

    Writes the summary, both metric reports and each file with its moving averages. Returns both reports in long
    format, with one row per metric value. Metrics for an empty file are null.
    """
    daily_df = ingest_climate_pair(spark, train, test, output, date_forms)
    join_keys = ["split", "variable", "window_days"]

    def write_report(
        name: str, metrics_df: DataFrame, expected_keys: list[tuple]
    ) -> DataFrame:
        keys_df = create_literal_table(
            spark, expected_keys, "split string, variable string, window_days int"
        )
        report = export(
            keys_df.join(metrics_df, join_keys, "left").transform(
                _fill_null_point_counts
            ),
            f"{output}/{name}",
            join_keys,
        )
        return unpivot_numeric(
            report, report.columns[len(join_keys) :], join_keys, "metric"
        )

    def write_screening() -> DataFrame:
        window_size = timeseries.TREND_WINDOW
        train_df = daily_df.filter(F.col("split") == "train")
        metrics_df = screening_metrics(
            train_df, FILE_PAIR_LAYOUT, VARIABLES, window_size
        ).withColumn("window_days", F.lit(window_size))
        expected_keys = [("train", name, window_size) for name in VARIABLES]
        return write_report(
            "time_series_screening_metrics",
            metrics_df.drop("noise_rank"),
            expected_keys,
        )

    def write_smoothing() -> DataFrame:
        expected_keys = [
            (split, signal, window_size)
            for split in SPLITS
            for window_size in timeseries.SMOOTHING_WINDOWS
        ]
        return write_report(
            "moving_average_metrics",
            smoothing_metrics(daily_df, FILE_PAIR_LAYOUT, [signal]),
            expected_keys,
        )

    def write_views() -> None:
        smoothed_df = materialize(
            timeseries.moving_averages(daily_df, FILE_PAIR_LAYOUT, [signal])
        ).orderBy("line_no")
        views = {
            f"{split}_{signal}_moving_average": smoothed_df.filter(
                F.col("split") == split
            ).drop(*FILE_PAIR_LAYOUT.columns)
            for split in SPLITS
        }
        write_reports(
            spark,
            views
            | {
                "dataset_summary": series_summary(
                    daily_df, FILE_PAIR_LAYOUT, VARIABLES, "date"
                )
            },
            output,
        )

    screening_df, smoothing_df, _ = run_concurrently(
        spark, write_screening, write_smoothing, write_views
    )
    return union_with_label(
        {"screening": screening_df, "smoothing": smoothing_df}, "report"
    )


def _fill_null_point_counts(report: DataFrame) -> DataFrame:
    return (
        report.fillna({"valid_points": 0})
        if "valid_points" in report.columns
        else report
    )

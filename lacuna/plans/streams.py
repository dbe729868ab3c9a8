"""Streaming jobs backfilled from stored tables. Each job is stopped and restarted between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from lacuna.operators.fills import fit_fill_values
from lacuna.plans import inputs
from lacuna.schemas import trial
from lacuna.schemas.climate import ARRIVAL_ORDER, FEED_LAYOUT, SIGNAL, VARIABLES
from lacuna.sources.lines import get_valid_records, parse_lines
from lacuna.sources.tables import read_table, table_path, write_table
from lacuna.sources.workspace import new_temp_path
from lacuna.streaming import monitoring
from lacuna.streaming.filling import impute_stream
from lacuna.streaming.replay import split_batches_by_hash, split_batches_by_time, replay
from lacuna.streaming.smoothing import SmoothedSeries


def stream_csv_missing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all raw customer CSV lines and return the stored missing-value summary."""
    work_dir = new_temp_path(spark, "stream")
    summary_table = monitoring.open_summary_table(spark, f"{work_dir}/summary")

    def build_writer(lines: DataFrame) -> DataStreamWriter:
        records = get_valid_records(parse_lines(lines, trial.RECORD_SCHEMA))
        return monitoring.monitor_missing(records, trial.FEATURES, summary_table)

    replay(
        split_batches_by_hash(
            read_table(spark, folder, inputs.CUSTOMER_LINES_TABLE),
            ["file_name", "line_no"],
        ),
        work_dir,
        build_writer,
    )
    return summary_table.read()


def stream_daily_missingness(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the full feed and return the stored missing-value rate per day and variable."""
    work_dir = new_temp_path(spark, "stream")
    daily_table = monitoring.open_daily_table(spark, f"{work_dir}/days")
    replay(
        _load_reading_batches(spark, folder),
        work_dir,
        lambda stream_df: monitoring.monitor_missing_by_day(
            stream_df, FEED_LAYOUT.time, VARIABLES, daily_table
        ),
    )
    return daily_table.read().withColumnsRenamed(
        {"feature": "variable", "rows": "readings"}
    )


def stream_impute_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the full feed and return all readings, imputed on arrival with their station's stored training medians."""
    work_dir = new_temp_path(spark, "stream")
    station_keys = ["station_id"]
    train_df = inputs.read_training_readings(spark, folder)
    output_path = table_path(work_dir, "completed")
    medians = write_table(
        fit_fill_values(train_df, VARIABLES, station_keys), work_dir, "medians"
    )
    batches = _load_reading_batches(spark, folder)
    replay(
        batches,
        work_dir,
        lambda stream_df: impute_stream(
            stream_df.drop("received_at"), medians, station_keys, output_path, train_df
        ),
    )
    return spark.read.parquet(output_path)


def stream_wind_smoothing(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the full feed, including late and corrected readings, and return the stored wind moving averages."""
    work_dir = new_temp_path(spark, "stream")
    batches = _load_reading_batches(spark, folder)
    smoothed = SmoothedSeries(
        spark,
        f"{work_dir}/smoothed",
        batches[0].schema,
        FEED_LAYOUT,
        SIGNAL,
        ARRIVAL_ORDER,
    )
    replay(batches, work_dir, smoothed.follow)
    return smoothed.table.read().drop(*ARRIVAL_ORDER)


def _load_reading_batches(spark: SparkSession, folder: str) -> list[DataFrame]:
    return split_batches_by_time(inputs.readings(spark, folder), "received_at")

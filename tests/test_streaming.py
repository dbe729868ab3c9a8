from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lacuna.jobs.deliveries import QUARANTINE, ReadingStore
from lacuna.operators.timeseries import SeriesLayout
from lacuna.plans import database_sql, inputs
from lacuna.sources.keyed_table import KeyedTable
from lacuna.sources.tables import create_literal_table
from lacuna.streaming import monitoring
from lacuna.streaming.filling import impute_stream
from lacuna.streaming.replay import split_batches_by_hash, split_batches_by_time, replay
from lacuna.streaming.smoothing import SmoothedSeries
from tests.compare import assert_same_rows, run_sql
from tests.support import configured, to_sorted_pandas, collect_tuples

READING_SCHEMA = "station int, at timestamp_ntz, version int, x double"


def test_batches_are_time_ordered_and_contain_each_row_once(spark, small_tables):
    readings_df = inputs.readings(spark, small_tables)
    timestamps = [
        to_sorted_pandas(batch_df).received_at
        for batch_df in split_batches_by_time(readings_df, "received_at")
    ]
    assert sum(map(len, timestamps)) == readings_df.count()
    assert (
        timestamps[0].max() < timestamps[1].min()
        and timestamps[1].max() < timestamps[2].min()
    )


def test_reading_store_is_independent_of_batching(spark, small_tables, tmp_path):
    readings_df = inputs.readings(spark, small_tables)
    store = ReadingStore(spark, str(tmp_path))
    batches = split_batches_by_hash(readings_df, ["reading_id"], 2)
    for batch_index in (1, 0, 1):
        store.deliver(batches[batch_index], f"delivery_{batch_index}")
    assert_same_rows(
        store.table.read().toArrow(),
        run_sql(database_sql.UPSERT_CLIMATE_READINGS, small_tables),
    )
    assert (
        spark.read.parquet(f"{tmp_path}/{QUARANTINE}/*").count()
        == readings_df.where("observed_at is null").count()
    )


def test_batch_that_fails_after_upsert_is_not_double_counted(
    spark, tmp_path, monkeypatch
):
    daily_table = monitoring.open_daily_table(spark, str(tmp_path / "days"))
    noon = datetime(2020, 1, 1, 12)
    original_merge = KeyedTable.merge

    def process_batch(*readings):
        batch_df = create_literal_table(spark, readings, "at timestamp_ntz, x double")
        replay(
            [batch_df],
            str(tmp_path),
            lambda stream_df: monitoring.monitor_missing_by_day(
                stream_df, "at", ["x"], daily_table
            ),
        )

    def merge_and_fail(table, batch_df):
        original_merge(table, batch_df)
        raise InterruptedError

    process_batch((noon, 1), (noon + timedelta(400), 1), (None, None))
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(KeyedTable, "merge", merge_and_fail)
        process_batch((noon, None))
    process_batch((noon, 2), (noon, 3))
    assert collect_tuples(daily_table.read()) == [
        (noon.date(), "x", 4, 1, 25),
        (noon.date() + timedelta(400), "x", 1, 0, 0),
    ]


@pytest.fixture
def smoothed(spark, tmp_path) -> SmoothedSeries:
    schema = create_literal_table(spark, [], READING_SCHEMA).schema
    layout = SeriesLayout(("station",), "at")
    return SmoothedSeries(
        spark, str(tmp_path), schema, layout, "x", ["version"], sizes=[3, 6]
    )


def test_moving_averages_match_pandas_after_each_late_or_corrected_batch(
    spark, smoothed
):
    """The readings are sparse enough that a window spans months with no data."""
    rng, ingested_rows = np.random.default_rng(7), []
    timestamps = [
        datetime(2018, 1, 1) + timedelta(int(day))
        for day in rng.choice(900, 40, replace=False)
    ]
    for batch_size in (70, 2, 1, 8):
        samples = zip(
            rng.integers(2, size=batch_size),
            rng.integers(40, size=batch_size),
            rng.integers(1e9, size=batch_size),
        )
        batch_rows = [
            (
                int(station),
                timestamps[time_index],
                int(version),
                None if version % 19 == 0 else rng.normal(),
            )
            for station, time_index, version in samples
        ]
        ingested_rows += batch_rows
        smoothed.revise(create_literal_table(spark, batch_rows, READING_SCHEMA))
        ingested_pdf = pd.DataFrame(
            ingested_rows, columns=["station", "at", "version", "x"]
        ).sort_values("version")
        latest_pdf = ingested_pdf.drop_duplicates(
            ["station", "at"], keep="last"
        ).sort_values(["station", "at"])
        actual_pdf = to_sorted_pandas(smoothed.table.read(), "station", "at")
        for window_size in smoothed.sizes:
            expected_averages = (
                latest_pdf.groupby("station").x.rolling(window_size, center=True).mean()
            )
            assert list(actual_pdf[f"x_ma_{window_size}_day"]) == pytest.approx(
                list(expected_averages), nan_ok=True
            )


def test_correction_writes_only_affected_rows(spark, smoothed):
    daily_rows = [
        (1, datetime(2020, 1, 1) + timedelta(day), 0, day) for day in range(150)
    ]
    smoothed.revise(create_literal_table(spark, daily_rows, READING_SCHEMA))
    smoothed.revise(
        create_literal_table(spark, [(1, datetime(2020, 3, 1), 1, -5)], READING_SCHEMA)
    )
    assert [
        month
        for month, layers in sorted(smoothed.table.layers().items())
        if 2 in layers
    ] == [202002, 202003]
    assert spark.read.parquet(f"{smoothed.table.folder}/2").count() == 6


def test_impute_stream_spreads_hot_key_across_tasks_without_broadcast(
    spark, tmp_path, large
):
    history_df = spark.range(3_000).selectExpr(
        "if(id % 3 = 0, 0, 1 + id % 50) station", "double(nullif(id, 3)) AS x"
    )
    fill_values_df = history_df.groupBy("station").agg(F.max("x").alias("x"))
    output_path = str(tmp_path / "completed")
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        replay(
            [history_df],
            str(tmp_path),
            lambda stream_df: impute_stream(
                stream_df, fill_values_df, ["station"], output_path, history_df
            ),
        )
    hot_key_df = spark.read.parquet(output_path).where("station = 0 AND x IS NOT NULL")
    rows_per_task = [
        row_count
        for _, row_count in hot_key_df.groupBy("_metadata.file_name").count().collect()
    ]
    assert sum(rows_per_task) == 1_000 and max(rows_per_task) < 500

"""Centred moving averages that handle late-arriving and corrected readings.

A centred window includes following rows, and a late row shifts neighbouring windows, so no watermark can finalize one.
The output table therefore serves as the state. A small side table tracks its row counts per series and month. Each
micro-batch uses those counts to find the months near its rows, reads only those, and upserts the affected rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DoubleType, StructField, StructType

from lacuna.operators.joins import Lookup
from lacuna.operators.ordering import first_per_group
from lacuna.operators.timeseries import (
    SMOOTHING_WINDOWS,
    SeriesLayout,
    average_columns,
    average_name,
    slice_series,
)
from lacuna.session import run_concurrently
from lacuna.sources.keyed_table import KeyedTable, month_partition
from lacuna.sources.workspace import materialize


class SmoothedSeries:
    """A stored table of signal values and their moving averages, with one row per series and timestamp.

    Duplicates are resolved by keeping the row with the highest ``precedence``, even if its value is missing.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        input_schema: StructType,
        layout: SeriesLayout,
        signal: str,
        precedence: Sequence[str],
        sizes: Sequence[int] = SMOOTHING_WINDOWS,
    ):
        self.layout = SeriesLayout(layout.keys, layout.time)
        self.signal, self.sizes = signal, sizes
        self.inputs = [*self.layout.columns, *precedence, signal]
        self.month = month_partition(layout.time).alias("month")

        average_fields = [
            StructField(average_name(signal, size), DoubleType()) for size in sizes
        ]
        schema = StructType(
            [*(input_schema[name] for name in self.inputs), *average_fields]
        )
        self.table = KeyedTable(
            spark,
            f"{folder}/averages",
            schema,
            self.layout.columns,
            precedence,
            self.month,
        )

        schema = (
            StructType([input_schema[name] for name in layout.keys])
            .add("month", "integer")
            .add("count", "long")
        )
        year = F.expr("month div 100")
        self.month_sizes = KeyedTable(
            spark,
            f"{folder}/month_sizes",
            schema,
            [*layout.keys, "month"],
            ["count"],
            year,
        )

    def follow(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a writer that passes each micro-batch to :meth:`revise`."""
        return stream_df.writeStream.foreachBatch(
            lambda batch_df, _: self.revise(batch_df)
        )

    def revise(self, batch_df: DataFrame) -> None:
        """Upsert a batch of readings and recompute the affected averages. Rows with a null timestamp are ignored.

        This is idempotent. After a failure the same batch must be retried, as Structured Streaming does.
        """
        incoming_df = materialize(
            batch_df.filter(F.isnotnull(self.layout.time)).select(*self.inputs)
        )
        existing_df = self._stored_near(incoming_df).withColumn("_new", F.lit(False))
        combined_df = existing_df.unionByName(
            incoming_df.withColumn("_new", F.lit(True))
        )
        order = [*(F.desc(name) for name in self.table.precedence), "_new"]
        deduped_df = materialize(first_per_group(combined_df, self.table.key, order))
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.table.merge(materialize(self._changed_rows(deduped_df))),
            lambda: self.month_sizes.merge(
                deduped_df.groupBy(*self.layout.keys, self.month).count()
            ),
        )

    def _changed_rows(self, deduped_df: DataFrame) -> DataFrame:
        """Return the rows whose widest window contains a new row, with recomputed averages."""
        series = slice_series(deduped_df, self.layout, [self.signal], self.sizes)
        widest_window = series.window.rowsBetween(
            -(max(self.sizes) // 2), (max(self.sizes) - 1) // 2
        )
        averages = average_columns([self.signal], self.sizes, series.window)
        smoothed_df = series.with_window_columns(
            {**averages, "_changed": F.max("_new").over(widest_window)}
        )
        return smoothed_df.filter("_changed").select(*self.table.schema.names)

    def _stored_near(self, incoming_df: DataFrame) -> DataFrame:
        """For each series, read the stored months with a row less than one window from a month being updated."""
        series_month_key = self.month_sizes.key
        updated_months_df = incoming_df.select(
            *self.layout.keys, self.month, F.lit(True).alias("touched")
        )
        months_df = (
            self.month_sizes.read()
            .unionByName(updated_months_df, allowMissingColumns=True)
            .groupBy(*series_month_key)
            .agg(
                F.zeroifnull(F.max("count")).alias("stored"),
                F.bool_or("touched").alias("touched"),
            )
        )

        window = Window.partitionBy(*self.layout.keys).orderBy("month")
        end = F.col("end")
        start = F.col("end") - F.col("stored")
        prev_updated_end = F.max(F.when(F.col("touched"), end)).over(window)
        next_updated_start = F.min(F.when(F.col("touched"), start)).over(
            window.rowsBetween(0, Window.unboundedFollowing)
        )
        nearby_months = Lookup.of(
            months_df.withColumn("end", F.sum("stored").over(window))
            .withColumn(
                "rows_between",
                F.least(start - prev_updated_end, next_updated_start - end),
            )
            .filter(F.col("rows_between") < max(self.sizes))
            .select(*series_month_key)
        )
        partitions = [
            row.month
            for row in nearby_months.table.select("month").distinct().collect()
        ]

        def filter_to_nearby_months(df: DataFrame) -> DataFrame:
            return nearby_months.attach_to(
                df.select("*", self.month), series_month_key, "inner"
            )

        return self.table.read(partitions, filter_to_nearby_months).select(*self.inputs)

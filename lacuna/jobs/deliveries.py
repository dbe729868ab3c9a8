"""Tables that upsert late, duplicate and corrected deliveries, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lacuna.operators.joins import Lookup
from lacuna.operators.reshape import nan_to_null
from lacuna.schemas import climate, trial
from lacuna.session import run_concurrently
from lacuna.sources.keyed_table import KeyedTable, month_partition
from lacuna.sources.tables import write_table

QUARANTINE = "set_aside"


class ReadingStore:
    """The latest delivered reading per station, split and time, partitioned by month. Upserts replace whole rows."""

    def __init__(self, spark: SparkSession, folder: str):
        variables_ddl = ", ".join(f"{name} double" for name in climate.VARIABLES)
        key_ddl = "station_id bigint, split string, observed_at timestamp_ntz"
        schema = StructType.fromDDL(
            f"{key_ddl}, reading_id bigint, {variables_ddl}, received_at timestamp_ntz"
        )
        merge_keys = [*climate.FEED_LAYOUT.keys, climate.FEED_LAYOUT.time]
        month = month_partition(climate.FEED_LAYOUT.time)
        self.folder = folder
        self.table = KeyedTable(
            spark,
            f"{folder}/readings",
            schema,
            merge_keys,
            climate.ARRIVAL_ORDER,
            month,
        )

    def deliver(self, readings: DataFrame, delivery_name: str) -> None:
        """Upsert readings, quarantining those with a null timestamp under ``delivery_name``."""
        has_timestamp = F.isnotnull(climate.FEED_LAYOUT.time)
        run_concurrently(
            readings.sparkSession,
            lambda: self.table.merge(nan_to_null(readings.filter(has_timestamp))),
            lambda: write_table(
                readings.filter(~has_timestamp),
                f"{self.folder}/{QUARANTINE}",
                delivery_name,
            ),
        )


class ImputedStore:
    """One imputed row per method and customer, partitioned by method.

    Deduplication keeps the row with the highest id, breaking ties by the greatest feature values.
    """

    def __init__(self, methods: DataFrame, folder: str):
        id_fields = StructType.fromDDL(
            "method_id bigint, customer_id bigint, method_name string, imputed_result_id bigint"
        )
        schema = StructType([*id_fields, *trial.RECORD_SCHEMA])
        merge_keys = ["method_id", "customer_id"]
        precedence = ["imputed_result_id", *trial.FEATURES]
        self.folder = folder
        self.methods = Lookup.of(methods)
        self.table = KeyedTable(
            methods.sparkSession,
            f"{folder}/imputed",
            schema,
            merge_keys,
            precedence,
            F.col("method_id"),
        )

    def deliver(self, df: DataFrame, delivery_name: str) -> None:
        """Upsert imputed rows, quarantining those with a null id or an unknown method under ``delivery_name``."""
        enriched_df = self.methods.attach_to(nan_to_null(df), ["method_id"])
        is_valid = (
            F.isnotnull("method_name")
            & F.isnotnull("customer_id")
            & F.isnotnull("imputed_result_id")
        )
        run_concurrently(
            df.sparkSession,
            lambda: self.table.merge(enriched_df.filter(is_valid)),
            lambda: write_table(
                enriched_df.filter(~is_valid),
                f"{self.folder}/{QUARANTINE}",
                delivery_name,
            ),
        )

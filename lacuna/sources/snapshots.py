"""Atomic multi-table publishing and consistent snapshot reads."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lacuna.sources.buckets import (
    BucketWriter,
    BucketLayout,
    Table,
    all_rows,
    read_bucketed,
)
from lacuna.sources.tables import table_path
from lacuna.sources.versions import Version, VersionHistory

_catalog_lock = threading.RLock()


class Snapshot(Mapping[str, DataFrame]):
    """The tables of one committed version, keyed by name and isolated from later commits."""

    def __init__(self, spark: SparkSession, version: Version) -> None:
        self.spark, self.version = spark, version

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, version: int | None = None
    ) -> Snapshot:
        """Open the given version at a location, defaulting to the latest."""
        return cls(spark, VersionHistory(spark, location).open(version))

    @cached_property
    def stored(self) -> dict[str, Table]:
        """The tables with their bucketing preserved, so ``join_on_key`` can join them without a shuffle."""
        return {
            name: self._read(name, **entry)
            for name, entry in self.version.content.items()
        }

    def create_views(self) -> None:
        """Register each table as a temp view, replacing any view of the same name from another snapshot."""
        with _catalog_lock:
            for name, df in self.items():
                df.createOrReplaceTempView(name)

    def query(self, sql: str) -> DataFrame:
        """Run a single query on this snapshot, isolated from concurrent commits. Other statements are rejected."""
        # Only queries parse inside parentheses. Parsing executes nothing, and Spark itself rejects multiple statements.
        self.spark._jsparkSession.sessionState().sqlParser().parsePlan(
            f"({sql.replace(';', ' ')}\n)"
        )
        with _catalog_lock:
            self.create_views()
            return self.spark.sql(sql)

    def __getitem__(self, name: str) -> DataFrame:
        return all_rows(self.stored[name])

    def __iter__(self) -> Iterator[str]:
        return iter(self.version.content)

    def __len__(self) -> int:
        return len(self.version.content)

    def _read(self, name: str, schema: dict, layout: list | None) -> Table:
        spark_schema = StructType.fromJson(schema)
        folder = self.version.folder
        if layout:
            return read_bucketed(
                self.spark, folder, name, spark_schema, BucketLayout(*layout)
            )
        return self.spark.read.schema(spark_schema).parquet(table_path(folder, name))


def publish_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    location: str,
    bucket_by: str | None = None,
    on_written: Callable[[str], None] | None = None,
) -> Snapshot:
    """Atomically replace all tables at a location and register each as a temp view.

    Tables containing the ``bucket_by`` column share a bucket layout. ``on_written`` is called with each table's name
    after it is written but before the commit. It can report progress or raise to abort the load.
    """
    bucketed_tables = {
        name: df for name, df in tables.items() if bucket_by in df.columns
    }
    bucket_writer = (
        BucketWriter.measure(list(bucketed_tables.values()), bucket_by)
        if bucketed_tables
        else None
    )

    def write_snapshot(folder: str) -> dict:
        metadata = {}
        for name, df in tables.items():
            metadata[name] = {
                "schema": df.schema.toNullable().jsonValue(),
                "layout": None,
            }
            if name in bucketed_tables:
                bucket_writer.write(df, folder, name)
                metadata[name]["layout"] = bucket_writer.layout
            else:
                df.write.parquet(table_path(folder, name))
            if on_written:
                on_written(name)
        return metadata

    snapshot = Snapshot(spark, VersionHistory(spark, location).commit(write_snapshot))
    snapshot.create_views()
    return snapshot

"""Tables bucketed and sorted by a shared key, so joins and aggregations on that key avoid a shuffle.

Each bucket is read by a single task, so a skewed key that exceeds the target bucket size would stall downstream
queries. Rows with these *hot* keys are stored separately as unbucketed, splittable files, using the same set of hot
keys for every table. The bucketed and hot parts have disjoint keys, so tables can be joined part by part.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lacuna.functions.columns import column, quote_identifier
from lacuna.session import run_concurrently
from lacuna.sources.files import to_absolute_path
from lacuna.sources.tables import table_path
from lacuna.sources.workspace import materialize

BUCKET_ROWS_SETTING = "spark.lacuna.bucketRows"
BUCKET_ROWS = 4_000_000
MAX_BUCKETS = 1 << 16


class BucketLayout(NamedTuple):
    """The bucket key and count shared by co-bucketed tables, and whether hot keys are stored separately."""

    key: str
    buckets: int
    has_hot_keys: bool


@dataclass(frozen=True)
class BucketedTable:
    """A table's bucketed part and optional hot-key part. Tables in the same ``folder`` partition keys identically."""

    parts: Sequence[DataFrame]
    folder: str
    key: str

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> BucketedTable:
        """Apply ``func`` to each part. It must treat keys independently, e.g. a filter, projection or per-key sum."""
        return replace(self, parts=[func(part) for part in self.parts])


Table = DataFrame | BucketedTable


def all_rows(table: Table) -> DataFrame:
    """Return the table as one DataFrame. Spark can use its bucketing only if there is no hot-key part."""
    return (
        reduce(lambda acc, part: acc.union(part), table.parts)
        if isinstance(table, BucketedTable)
        else table
    )


def combine_bucketed_tables(
    combine: Callable[[Sequence[DataFrame]], DataFrame],
    tables: Sequence[Table],
    key: str,
) -> DataFrame:
    """Apply ``combine`` to corresponding parts if the tables are co-bucketed by ``key``, otherwise to the full tables."""
    if all(
        isinstance(table, BucketedTable)
        and (table.folder, table.key) == (tables[0].folder, key)
        for table in tables
    ):
        return all_rows(
            replace(
                tables[0],
                parts=list(map(combine, zip(*(table.parts for table in tables)))),
            )
        )
    return combine(list(map(all_rows, tables)))


@dataclass(frozen=True)
class BucketWriter:
    """Writes tables with a shared layout. Each table has fewer ``hot_keys`` than buckets, so they are broadcast."""

    layout: BucketLayout
    hot_keys: DataFrame | None = None

    @classmethod
    def measure(cls, tables: Sequence[DataFrame], key: str) -> BucketWriter:
        """Create a writer by choosing a bucket count and detecting hot keys.

        Targets ``spark.lacuna.bucketRows`` rows per bucket for the largest table, with at least one bucket per core.
        """
        spark = tables[0].sparkSession
        max_rows = max(run_concurrently(spark, *(table.count for table in tables)))
        rows_per_bucket = max(
            int(spark.conf.get(BUCKET_ROWS_SETTING, str(BUCKET_ROWS))),
            math.ceil(max_rows / MAX_BUCKETS),
        )
        num_buckets = min(
            max(
                math.ceil(max_rows / rows_per_bucket),
                spark.sparkContext.defaultParallelism,
            ),
            MAX_BUCKETS,
        )
        if max_rows <= rows_per_bucket:
            return cls(BucketLayout(key, num_buckets, False))
        key_counts = reduce(
            DataFrame.unionByName,
            (table.groupBy(column(key).alias("_hot")).count() for table in tables),
        )
        hot_keys = materialize(
            key_counts.filter(F.col("count") > rows_per_bucket)
            .select("_hot")
            .distinct()
        )
        return cls(BucketLayout(key, num_buckets, not hot_keys.isEmpty()), hot_keys)

    def write(self, df: DataFrame, folder: str, name: str) -> None:
        """Write a new table with one sorted file per bucket."""
        key, num_buckets, has_hot_keys = self.layout
        if has_hot_keys:
            hot_keys = F.broadcast(self.hot_keys)
            is_hot = column(key).eqNullSafe(F.col("_hot"))
            df.join(hot_keys, is_hot, "left_semi").write.parquet(
                _hot_path(folder, name)
            )
            df = df.join(hot_keys, is_hot, "left_anti")
        path = to_absolute_path(df.sparkSession, table_path(folder, name))
        writer = (
            df.repartition(num_buckets, column(key))
            .write.bucketBy(num_buckets, key)
            .sortBy(key)
        )
        writer.saveAsTable(_catalog_name(path), format="parquet", path=path)


def read_bucketed(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType,
    layout: BucketLayout,
) -> BucketedTable:
    """Read a bucketed table, registering it in the session catalog because Spark needs a catalog to use bucketing."""
    path = to_absolute_path(spark, table_path(folder, name))
    key = quote_identifier(layout.key)
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_catalog_name(path)} ({schema.toDDL()}) USING parquet "
        f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {layout.buckets} BUCKETS LOCATION '{escaped_path}'"
    )
    hot_parts = (
        [spark.read.schema(schema).parquet(_hot_path(folder, name))]
        if layout.has_hot_keys
        else []
    )
    return BucketedTable(
        [spark.table(_catalog_name(path)), *hot_parts], folder, layout.key
    )


def _hot_path(folder: str, name: str) -> str:
    return table_path(folder, f"{name}.hot")


def _catalog_name(path: str) -> str:
    return f"lacuna_{hashlib.sha256(path.encode()).hexdigest()[:32]}"

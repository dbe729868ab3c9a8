"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from lacuna.functions.columns import column
from lacuna.sources.workspace import materialize

BROADCAST_BYTES_SETTING = "spark.lacuna.broadcastBytes"
BROADCAST_BYTES = 32 << 20
MAX_HOT_KEYS = 1_000
SALT_BUCKETS = 256


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with at most one row per join key."""

    table: DataFrame
    whole: Lookup | None = None

    @classmethod
    def of(cls, table: DataFrame) -> Lookup:
        return cls(materialize(table))

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> Lookup:
        """Return a filtered or projected lookup, which skips its size check if the parent can be broadcast."""
        return Lookup(transform(self.table), whole=self)

    @cached_property
    def small(self) -> bool:
        """Whether the table's JSON-serialized size is within ``spark.lacuna.broadcastBytes``."""
        if self.whole and self.whole.small:
            return True
        size_bytes = (
            self.table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
            or 0
        )
        return size_bytes <= int(
            self.table.sparkSession.conf.get(
                BROADCAST_BYTES_SETTING, str(BROADCAST_BYTES)
            )
        )

    def attach_to(
        self,
        df: DataFrame,
        on: Sequence[str],
        how: str = "left",
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Join to ``df`` with a broadcast join if the lookup is small, otherwise a shuffle join with salted hot keys.

        A stream's keys cannot be counted in advance, so pass a representative batch as ``like`` to identify hot keys.
        """
        if not on:
            return join_null_safe(df, self.table, on, how)
        if self.small:
            return join_null_safe(df, F.broadcast(self.table), on, how)
        key_counts = (
            (df if like is None else like).groupBy(*on).agg(F.count("*").alias("_rows"))
        )
        hot_keys = F.broadcast(
            materialize(key_counts.orderBy(F.desc("_rows")).limit(MAX_HOT_KEYS))
        )
        num_salts = F.least(F.coalesce("_rows", F.lit(1)), F.lit(SALT_BUCKETS))
        salted_df = join_null_safe(
            df.withColumn("_salt", _row_salt(df)), hot_keys, on, "left"
        )
        salted_df = salted_df.withColumn("_salt", F.pmod("_salt", num_salts))
        replicated_df = join_null_safe(self.table, hot_keys, on, "left")
        replicated_df = replicated_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return join_null_safe(
            salted_df.drop("_rows"), replicated_df.drop("_rows"), [*on, "_salt"], how
        ).drop("_salt")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with at most one row per key; see :class:`Lookup`."""
    return Lookup.of(lookup_df).attach_to(df, on, how)


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join on grouping keys, so that null keys match each other.

    Without keys there is only one group, so ``right`` has at most one row, which becomes a scalar subquery.
    """
    if not on:
        joined_df = left.withColumn("_only", right.select(F.struct("*")).scalar())
        result_df = (
            joined_df if how == "left" else joined_df.filter(F.isnotnull("_only"))
        )
        return result_df.select("*", "_only.*").drop("_only")
    right_aliases = {name: f"_right_{position}" for position, name in enumerate(on)}
    condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def _row_salt(df: DataFrame) -> Column:
    """Return a salt that is stable across task retries. It includes the partition ID to distribute duplicate rows."""
    atomic_cols = [
        column(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    ]
    return F.xxhash64(F.spark_partition_id(), *atomic_cols)

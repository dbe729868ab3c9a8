"""Split groups that are too large for one task into tiles, so that every pair of rows in a group shares a tile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def find_oversized_groups(
    df: DataFrame, group_col: str, weight: Column, max_rows: int, max_weight: int
) -> DataFrame:
    """Return the groups that exceed either limit.

    ``members`` is the row count, and ``parts`` is the number of parts needed for two of them to fit in one task.
    """
    row_count = F.count("*")
    n_parts = F.ceil(2 * F.greatest(row_count / max_rows, F.sum(weight) / max_weight))
    group_sizes = df.groupBy(group_col).agg(
        row_count.alias("members"), F.least(n_parts, row_count).alias("parts")
    )
    return group_sizes.filter(F.col("parts") > 2)


def tiled(
    df: DataFrame,
    group_col: str,
    id_col: str,
    resolved: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Hash each row to an ``own_part`` and replicate it to one ``tile`` per ``other_part``.

    A null ``parts`` defaults to 1, so a group within the limits stays a single tile. ``resolved`` holds a predicate
    for rows that need not be compared with each other, and their fraction of the group. These rows are hashed to
    separate parts, which are never paired with each other.
    """
    (is_resolved, fraction), n_parts = resolved or (F.lit(False), F.lit(0)), F.coalesce(
        "parts", F.lit(1)
    )
    pending_parts = F.ceil(n_parts * (1 - fraction))
    resolved_parts = F.ceil(n_parts * fraction)
    row_hash = F.xxhash64(group_col, id_col)
    own_part = F.when(
        is_resolved, pending_parts + F.pmod(row_hash, resolved_parts)
    ).otherwise(F.pmod(row_hash, pending_parts))
    n_replicas = F.when(is_resolved, pending_parts).otherwise(
        pending_parts + resolved_parts
    )
    other_part = F.explode(F.when(n_replicas > 0, F.sequence(F.lit(0), n_replicas - 1)))
    pair = F.least("own_part", "other_part"), F.greatest("own_part", "other_part")
    return df.withColumns({"own_part": own_part, "other_part": other_part}).withColumn(
        "tile", F.xxhash64(group_col, *pair)
    )

"""Exact quantiles and equal-frequency bins, for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task. This module instead counts large groups
by range slice, and only shuffles and sorts the slices that contain a target rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lacuna.operators.joins import join_null_safe
from lacuna.operators.reshape import unpivot_numeric
from lacuna.operators.slicing import SLICE, slice_values
from lacuna.sources.workspace import materialize

DEFAULT_RANK_ERROR = 0.001
SEARCH_REFINEMENT = 32


def rank_distinct_values(
    df: DataFrame, value: str, by: Sequence[str], predicate: Column
) -> DataFrame:
    """Return matching distinct values per group with their ``count``, the rows ``before`` them and group size ``n``.

    ``predicate`` uses those three columns and the group keys to test whether a rank range contains a target rank.
    """
    slices = slice_values(
        df.select(*by, value).filter(F.isnotnull(value)),
        by,
        value,
        finer=SEARCH_REFINEMENT,
    )
    rows = slices.rows
    cumulative_window = slices.window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offset = F.sum("count").over(cumulative_window) - F.col("count")
    n = F.sum("count").over(
        slices.window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    if slices.cut:
        slice_ranges = slices.slice_totals({"count": F.lit(1)}).withColumns(
            {
                "before": slices.sum_before("count"),
                "n": F.sum("count").over(Window.partitionBy(*by)),
            }
        )
        rows = join_null_safe(
            rows,
            F.broadcast(slice_ranges.filter(predicate).drop("count")),
            slices.keys,
            "left",
        )
        rows = rows.filter(F.isnull(SLICE) | F.isnotnull("n"))
        offset = offset + F.zeroifnull("before")
        n = F.coalesce("n", n)
    return (
        rows.groupBy(*rows.columns)
        .count()
        .withColumns({"before": offset, "n": n})
        .filter(predicate)
        .drop(SLICE)
    )


def contains_rank(rank: Column) -> Column:
    """Build a :func:`rank_distinct_values` predicate that tests whether a rank range contains the 0-based ``rank``."""
    return (F.col("before") <= rank) & (rank < F.col("before") + F.col("count"))


def quantiles(df: DataFrame, value: str, by: Sequence[str], parts: int) -> DataFrame:
    """Return ``n`` and the linearly interpolated ``quantiles`` at 0, 1 / parts, ..., 1 for each group with values.

    Positions are integer multiples of 1 / parts, so a quantile that falls on a value equals that value exactly.
    """
    # Quantile k is at position k * (n - 1) / parts and depends on the values less than one rank away from it.
    min_k = F.expr(f"if(before = 0, 0, (before - 1) * {parts} div (n - 1) + 1)")
    max_k = F.expr(
        f"if(before + count = n, {parts}, ((before + count) * {parts} - 1) div (n - 1))"
    )
    bounds_df = rank_distinct_values(df, value, by, min_k <= max_k).withColumn(
        "k", F.explode(F.sequence(min_k, max_k))
    )

    def interpolate(k: int) -> Column:
        bound = F.when(F.col("k") == k, F.col(value))
        return F.min(bound) + (F.max(bound) - F.min(bound)) * F.expr(
            f"(n - 1) * {k} % {parts} / {parts}"
        )

    return bounds_df.groupBy(*by, "n").agg(
        F.array(*map(interpolate, range(parts + 1))).alias("quantiles")
    )


def medians(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Return the exact ``median`` of each group with values, averaging the middle two for an even count."""
    middle_df = rank_distinct_values(
        df,
        value,
        by,
        contains_rank(F.expr("(n - 1) div 2")) | contains_rank(F.expr("n div 2")),
    )
    return middle_df.groupBy(*by).agg(
        (F.min(value) / 2 + F.max(value) / 2).alias("median")
    )


def sketch_accuracy(rank_error: float) -> int:
    """Return the ``accuracy`` for ``percentile_approx``, with a margin for the error added by merging sketches."""
    return int(4 / rank_error)


def quantile_bins(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = (), bins: int = 5
) -> DataFrame:
    """Return one row per observed value with its equal-frequency ``bin``, ``lower_edge`` and ``upper_edge``.

    Bins are 0-based and include their upper edge; bin 0 also includes the minimum. Edges are deduplicated, so
    there may be fewer bins than requested, and a constant column has a single bin.
    """
    long_df = unpivot_numeric(df, columns, id_cols).filter(F.isnotnull("value"))
    quantiles_df = quantiles(long_df, "value", ["feature"], bins)
    edges_per_column = materialize(
        quantiles_df.select("feature", F.array_distinct("quantiles").alias("edges"))
    )
    binned_df = long_df.join(F.broadcast(edges_per_column), "feature").withColumn(
        "bin", _bin_of_value(bins)
    )
    return binned_df.select("feature", *id_cols, "value", "bin", *_edges_of_bin())


def approximate_bin_counts(
    df: DataFrame,
    columns: Sequence[str],
    bins: int = 5,
    rank_error: float = DEFAULT_RANK_ERROR,
) -> DataFrame:
    """Count values per column and approximate quantile bin, in two scans that shuffle only sketches and counts.

    Inner edges may be off by ``rank_error`` in rank. The outer edges and ``value_count`` are exact.
    """
    long_df = unpivot_numeric(df, columns).filter(F.isnotnull("value"))
    inner_edges = F.percentile_approx(
        "value", [i / bins for i in range(1, bins)], sketch_accuracy(rank_error)
    )
    all_edges = F.concat(
        F.array(F.min("value")), F.sort_array(inner_edges), F.array(F.max("value"))
    )
    # Adding 0.0 normalizes -0.0 to 0.0; array_distinct would otherwise treat them as different values.
    distinct_edges = F.array_distinct(F.transform(all_edges, lambda edge: edge + 0.0))
    edges_per_column = long_df.groupBy("feature").agg(distinct_edges.alias("edges"))
    binned_df = long_df.join(F.broadcast(edges_per_column), "feature").withColumn(
        "bin", _bin_of_value(bins)
    )
    return binned_df.groupBy("feature", "bin", *_edges_of_bin()).agg(
        F.count("*").alias("value_count")
    )


def _bin_of_value(bins: int) -> Column:
    exceeds_edge = [
        F.when(F.get("edges", i) < F.col("value"), 1).otherwise(0)
        for i in range(1, bins)
    ]
    return sum(exceeds_edge, F.lit(0))


def _edges_of_bin() -> list[Column]:
    lower = F.get("edges", "bin")
    upper = F.get("edges", F.col("bin") + 1)
    return [lower.alias("lower_edge"), F.coalesce(upper, lower).alias("upper_edge")]

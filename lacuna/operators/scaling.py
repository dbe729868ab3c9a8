"""Z-score standardization: fit statistics on one DataFrame, then apply or invert the scaling on any other."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.functions.columns import as_number, column
from lacuna.functions.statistics import is_non_constant
from lacuna.operators.joins import join_lookup


def fit_scaling(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group with ``<column>_mean`` and ``<column>_scale``.

    The scale is the population standard deviation, or 1 for a constant column. Both are null if there are no values.
    """
    agg_exprs = []
    for name in columns:
        value = as_number(df, name)
        mean = F.when(is_non_constant(value), F.avg(value)).otherwise(F.min(value))
        scale = F.when(is_non_constant(value), F.stddev_pop(value)).when(
            F.count(value) > 0, 1.0
        )
        agg_exprs += [mean.alias(f"{name}_mean"), scale.alias(f"{name}_scale")]
    return df.groupBy(*by).agg(*agg_exprs)


def standardize(
    df: DataFrame, columns: Sequence[str], stats_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Replace the columns with their z-scores. Missing values and values in unfitted groups become null."""
    return _rescale(
        df,
        columns,
        stats_df,
        by,
        lambda value, mean, scale: F.try_divide(value - mean, scale),
    )


def unstandardize(
    df: DataFrame, columns: Sequence[str], stats_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Convert z-scores back to the original scale."""
    return _rescale(df, columns, stats_df, by, lambda z, mean, scale: z * scale + mean)


def _rescale(
    df: DataFrame,
    columns: Sequence[str],
    stats_df: DataFrame,
    by: Sequence[str],
    transform: Callable[[Column, Column, Column], Column],
) -> DataFrame:
    lookup_df = stats_df.select(*by, F.struct("*").alias("_scaling"))
    stats = column("_scaling")
    rescaled = {
        name: transform(
            as_number(df, name), stats[f"{name}_mean"], stats[f"{name}_scale"]
        )
        for name in columns
    }
    return join_lookup(df, lookup_df, by).withColumns(rescaled).drop("_scaling")

"""Aggregates that handle constant columns safely, and tail probabilities for significance tests."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_non_constant(value: Column | str) -> Column:
    """Return whether a group has at least two distinct values.

    Checking for zero variance is unreliable: merging partitions can give a constant column a variance near 1e-32.
    """
    return F.min(value) < F.max(value)


def sample_std(value: Column | str) -> Column:
    """Compute the sample standard deviation: exactly 0 for a constant column, null for fewer than two values."""
    return F.when(is_non_constant(value), F.stddev_samp(value)).when(
        F.count(value) > 1, 0.0
    )


def pearson(x: Column | str, y: Column | str) -> Column:
    """Compute the Pearson correlation, or null if either column is constant. Both must be null in the same rows."""
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(is_non_constant(x) & is_non_constant(y), correlation)


def clip(value: Column, low: Column, high: Column) -> Column:
    """Clip ``value`` to the given bounds. Unlike ``greatest`` and ``least``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def normal_two_sided_tail(z: Column) -> Column:
    """Compute the two-sided standard normal tail probability ``P(|Z| > z)``, which is 1 for a negative ``z``."""
    return F.when(z > 0, _call_commons_math("Erf", "erfc", z / math.sqrt(2))).when(
        z <= 0, 1.0
    )


def chi_square_tail(statistic: Column, dof: Column) -> Column:
    """Compute the upper-tail probability of the chi-square distribution."""
    tail = _call_commons_math("Gamma", "regularizedGammaQ", dof / 2, statistic / 2)
    return F.when(dof > 0, F.when(statistic > 0, tail).when(statistic <= 0, 1.0))


def _call_commons_math(class_name: str, method: str, *arguments: Column) -> Column:
    """Call Commons Math, which ships with Spark, so that no Python worker is needed."""
    return F.reflect(
        F.lit(f"org.apache.commons.math3.special.{class_name}"),
        F.lit(method),
        *arguments,
    ).cast("double")

"""Mann-Whitney U and chi-square tests for any number of groups in a single query plan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.functions.statistics import chi_square_tail, normal_two_sided_tail
from lacuna.operators.slicing import running_totals, slice_values, with_group_totals
from lacuna.sources.workspace import materialize

CONTINUITY_CORRECTION = 0.5


def mann_whitney(
    df: DataFrame, value_col: str, in_second_sample: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Test whether ``value_col`` differs between rows where ``in_second_sample`` is false and where it is true."""
    return rank_sum_tests(
        df.filter(in_second_sample.isNotNull()),
        value_col,
        {"": in_second_sample},
        by,
        "_division",
    ).drop("_division")


def rank_sum_tests(
    df: DataFrame,
    value_col: str,
    splits: Mapping[str, Column],
    by: Sequence[str],
    label_col: str,
) -> DataFrame:
    """Run Mann-Whitney U tests on one column for several two-sample splits, ranking the values only once.

    Each split is false for the first sample and true for the second. Returns one row per group and split
    (named in ``label_col``) where both samples are non-empty, with the sample counts and means, the first
    sample's ``u_statistic``, and the two-sided ``p_value`` from the normal approximation with tie and
    continuity corrections.
    """
    flag_cols = {label: f"_second_{index}" for index, label in enumerate(splits)}
    count_exprs = {
        "_tied": F.lit(1),
        **{flag: splits[label].cast("int") for label, flag in flag_cols.items()},
    }
    value_counts = slice_values(
        df.dropna(subset=[value_col]), by, value_col
    ).collapse_ties(count_exprs)
    ranked = running_totals(value_counts, {"_through": F.col("_tied")})
    tie_groups = ranked.unpivot(
        [*by, value_col, "_tied", "_through"],
        [F.col(flag).alias(label) for label, flag in flag_cols.items()],
        label_col,
        "_second",
    )

    tie_count = F.col("_tied").cast("double")
    cumulative_count = F.col("_through").cast("double")
    first_count = F.col("_tied") - F.col("_second")
    second_count = F.col("_second")
    sample_stats = tie_groups.groupBy(*by, label_col).agg(
        F.sum(first_count).alias("first_count"),
        F.sum(second_count).alias("second_count"),
        F.try_divide(F.sum(first_count * F.col(value_col)), F.sum(first_count)).alias(
            "first_mean"
        ),
        F.try_divide(F.sum(second_count * F.col(value_col)), F.sum(second_count)).alias(
            "second_mean"
        ),
        F.sum(first_count * (cumulative_count - (tie_count - 1) / 2)).alias(
            "_rank_sum"
        ),
        # Compute n^3 - sum(t^3) as a sum of positive terms to avoid precision loss when most rows share one value.
        F.sum(3 * tie_count * cumulative_count * (cumulative_count - tie_count)).alias(
            "_untied"
        ),
    )

    n1 = F.col("first_count").cast("double")
    n2 = F.col("second_count").cast("double")
    u = F.col("_rank_sum") - n1 * (n1 + 1) / 2
    sigma = F.sqrt(
        F.try_divide(n1 * n2 / 12 * F.col("_untied"), (n1 + n2) * (n1 + n2 - 1))
    )
    z = F.try_divide(F.abs(u - n1 * n2 / 2) - CONTINUITY_CORRECTION, sigma)
    results = sample_stats.filter((n1 > 0) & (n2 > 0)).withColumns(
        {"u_statistic": u, "_z": F.coalesce(z, F.lit(0.0))}
    )
    return results.withColumn("p_value", normal_two_sided_tail(F.col("_z"))).drop(
        "_rank_sum", "_untied", "_z"
    )


def chi_square(df: DataFrame, row: str, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Test two categorical columns for independence, ignoring rows where either is missing."""
    cells = materialize(df.dropna(subset=[row, col]).groupBy(*by, row, col).count())
    for total_col, keys in (
        ("row_total", [*by, row]),
        ("column_total", [*by, col]),
        ("total", by),
    ):
        cells = with_group_totals(cells, keys, {total_col: F.sum("count")})
    return chi_square_of_cells(cells, by)


def chi_square_of_cells(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Run Pearson's test on contingency table cells with ``count``, ``row_total``, ``column_total`` and ``total``.

    Returns ``rows``, ``dof``, ``statistic`` and ``p_value`` for every table of at least 2 x 2, applying Yates'
    correction to 2 x 2 tables only. Empty cells may be omitted: together they contribute their expected
    count, which is the total minus the expected counts of the other cells.
    """
    observed = F.col("count")
    expected = F.col("row_total") / F.col("total") * F.col("column_total")
    # Proportions within a row sum to 1, so summing them over all cells gives the number of rows. Same for columns.
    num_rows, num_cols = (
        F.round(F.sum(observed / F.col(total_col))).cast("bigint")
        for total_col in ("row_total", "column_total")
    )
    empty_cell_term = F.when(
        F.count("*") < num_rows * num_cols, F.sum(observed) - F.sum(expected)
    ).otherwise(0.0)
    table_stats = (
        cells.filter(observed > 0)
        .groupBy(*by)
        .agg(
            F.sum(observed).alias("rows"),
            ((num_rows - 1) * (num_cols - 1)).alias("dof"),
            (F.sum((observed - expected) ** 2 / expected) + empty_cell_term).alias(
                "statistic"
            ),
            F.max(F.abs(observed - expected)).alias("_deviation"),
        )
    )
    # All four cells of a 2 x 2 table have the same absolute deviation, so the correction reduces to a single factor.
    yates_factor = (
        1
        - CONTINUITY_CORRECTION / F.greatest("_deviation", F.lit(CONTINUITY_CORRECTION))
    ) ** 2
    corrected = F.col("statistic") * F.when(F.col("dof") == 1, yates_factor).otherwise(
        1.0
    )
    results = (
        table_stats.filter(F.col("dof") > 0)
        .withColumn("statistic", corrected)
        .drop("_deviation")
    )
    return results.withColumn(
        "p_value", chi_square_tail(F.col("statistic"), F.col("dof"))
    )

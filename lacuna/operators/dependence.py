"""Test whether missingness in one column depends on the others, i.e. the data is not missing completely at random.

Reports are keyed by ``missing_feature``, whose missingness splits the rows, and ``comparison_feature``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.functions.columns import explode_records, split_by_role
from lacuna.operators.joins import join_lookup
from lacuna.operators.missingness import (
    MISSING_LABEL,
    fill_missing_label,
    with_missing_flags,
)
from lacuna.operators.reshape import unpivot_numeric, union_with_label, unpivot_text
from lacuna.operators.significance import chi_square_of_cells, rank_sum_tests
from lacuna.operators.slicing import with_group_totals
from lacuna.sources.workspace import materialize

FEATURE_PAIR_KEY = ["missing_feature", "comparison_feature"]


def observed_vs_missing_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compare each numeric column's mean and ranks between rows where another column is observed vs. missing.

    Pairs are excluded unless both groups have values.
    """
    flagged_df, flags = with_missing_flags(df, columns)
    long_df = unpivot_numeric(
        flagged_df,
        split_by_role(df, columns)[0],
        list(flags.values()),
        "comparison_feature",
    )
    split_conditions = {name: F.col(flag) for name, flag in flags.items()}
    return rank_sum_tests(
        long_df, "value", split_conditions, ["comparison_feature"], "missing_feature"
    ).select(
        *FEATURE_PAIR_KEY,
        F.col("first_mean").alias("observed_mean"),
        F.col("second_mean").alias("missing_mean"),
        (F.col("second_mean") - F.col("first_mean")).alias("mean_difference"),
        "u_statistic",
        F.col("p_value").alias("mann_whitney_p_value"),
    )


def missing_crosstab(
    df: DataFrame, columns: Sequence[str], label: str = MISSING_LABEL
) -> DataFrame:
    """Return ``observed_count`` and ``missing_count`` per feature pair and text category, including zero counts."""
    flagged_df, flags = with_missing_flags(df, columns)
    long_df = unpivot_text(
        flagged_df,
        split_by_role(df, columns)[1],
        list(flags.values()),
        "comparison_feature",
    )
    counts = (
        fill_missing_label(long_df, ["category"], label)
        .groupBy("comparison_feature", "category")
        .agg(
            F.count("*").alias("rows"),
            *(F.count_if(flag).alias(flag) for flag in flags.values()),
        )
    )
    count_cols = [F.col(flag).alias(name) for name, flag in flags.items()]
    pairs = counts.unpivot(
        ["comparison_feature", "category", "rows"],
        count_cols,
        "missing_feature",
        "missing_count",
    )
    return pairs.filter(F.col("missing_feature") != F.col("comparison_feature")).select(
        *FEATURE_PAIR_KEY,
        "category",
        (F.col("rows") - F.col("missing_count")).alias("observed_count"),
        "missing_count",
    )


def category_shares(crosstab: DataFrame) -> DataFrame:
    """Add observed and missing totals to a crosstab, plus each category's shares of them and their difference."""
    totals = {
        "observed_total": F.sum("observed_count"),
        "missing_total": F.sum("missing_count"),
    }
    observed = F.try_divide("observed_count", "observed_total")
    missing = F.try_divide("missing_count", "missing_total")
    return with_group_totals(
        materialize(crosstab), FEATURE_PAIR_KEY, totals
    ).withColumns(
        {
            "observed_share": observed,
            "missing_share": missing,
            "share_difference": missing - observed,
        }
    )


def observed_vs_missing_categorical(
    df: DataFrame, columns: Sequence[str], label: str = MISSING_LABEL
) -> DataFrame:
    """Compare each text column's category shares between rows where another column is observed vs. missing.

    A pair's chi-square p-value is repeated on each of its rows. Pairs with a single status or category are excluded.
    """
    shares = category_shares(missing_crosstab(df, columns, label))
    p_values = _independence_tests(shares).select(
        *FEATURE_PAIR_KEY, F.col("p_value").alias("chi_square_p_value")
    )
    return join_lookup(
        shares.drop("observed_total", "missing_total"),
        p_values,
        FEATURE_PAIR_KEY,
        "inner",
    )


def missingness_tests(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``test``, ``statistic`` and ``p_value`` for each ordered pair of columns of any type."""
    mann_whitney_df = observed_vs_missing_numeric(df, columns).withColumnsRenamed(
        {"u_statistic": "statistic", "mann_whitney_p_value": "p_value"}
    )
    chi_square_df = _independence_tests(category_shares(missing_crosstab(df, columns)))
    results_df = union_with_label(
        {"mann_whitney": mann_whitney_df, "chi_square": chi_square_df}, "test"
    )
    return results_df.select(*FEATURE_PAIR_KEY, "test", "statistic", "p_value")


def _independence_tests(shares: DataFrame) -> DataFrame:
    def build_cell(status: str) -> dict[str, Column]:
        return {
            "count": F.col(f"{status}_count"),
            "row_total": F.col(f"{status}_total"),
        }

    contingency_df = shares.select(
        *FEATURE_PAIR_KEY,
        (F.col("observed_count") + F.col("missing_count")).alias("column_total"),
        (F.col("observed_total") + F.col("missing_total")).alias("total"),
        explode_records([build_cell("observed"), build_cell("missing")]),
    )
    return chi_square_of_cells(contingency_df, FEATURE_PAIR_KEY)

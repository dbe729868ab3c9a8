"""Report sorting and top-N selection, overall or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lacuna.functions.columns import column


def report_order(keys: Sequence[str], descending: Sequence[str] = ()) -> list[Column]:
    """Build sort expressions for ``keys`` with nulls last, ascending unless listed in ``descending``."""
    return [
        (F.desc_nulls_last if key in descending else F.asc_nulls_last)(column(key))
        for key in keys
    ]


def sort_report(
    df: DataFrame, keys: Sequence[str], descending: Sequence[str] = ()
) -> DataFrame:
    """Sort the rows by :func:`report_order`."""
    return df.orderBy(*report_order(keys, descending))


def rank_report(
    df: DataFrame, order_by: Sequence[str | Column], rank_col: str = "position"
) -> DataFrame:
    """Add a 1-based row number. Only for reports whose size does not grow with the data, e.g. one row per method."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def first_rows(df: DataFrame, order_by: Sequence[str], n: int = 20) -> DataFrame:
    """Return the first ``n`` rows in ascending order, nulls first. Each task keeps ``n``, avoiding a global sort."""
    return df.orderBy(*map(column, order_by)).limit(n)


def first_per_group(
    df: DataFrame,
    by: Sequence[str | Column],
    order_by: Sequence[str | Column],
    n: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col`` if given.

    For ``n`` up to 1,000, Spark limits each group before the shuffle, so a skewed group shuffles ``n`` rows per task.
    """
    ranked_df = df.withColumn(
        rank_col or "_rank",
        F.row_number().over(Window.partitionBy(*by).orderBy(*order_by)),
    )
    return ranked_df.filter(F.col(rank_col or "_rank") <= n).drop("_rank")

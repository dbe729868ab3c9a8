"""Normalize a flat table into keyed entity tables and join them back together."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.functions.columns import column
from lacuna.operators.ordering import first_rows
from lacuna.sources.buckets import Table, combine_bucketed_tables
from lacuna.sources.workspace import materialize


def normalize_entities(
    df: DataFrame, key: str, tables: Mapping[str, Sequence[str]]
) -> dict[str, DataFrame]:
    """Select the listed columns for each entry in ``tables``. Columns not in ``df`` are keys copied from ``key``.

    Rows are not deduplicated: every row remains a separate entity.
    """
    return {
        table: df.select(
            *(
                column(name if name in df.columns else key).alias(name)
                for name in columns
            )
        )
        for table, columns in tables.items()
    }


def join_on_key(tables: Sequence[Table], key: str) -> DataFrame:
    """Inner join tables on a shared key. Duplicate keys fan out and null keys never match.

    Tables that are co-bucketed on the join key are joined without a shuffle.
    """
    return combine_bucketed_tables(
        lambda dfs: reduce(lambda left, right: left.join(right, key), dfs), tables, key
    )


def join_first_n(tables: Sequence[Table], key: str, n: int = 20) -> DataFrame:
    """Return the first ``n`` rows of :func:`join_on_key`, ordered by all columns from left to right, nulls first.

    Avoids computing the full join, which grows quadratically with duplicate keys. Only the ``n`` lowest keys
    common to all tables are needed, and only the first ``n`` rows with those keys from each table.
    """

    def join_top_rows(dfs: Sequence[DataFrame]) -> DataFrame:
        common_keys = join_on_key([df.select(key).distinct() for df in dfs], key)
        lowest_keys = F.broadcast(materialize(first_rows(common_keys, [key], n)))
        filtered_dfs = [df.join(lowest_keys, key, "left_semi") for df in dfs]
        first_df, *other_dfs = (first_rows(df, df.columns, n) for df in filtered_dfs)
        return join_on_key([first_df, *map(F.broadcast, other_dfs)], key)

    joined_df = combine_bucketed_tables(join_top_rows, tables, key)
    return first_rows(joined_df, joined_df.columns, n)

"""Projections between wide and long format. Long format replaces a loop over columns with a grouping key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.functions.columns import as_number, column, present, get_feature_role
from lacuna.sources.tables import create_literal_table


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace every NaN with null."""
    return df.select(*(present(df, name).alias(name) for name in df.columns))


def select_by_role(df: DataFrame, role: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Select the columns with the given feature role, in schema order."""
    names = [
        field.name
        for field in df.schema
        if get_feature_role(field.dataType) == role and field.name not in exclude
    ]
    return df.select(*map(column, names))


def filter_report(
    df: DataFrame, condition: Column, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Filter rows by ``condition``, then select and rename columns using ``column_mapping`` (old name to new)."""
    return df.filter(condition).select(
        *(column(old).alias(new) for old, new in column_mapping.items())
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by column name, with each one's label in a leading column. Missing columns are null."""
    labelled_dfs = [
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labelled_dfs,
    )


def with_all_pairs(
    report_df: DataFrame,
    pairs: Sequence[tuple[str, str]],
    key_cols: Sequence[str] = ("feature_1", "feature_2"),
) -> DataFrame:
    """Reindex a report to exactly the given column pairs. Pairs absent from the report get null metrics."""
    pairs_df = create_literal_table(
        report_df.sparkSession, pairs, f"{key_cols[0]} string, {key_cols[1]} string"
    )
    return pairs_df.join(report_df, list(key_cols), "left")


def unpivot_numeric(
    df: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str] = (),
    var_col: str = "feature",
) -> DataFrame:
    """Unpivot numeric columns to long format: ``id_cols``, the column name, and ``value`` (null if missing)."""
    return _unpivot(
        df,
        {name: as_number(df, name) for name in columns},
        id_cols,
        var_col,
        "value",
        "double",
    )


def unpivot_text(
    df: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str] = (),
    var_col: str = "feature",
) -> DataFrame:
    """Unpivot text columns to long format: ``id_cols``, the column name, and ``category``."""
    return _unpivot(
        df,
        {name: column(name) for name in columns},
        id_cols,
        var_col,
        "category",
        "string",
    )


def _unpivot(
    df: DataFrame,
    exprs: Mapping[str, Column],
    id_cols: Sequence[str],
    var_col: str,
    value_col: str,
    value_type: str,
) -> DataFrame:
    if not exprs:
        return df.limit(0).select(
            *id_cols,
            F.lit("").alias(var_col),
            F.lit(None).cast(value_type).alias(value_col),
        )
    # Positional aliases avoid name collisions when an unpivoted column is also an ID column or is named "value".
    wide_df = df.select(
        *id_cols,
        *(
            expr.alias(f"_cell_{position}")
            for position, expr in enumerate(exprs.values())
        ),
    )
    unpivot_cols = [
        F.col(f"_cell_{position}").alias(name) for position, name in enumerate(exprs)
    ]
    return wide_df.unpivot(list(id_cols), unpivot_cols, var_col, value_col)

"""Constant-value imputation: the median for numeric columns and the mode for text columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.functions.columns import as_number, column, is_missing, split_by_role
from lacuna.operators.joins import Lookup
from lacuna.operators.quantiles import DEFAULT_RANK_ERROR, medians, sketch_accuracy
from lacuna.operators.reshape import unpivot_numeric, unpivot_text

FILLED_CELLS = "filled_cells"
FILLS = "_fills"


def modes(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Return each group's most frequent non-null value as ``mode``, breaking ties by the lowest value.

    Spark's built-in ``mode`` would hold all distinct values of a group in one task.
    """
    counts = df.filter(F.isnotnull(value_col)).groupBy(*by, value_col).count()
    return counts.groupBy(*by).agg(
        F.min(F.struct(-F.col("count"), value_col))[value_col].alias("mode")
    )


def medians_and_modes(
    numeric_df: DataFrame, text_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return each group's median as ``number`` or its mode as ``text``, given long-format inputs."""
    median_df = medians(numeric_df, "value", by).withColumnRenamed("median", "number")
    return median_df.unionByName(
        modes(text_df, "category", by).withColumnRenamed("mode", "text"),
        allowMissingColumns=True,
    )


def fit_fill_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group with each column's exact median or mode under its name, or null if it has no values."""
    numeric, categorical = split_by_role(df, columns)
    fills_df = medians_and_modes(
        unpivot_numeric(df, numeric, by),
        unpivot_text(df, categorical, by),
        [*by, "feature"],
    )
    return fills_df.groupBy(*by).agg(
        *cells_to_columns(columns, numeric, F.col("number"), F.col("text"))
    )


def fit_approximate_medians(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    rank_error: float = DEFAULT_RANK_ERROR,
) -> DataFrame:
    """Approximate :func:`fit_fill_values` for numeric columns in one scan, within ``rank_error`` of the median rank."""
    accuracy = sketch_accuracy(rank_error)
    median_exprs = [
        F.percentile_approx(as_number(df, name), 0.5, accuracy).alias(name)
        for name in columns
    ]
    return df.groupBy(*by).agg(*median_exprs)


def apply_fill_values(
    df: DataFrame,
    fills_df: DataFrame,
    by: Sequence[str] = (),
    like: DataFrame | None = None,
) -> DataFrame:
    """Impute missing values in ``df`` with each group's fill values; see :func:`fill_from_struct`.

    If ``df`` is streaming, pass a representative batch DataFrame as ``like`` to identify the hot keys to salt.
    """
    lookup = Lookup.of(fills_df.select(*by, F.struct("*").alias(FILLS)))
    return fill_from_struct(
        lookup.attach_to(df, by, like=like),
        [name for name in fills_df.columns if name not in by],
    )


def fill_from_struct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute missing values from the matching fields of the ``_fills`` struct and count them in ``filled_cells``.

    Observed values are unchanged, except that numeric columns are cast to double.
    """
    numeric, _ = split_by_role(df, columns)
    imputed_cols, filled_count = {}, F.lit(0)
    for name in columns:
        fill_value = F.col(FILLS)[name]
        imputed_cols[name] = F.coalesce(
            as_number(df, name) if name in numeric else column(name), fill_value
        )
        filled_count += (is_missing(df, name) & fill_value.isNotNull()).cast("int")
    return df.withColumns({**imputed_cols, FILLED_CELLS: filled_count}).drop(FILLS)


def cells_to_columns(
    columns: Sequence[str], numeric: Sequence[str], number: Column, text: Column
) -> list[Column]:
    """Build aggregate expressions that pivot a group's rows, one per ``feature``, into one column per feature."""
    values = {name: number if name in numeric else text for name in columns}
    return [
        F.max(F.when(F.col("feature") == name, value)).alias(name)
        for name, value in values.items()
    ]

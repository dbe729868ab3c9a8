"""Missing-value indicators, counts, profiles, and missingness correlations between columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.functions.columns import (
    column,
    is_missing,
    quote_identifier,
    get_feature_role,
)
from lacuna.operators.reshape import with_all_pairs
from lacuna.operators.wide_correlation import WIDE_COLUMNS, wide_correlations

INDICATOR_PREFIX = "is_missing_"
MISSING_LABEL = "Missing"
KEY_ROLE = "key"


def missing_indicators(
    df: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str] = (),
    prefix: str = INDICATOR_PREFIX,
) -> DataFrame:
    """Return ``id_cols`` followed by one 0/1 missing indicator per column."""
    flags = [is_missing(df, name).cast("int").alias(prefix + name) for name in columns]
    return df.select(*map(column, id_cols), *flags)


def with_missing_flags(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Return ``df`` with a boolean missing flag per column, and each column's flag name, which needs no quoting."""
    flags = {name: f"_gap_{position}" for position, name in enumerate(columns)}
    return (
        df.withColumns({flag: is_missing(df, name) for name, flag in flags.items()}),
        flags,
    )


def split_by_missing(df: DataFrame, name: str, status_col: str = "status") -> DataFrame:
    """Label each row ``observed`` or ``missing`` based on the given column."""
    return df.withColumn(
        status_col, F.when(is_missing(df, name), "missing").otherwise("observed")
    )


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any of the given columns."""
    return df.dropna(subset=[quote_identifier(name) for name in columns])


def fill_missing_label(
    df: DataFrame, columns: Sequence[str], label: str = MISSING_LABEL
) -> DataFrame:
    """Replace nulls in text columns with ``label``. They merge with any existing category of the same name."""
    return df.withColumns(
        {name: F.coalesce(column(name), F.lit(label)) for name in columns}
    )


def missingness_labels(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str | Column] = ()
) -> DataFrame:
    """Unpivot to ``id_cols``, the column name as ``missing_feature``, and ``label`` (1 if missing, otherwise 0)."""
    labels = _map_by_name(
        columns, [is_missing(df, name).cast("int") for name in columns], "int"
    )
    return df.select(*id_cols, F.explode(labels).alias("missing_feature", "label"))


def missing_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``rows``, ``missing_count`` and ``missing_percent`` per group and feature. Supports streaming input."""
    counts = _count_missing(df, columns, by).select(
        *by, "rows", F.explode("gaps").alias("feature", "missing_count")
    )
    return counts.select(*by, "feature", "rows", "missing_count", _missing_percent())


def missing_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each feature's missing count and percent, with its ``position`` by descending count, then by name."""
    ranking = F.sort_array(
        F.transform(
            F.map_entries("gaps"), lambda kv: F.struct(-kv["value"], kv.alias("gap"))
        )
    )
    ranked_df = _count_missing(df, columns).select(
        "rows", F.posexplode(ranking["gap"]).alias("index", "gap")
    )
    return ranked_df.withColumn("missing_count", F.col("gap.value")).select(
        F.col("gap.key").alias("feature"),
        "missing_count",
        _missing_percent(),
        (F.col("index") + 1).alias("position"),
    )


def incomplete_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the columns with at least one missing value, in the given order."""
    missing_by_column = _count_missing(df, columns).first()["gaps"]
    return [name for name in columns if missing_by_column[name]]


def columns_with_values(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the columns with at least one observed value, in the given order."""
    row_count, missing_by_column = _count_missing(df, columns).first()
    return [name for name in columns if missing_by_column[name] < row_count]


def table_profile(df: DataFrame) -> DataFrame:
    """Return a single row with the table's row, column and missing cell counts."""
    return _count_missing(df, df.columns).select(*_table_stats())


def column_profile(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return each column's position, role and missing count, along with the :func:`table_profile` statistics."""
    roles = F.lit(
        [
            KEY_ROLE if field.name in keys else get_feature_role(field.dataType)
            for field in df.schema
        ]
    )
    exploded_counts = F.posexplode("gaps").alias(
        "index", "column_name", "missing_count"
    )
    profile_df = _count_missing(df, df.columns).select("*", exploded_counts)
    return profile_df.select(
        "column_name",
        (F.col("index") + 1).alias("position"),
        F.get(roles, "index").alias("role"),
        "missing_count",
        (F.col("missing_count") > 0).alias("incomplete"),
        *_table_stats(),
    )


def missing_pair_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the ``rows`` with each observed/missing combination for every ordered pair of columns.

    Rows are pre-aggregated by missingness pattern, so column pairs are generated only once per pattern.
    """
    pattern = F.array(*(is_missing(df, name) for name in columns)).alias("pattern")
    flags = F.map_from_arrays(F.lit(list(columns)), "pattern")
    pattern_counts = df.groupBy(pattern).count()
    pairs = pattern_counts.select(
        "*", F.explode(flags).alias("feature_1", "missing_1")
    ).select("*", F.explode(flags).alias("feature_2", "missing_2"))
    return pairs.groupBy("feature_1", "feature_2", "missing_1", "missing_2").agg(
        F.sum("count").alias("rows")
    )


def missingness_correlation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the Pearson correlation of the missing flags for every ordered pair, or null if a flag is constant.

    Wide tables use :func:`wide_correlations` because nearly every row has a unique missingness pattern.
    """
    if len(columns) >= WIDE_COLUMNS:
        mask_df = df.select(
            *(F.when(~is_missing(df, name), 0).alias(name) for name in columns)
        )
        corr_df = wide_correlations(mask_df, columns, diagonal=True)
        pairs = F.array_distinct(
            F.array(
                F.array("feature_1", "feature_2"), F.array("feature_2", "feature_1")
            )
        )
        symmetric_df = corr_df.select(
            F.explode(pairs).alias("pair"),
            F.col("missingness_correlation").alias("correlation"),
        )
        return symmetric_df.selectExpr(
            "pair[0] AS feature_1", "pair[1] AS feature_2", "correlation"
        )

    def count(missing_1: bool, missing_2: bool) -> Column:
        is_match = (F.col("missing_1") == missing_1) & (F.col("missing_2") == missing_2)
        return F.sum(F.when(is_match, F.col("rows")).otherwise(0)).cast("double")

    both = count(True, True)
    neither = count(False, False)
    only_1 = count(True, False)
    only_2 = count(False, True)
    marginal_product = ((both + only_1) * (neither + only_2)) * (
        (both + only_2) * (neither + only_1)
    )
    correlation = F.try_divide(
        both * neither - only_1 * only_2, F.sqrt(marginal_product)
    )
    corr_df = (
        missing_pair_counts(df, columns)
        .groupBy("feature_1", "feature_2")
        .agg(correlation.alias("correlation"))
    )
    return with_all_pairs(
        corr_df, [(first, second) for first in columns for second in columns]
    )


def _count_missing(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    missing_by_column = _map_by_name(
        columns, [F.count_if(is_missing(df, name)) for name in columns], "bigint"
    )
    return df.groupBy(*by).agg(
        F.count("*").alias("rows"), missing_by_column.alias("gaps")
    )


def _map_by_name(
    names: Sequence[str], values: Sequence[Column], value_type: str
) -> Column:
    return F.map_from_arrays(F.lit(list(names)), F.array(*values)).cast(
        f"map<string, {value_type}>"
    )


def _missing_percent() -> Column:
    return F.try_divide(F.col("missing_count") * 100.0, F.col("rows")).alias(
        "missing_percent"
    )


def _table_stats() -> list[Column]:
    missing_cells = F.aggregate(
        F.map_values("gaps"),
        F.lit(0).cast("bigint"),
        lambda total, count: total + count,
    )
    return [
        F.col("rows").alias("table_rows"),
        F.size("gaps").alias("table_columns"),
        missing_cells.alias("table_missing_cells"),
    ]

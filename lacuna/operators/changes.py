"""Change detection for keyed rows: diff two snapshots of a table, or the first and last versions of a record.

A *changes* table has one row per key that differs: the ``key`` struct, the ``change`` type (added, removed or
changed), and the full ``before`` and ``after`` rows. NaN is treated as null, and key matching is null-safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.functions.columns import present, explode_records

ADDED = "added"
REMOVED = "removed"
CHANGED = "changed"
FILLED = "filled"
BLANKED = "blanked"
ALTERED = "altered"


def changed_rows(
    before: DataFrame, after: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the changes between two tables. ``key_cols`` must be a unique key in both, so the join has no hot keys.

    Columns are matched by name and compared using the wider type. A column absent from one table is treated as null.
    """
    schema_df = before.limit(0).unionByName(after.limit(0), allowMissingColumns=True)

    def to_keyed_rows(df: DataFrame, alias: str) -> DataFrame:
        aligned = schema_df.unionByName(df, allowMissingColumns=True)
        return aligned.select(
            _row_struct(aligned, key_cols).alias("key"),
            _row_struct(aligned, aligned.columns).alias(alias),
        )

    return _filter_changed(
        to_keyed_rows(before, "before").join(
            to_keyed_rows(after, "after"), "key", "full"
        )
    )


def revised_rows(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the changes between each key's first and last version.

    ``order_cols`` must define a unique order and are excluded from the comparison. Partial aggregation reduces each
    task's rows to those two versions, so a key may have any number of versions.
    """
    row = _row_struct(df, [name for name in df.columns if name not in order_cols])
    sort_key = _row_struct(df, order_cols)
    by_key = df.groupBy(_row_struct(df, key_cols).alias("key"))
    return _filter_changed(
        by_key.agg(
            F.min_by(row, sort_key).alias("before"),
            F.max_by(row, sort_key).alias("after"),
        )
    )


def changed_cells(
    changes: DataFrame, columns: Sequence[str] | None = None, value_type: str = "string"
) -> DataFrame:
    """Return one row per differing cell of each changed row, optionally limited to ``columns``.

    The output has ``key``, ``column_name``, ``change`` (filled, blanked or altered), ``old_value`` and ``new_value``.
    Values are compared in their original type before being cast to ``value_type``.
    """

    def diff_column(name: str) -> dict[str, Column]:
        old = F.col("before")[name]
        new = F.col("after")[name]
        change_type = (
            F.when(F.isnull(old), FILLED)
            .when(F.isnull(new), BLANKED)
            .otherwise(ALTERED)
        )
        values = {"old_value": old.cast(value_type), "new_value": new.cast(value_type)}
        return {
            "column_name": F.lit(name),
            "change": F.when(~old.eqNullSafe(new), change_type),
        } | values

    cell_diffs = explode_records(
        map(diff_column, columns or changes.schema["before"].dataType.names)
    )
    return (
        changes.filter(F.col("change") == CHANGED)
        .select("key", cell_diffs)
        .filter(F.isnotnull("change"))
    )


def change_counts(changes: DataFrame) -> DataFrame:
    """Count ``rows`` by ``change`` and ``column_name``. Row-level changes have a null ``column_name``."""
    change_types_df = changed_cells(changes).select("change", "column_name")
    change_types_df = change_types_df.unionByName(
        changes.select("change"), allowMissingColumns=True
    )
    return change_types_df.groupBy("change", "column_name").agg(
        F.count("*").alias("rows")
    )


def _row_struct(df: DataFrame, columns: Sequence[str]) -> Column:
    return F.struct(*(present(df, name).alias(name) for name in columns))


def _filter_changed(df: DataFrame) -> DataFrame:
    change_type = (
        F.when(F.isnull("before"), ADDED)
        .when(F.isnull("after"), REMOVED)
        .otherwise(CHANGED)
    )
    return df.filter(~F.equal_null("before", "after")).select(
        "key", change_type.alias("change"), "before", "after"
    )

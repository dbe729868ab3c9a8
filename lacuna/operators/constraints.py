"""Check key constraints with queries, since Parquet does not enforce them. Report, reject or quarantine violations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.functions.columns import explode_records
from lacuna.operators.joins import join_lookup
from lacuna.operators.reshape import nan_to_null, union_with_label
from lacuna.session import run_concurrently
from lacuna.sources.workspace import materialize

REJECTION_REASON = "refusal"
INVALID_KEY = "null or shared key"
INVALID_FOREIGN_KEY = "null or unknown parent"
DUPLICATE_ROW = "repeated row"
_COPIES = "_copies"


@dataclass(frozen=True)
class Constraints:
    """A table's primary key, other unique columns and foreign keys (column to parent table). All are non-nullable."""

    primary_key: str
    unique: tuple[str, ...] = ()
    foreign_keys: Mapping[str, str] = field(default_factory=dict)

    @property
    def keys(self) -> list[str]:
        return [self.primary_key, *self.unique]


class ConstraintViolation(ValueError):
    """Raised when tables to be published violate their constraints."""


def key_violations(
    df: DataFrame, unique: Sequence[str], not_null: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``duplicate_key`` in a unique column, and one ``null_value`` row per column with nulls.

    ``key_value`` keeps the columns' type, or is cast to string if their types differ.
    """
    columns = list(dict.fromkeys([*unique, *not_null]))
    same_type = len({df.schema[name].dataType for name in columns}) == 1
    keys_df = df.select(
        *(F.col(name) if same_type else F.col(name).cast("string") for name in columns)
    )
    long_df = keys_df.unpivot([], columns, "column_name", "key_value")
    is_null = F.isnull("key_value")
    counts_df = (
        long_df.filter(is_null | F.col("column_name").isin(*unique))
        .groupBy("column_name", "key_value")
        .count()
    )
    return counts_df.filter(is_null | (F.col("count") > 1)).select(
        "column_name",
        F.when(is_null, "null_value").otherwise("duplicate_key").alias("violation"),
        "key_value",
        F.col("count").alias("rows"),
    )


def foreign_key_violations(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return each non-null child ``key_value`` with no matching parent, along with its count of ``rows``.

    Both sides are deduplicated on the join key first, so hot keys do not skew the join.
    """
    counts_df = (
        child_df.groupBy(F.col(foreign_key).alias("key_value"))
        .agg(F.count("*").alias("rows"))
        .dropna()
    )
    return counts_df.join(
        parent_df.select(F.col(parent_key).alias("key_value")).distinct(),
        "key_value",
        "left_anti",
    )


def all_key_violations(
    tables: Mapping[str, DataFrame], rules: Mapping[str, Constraints]
) -> DataFrame:
    """Union the :func:`key_violations` of all tables, labeled with ``table_name``."""
    by_table = {
        name: key_violations(df, rules[name].keys, list(rules[name].foreign_keys))
        for name, df in tables.items()
    }
    if len({df.schema["key_value"].dataType for df in by_table.values()}) > 1:
        by_table = {
            name: df.withColumn("key_value", F.col("key_value").cast("string"))
            for name, df in by_table.items()
        }
    return union_with_label(by_table, "table_name")


def all_foreign_key_violations(
    tables: Mapping[str, DataFrame], rules: Mapping[str, Constraints]
) -> DataFrame:
    """Union the :func:`foreign_key_violations` of all tables, labeled with ``table_name`` and ``column_name``."""
    violation_dfs = [
        foreign_key_violations(
            child_df, foreign_key, tables[parent], rules[parent].primary_key
        ).select(
            F.lit(name).alias("table_name"),
            F.lit(foreign_key).alias("column_name"),
            "*",
        )
        for name, child_df in tables.items()
        for foreign_key, parent in rules[name].foreign_keys.items()
    ]
    return reduce(DataFrame.unionByName, violation_dfs)


def require_valid(
    tables: Mapping[str, DataFrame], rules: Mapping[str, Constraints]
) -> None:
    """Raise :class:`ConstraintViolation`, with a few examples, if any table violates its constraints."""
    violations_df = all_key_violations(tables, rules).withColumn(
        "key_value", F.col("key_value").cast("string")
    )
    if any(rules[name].foreign_keys for name in tables):
        orphans_df = all_foreign_key_violations(tables, rules)
        violation_cols = {
            "violation": F.lit("unknown_parent"),
            "key_value": F.col("key_value").cast("string"),
        }
        violations_df = violations_df.unionByName(
            orphans_df.withColumns(violation_cols)
        )
    if examples := violations_df.orderBy(F.desc("rows")).take(5):
        details = (
            f"{row.table_name}.{row.column_name}: {row.violation} {row.key_value!r}"
            for row in examples
        )
        raise ConstraintViolation("; ".join(details))


def validate_tables(
    tables: Mapping[str, DataFrame], rules: Mapping[str, Constraints]
) -> dict[str, DataFrame]:
    """Deduplicate each table and add a ``refusal`` column with the rejection reason, or null for valid rows.

    A row is rejected if a key is null or shared with a different row, or otherwise if a foreign key is null or has
    no accepted parent. Parent tables must precede their children in ``tables``.
    """

    def check_keys(name: str, df: DataFrame) -> DataFrame:
        deduped_df = materialize(
            nan_to_null(df).groupBy(*df.columns).agg(F.count("*").alias(_COPIES))
        )
        flagged_df = deduped_df.withColumn(REJECTION_REASON, F.lit(None).cast("string"))
        for key in rules[name].keys:
            flagged_df = _flag_violations(
                flagged_df, key, key_violations(deduped_df, [key]), INVALID_KEY
            )
        return flagged_df

    spark = next(iter(tables.values())).sparkSession
    validated = dict(
        zip(
            tables,
            run_concurrently(
                spark, *(partial(check_keys, *item) for item in tables.items())
            ),
        )
    )
    for name in tables:
        for key, parent in rules[name].foreign_keys.items():
            parent_df = accepted_rows(validated[parent])
            orphans_df = foreign_key_violations(
                tables[name], key, parent_df, rules[parent].primary_key
            )
            validated[name] = _flag_violations(
                validated[name], key, orphans_df, INVALID_FOREIGN_KEY
            )
    return validated


def accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows of a validated table that satisfy all constraints."""
    return validated_df.filter(F.isnull(REJECTION_REASON)).drop(
        REJECTION_REASON, _COPIES
    )


def quarantine(validated: Mapping[str, DataFrame]) -> DataFrame:
    """Return all rejected and duplicate rows with their ``table_name``, ``reason`` and count of ``rows``."""
    reasons = [
        {"reason": F.col(REJECTION_REASON), "rows": F.lit(1)},
        {"reason": F.lit(DUPLICATE_ROW), "rows": F.col(_COPIES) - 1},
    ]
    exploded_df = union_with_label(validated, "table_name").select(
        explode_records(reasons), "*"
    )
    return exploded_df.filter(F.isnotnull("reason") & (F.col("rows") > 0)).drop(
        REJECTION_REASON, _COPIES
    )


def validation_counts(validated: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's input rows, duplicate rows, and rows rejected for an invalid key or foreign key."""
    metrics = [
        F.zeroifnull(F.sum(_COPIES)).alias("staged_rows"),
        F.zeroifnull(F.sum(F.col(_COPIES) - 1)).alias("repeated_rows"),
        F.count_if(F.col(REJECTION_REASON) == INVALID_KEY).alias("key_rejects"),
        F.count_if(F.col(REJECTION_REASON) == INVALID_FOREIGN_KEY).alias(
            "reference_rejects"
        ),
    ]
    return union_with_label(
        {name: df.agg(*metrics) for name, df in validated.items()}, "table_name"
    )


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count ``rows`` per ``table_name``."""
    return union_with_label(
        {name: df.agg(F.count("*").alias("rows")) for name, df in tables.items()},
        "table_name",
    )


def _flag_violations(
    df: DataFrame, key: str, violations_df: DataFrame, reason: str
) -> DataFrame:
    """Flag rows with a null or invalid key. Invalid keys are usually few, so the join avoids shuffling wide rows."""
    invalid_keys_df = violations_df.select(
        F.col("key_value").alias(key), F.lit(True).alias("_offends")
    )
    reason_col = F.coalesce(
        REJECTION_REASON, F.when(F.isnull(key) | F.col("_offends"), reason)
    )
    return (
        join_lookup(df, invalid_keys_df, [key])
        .withColumn(REJECTION_REASON, reason_col)
        .drop("_offends")
    )

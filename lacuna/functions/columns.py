"""Column roles and the shared definition of a missing value: null, or NaN in a floating-point column."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
)

NUMERIC = "numeric"
CATEGORICAL = "categorical"
EXCLUDED = "excluded"


def quote_identifier(name: str) -> str:
    """Quote a column name for use in SQL, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, without interpreting special characters."""
    return F.expr(quote_identifier(name))


def unique_column_name(name: str, existing_names: Iterable[str]) -> str:
    """Append underscores until the name is non-empty and unique. The comparison is case-insensitive, as in Spark."""
    existing_names = {existing.lower() for existing in existing_names}
    while not name or name.lower() in existing_names:
        name += "_"
    return name


def get_feature_role(data_type: DataType) -> str:
    """Classify a type as numeric (numbers and booleans), categorical (strings) or excluded (anything else)."""
    if isinstance(data_type, (NumericType, BooleanType)):
        return NUMERIC
    return CATEGORICAL if isinstance(data_type, StringType) else EXCLUDED


def is_floating(data_type: DataType) -> bool:
    """Return whether the type is floating-point and can therefore hold NaN."""
    return isinstance(data_type, (FloatType, DoubleType))


def feature_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the numeric and categorical column names in schema order, omitting those in ``exclude``, such as keys."""
    return [
        field.name
        for field in df.schema
        if field.name not in exclude and get_feature_role(field.dataType) != EXCLUDED
    ]


def split_by_role(df: DataFrame, columns: Sequence[str]) -> tuple[list[str], list[str]]:
    """Split ``columns`` into numeric and categorical lists, preserving their order."""
    roles = {name: get_feature_role(df.schema[name].dataType) for name in columns}
    return (
        [name for name in columns if roles[name] == NUMERIC],
        [name for name in columns if roles[name] == CATEGORICAL],
    )


def present(df: DataFrame, name: str) -> Column:
    """Return the column with NaN replaced by null."""
    return F.expr(_nan_to_null_sql(df, name))


def as_number(df: DataFrame, name: str) -> Column:
    """Cast a numeric column to double, with null for missing values."""
    return F.expr(f"double({_nan_to_null_sql(df, name)})")


def is_missing(df: DataFrame, name: str) -> Column:
    """Return whether the value is null or NaN. An empty string does not count as missing."""
    return F.expr(f"isnull({_nan_to_null_sql(df, name)})")


def may_be_missing(df: DataFrame, name: str) -> bool:
    """Return whether the schema allows null or NaN in the column."""
    return df.schema[name].nullable or is_floating(df.schema[name].dataType)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [expression.alias(name) for name, expression in columns.items()]


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Build a generator for ``select`` that explodes each input row into one output row per record."""
    return F.inline(F.array(*(F.struct(*alias_columns(record)) for record in records)))


def projection_barrier(**columns: Column) -> Column:
    """Wrap columns in a single-row generator so that Spark does not inline their expressions into later filters."""
    return explode_records([columns])


def _nan_to_null_sql(df: DataFrame, name: str) -> str:
    if is_floating(df.schema[name].dataType):
        return f"if(isnan({quote_identifier(name)}), null, {quote_identifier(name)})"
    return quote_identifier(name)

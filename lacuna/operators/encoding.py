"""Categorical encoding for text columns. The dictionary is a DataFrame, so cardinality is not limited."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.functions.columns import as_number, column
from lacuna.functions.statistics import clip
from lacuna.operators.joins import Lookup
from lacuna.operators.reshape import unpivot_text
from lacuna.operators.slicing import with_row_id
from lacuna.sources.workspace import materialize


def index_categories(
    long_df: DataFrame, by: Sequence[str], min_rows: int = 1
) -> DataFrame:
    """Return distinct ``category`` values per group with their ``count`` and 0-based ``code`` in code point order."""
    counts = long_df.filter(F.isnotnull("category")).groupBy(*by, "category").count()
    frequent_df = materialize(counts.filter(F.col("count") >= min_rows))
    return with_row_id(frequent_df, ["category"], "code", by).withColumn(
        "code", F.col("code") - 1
    )


def category_dictionary(
    df: DataFrame, columns: Sequence[str], min_rows: int = 1
) -> DataFrame:
    """Return ``feature``, ``category`` and ``code`` for each non-null text value in at least ``min_rows`` rows."""
    return index_categories(unpivot_text(df, columns), ["feature"], min_rows).drop(
        "count"
    )


@dataclass(frozen=True)
class CategoryEncoder:
    """Encodes and decodes text columns using a newly fitted or stored :func:`category_dictionary`."""

    entries: Lookup

    @classmethod
    def of(cls, dictionary: DataFrame) -> CategoryEncoder:
        return cls(Lookup.of(dictionary))

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> CategoryEncoder:
        return cls.of(category_dictionary(df, columns))

    @cached_property
    def sizes(self) -> dict[str, int]:
        """The cardinality of each column with at least one category."""
        return dict(self.entries.table.groupBy("feature").count().collect())

    def encode(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Replace categories with their codes. Nulls and unseen categories become null."""
        for name in columns:
            df = self._translate(df, name, column(name), "category", "code")
        return df

    def decode(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Replace codes with their categories. Codes are rounded half to even and clipped to the valid range."""
        for name in columns:
            code = clip(
                F.rint(as_number(df, name)),
                F.lit(0),
                F.lit(self.sizes.get(name, 1) - 1),
            )
            df = self._translate(df, name, code.cast("bigint"), "code", "category")
        return df

    def one_hot(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Replace categories with one-hot arrays. Nulls and unseen categories become all zeros."""

        def to_one_hot(name: str) -> Column:
            size = self.sizes.get(name, 0)
            code = column(name).cast("int")
            vector = F.array_insert(
                F.array_repeat(F.lit(0.0), size - 1), code + 1, F.lit(1.0)
            )
            return F.coalesce(vector, F.array_repeat(F.lit(0.0), size))

        return self.encode(df, columns).withColumns(
            {name: to_one_hot(name) for name in columns}
        )

    def _translate(
        self, df: DataFrame, name: str, value: Column, source_col: str, target_col: str
    ) -> DataFrame:
        mapping_cols = [
            F.col(source_col).alias("_source"),
            F.col(target_col).alias("_target"),
        ]
        lookup = self.entries.narrowed(
            lambda entries: entries.filter(F.col("feature") == name).select(
                *mapping_cols
            )
        )
        joined_df = lookup.attach_to(df.withColumn("_source", value), ["_source"])
        return joined_df.withColumn(name, F.col("_target")).drop("_source", "_target")

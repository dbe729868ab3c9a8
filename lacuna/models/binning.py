"""Predictor binning for tree models, fitted on all rows: exact numeric quantiles and dictionary-encoded categories."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.functions.columns import as_number, column, split_by_role
from lacuna.kernels.trees import MAX_BINS, Binning
from lacuna.models.inputs import MODEL
from lacuna.operators.encoding import CategoryEncoder, category_dictionary
from lacuna.operators.quantiles import rank_distinct_values
from lacuna.operators.reshape import unpivot_numeric
from lacuna.session import run_concurrently


@dataclass(frozen=True)
class PredictorBins:
    """The binning of each predictor, with optional per-model overrides. The category dictionary stays in a table."""

    binnings: Mapping[str, Binning]
    codes: CategoryEncoder
    own_edges: Mapping[tuple, Sequence[float]] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        predictors: Sequence[str],
        min_leaf_rows: int,
        per_model: bool = False,
    ) -> PredictorBins:
        """Fit bin edges for numeric predictors and codes for categorical predictors.

        Each category with at least ``min_leaf_rows`` rows gets its own bin; a tree cannot split off rarer ones.
        With ``per_model``, numeric bin edges are computed separately from the rows of each ``_model``.
        """
        (numeric_cols, categorical_cols), group_cols = split_by_role(df, predictors), (
            [MODEL] if per_model else []
        )
        edges, encoder = run_concurrently(
            df.sparkSession,
            lambda: _upper_edges(df, numeric_cols, group_cols),
            lambda: CategoryEncoder.of(
                category_dictionary(df, categorical_cols, min_leaf_rows)
            ),
        )
        numeric_bins = {name: Binning(edges.get((name,), [])) for name in numeric_cols}
        categorical_bins = {
            name: Binning(categories=encoder.sizes.get(name, 0))
            for name in categorical_cols
        }
        return cls(numeric_bins | categorical_bins, encoder, edges if per_model else {})

    def of(self, model: int, name: str) -> Binning:
        """Return a predictor's binning for the given model, falling back to the shared binning."""
        return (
            Binning(self.own_edges[name, model])
            if (name, model) in self.own_edges
            else self.binnings[name]
        )

    def encode(self, df: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
        """Return ``df`` with categorical predictors encoded, and a value expression for each predictor.

        Unknown categories are encoded as null.
        """
        categorical_cols = [
            name for name, binning in self.binnings.items() if binning.edges is None
        ]
        value_exprs = {
            name: column(name) if name in categorical_cols else as_number(df, name)
            for name in self.binnings
        }
        return self.codes.encode(df, categorical_cols), value_exprs


def _upper_edges(
    df: DataFrame, numeric_cols: Sequence[str], group_cols: Sequence[str]
) -> dict[tuple, list[float]]:
    def rank_to_bin(rank: Column) -> Column:
        # Use narrower quantile bins in the tails, where a few rows span a wide range of values.
        return F.least(
            F.floor(F.acos(1 - 2 * rank / F.col("n")) * (MAX_BINS / math.pi)),
            F.lit(MAX_BINS - 1),
        )

    is_upper_edge = rank_to_bin(F.col("before")) < rank_to_bin(
        F.col("before") + F.col("count")
    )
    edges = defaultdict(list)
    key_cols = ["feature", *group_cols]
    for row in rank_distinct_values(
        unpivot_numeric(df, numeric_cols, group_cols), "value", key_cols, is_upper_edge
    ).collect():
        edges[tuple(row[name] for name in key_cols)].append(row.value)
    return {key: sorted(values) for key, values in edges.items()}

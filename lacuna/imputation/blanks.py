"""Select the cells for an imputer to predict: missing values, or observed values masked for cross-validation.

Both cases share one representation. Every cell has a fold, 0 if it is missing. A target cell must be predicted from
the other features in its row and from observed cells of the same feature in other folds. An imputer can therefore
predict all features and folds in one query plan without leaking the values that it is scored on.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lacuna.functions.columns import (
    as_number,
    column,
    feature_columns,
    is_missing,
    split_by_role,
)
from lacuna.operators.fills import (
    FILLED_CELLS,
    FILLS,
    cells_to_columns,
    fill_from_struct,
)
from lacuna.operators.sampling import FOLDS, SEED, stratified_folds
from lacuna.operators.slicing import repartition_for_parallelism
from lacuna.sources.tables import stage

MISSING_FOLD = 0


@dataclass(frozen=True)
class MaskedCells:
    """The cells to predict, selected by feature (``targets``) and by fold (``folds``).

    ``rows`` contains the unique integer key, each feature under its :meth:`alias`, and the ``_folds`` array.
    """

    rows: DataFrame
    key: str
    features: Sequence[str]
    targets: Sequence[str]
    folds: Sequence[int]

    @classmethod
    def gaps(
        cls, df: DataFrame, key: str, columns: Sequence[str] | None = None
    ) -> MaskedCells:
        """Select the missing cells in ``columns``, which defaults to all numeric and string columns except the key."""
        columns = resolve_feature_columns(df, key, columns)
        folds = F.array(
            *(
                F.when(is_missing(df, name), MISSING_FOLD).otherwise(1)
                for name in columns
            )
        )
        return cls(
            repartition_for_parallelism(
                _alias_features(df, key, columns, folds), [key]
            ),
            key,
            columns,
            columns,
            [MISSING_FOLD],
        )

    @classmethod
    def masked(
        cls,
        df: DataFrame,
        key: str,
        columns: Sequence[str] | None = None,
        folds: int = FOLDS,
        seed: int = SEED,
    ) -> MaskedCells:
        """Select the observed cells and assign them to stratified folds, separately for each feature."""
        columns = resolve_feature_columns(df, key, columns)
        fold_exprs = (
            F.max(
                F.when(F.col("feature") == name, F.col("fold")).otherwise(MISSING_FOLD)
            )
            for name in columns
        )
        folds_df = (
            stratified_folds(df, key, columns, folds, seed)
            .groupBy(key)
            .agg(F.array(*fold_exprs).alias("_folds"))
        )
        row_folds = F.coalesce(
            "_folds", F.array_repeat(F.lit(MISSING_FOLD), len(columns))
        )
        staged_df = stage(
            _alias_features(df.join(folds_df, key, "left"), key, columns, row_folds)
        )
        return cls(
            repartition_for_parallelism(staged_df, [key]),
            key,
            columns,
            columns,
            range(1, folds + 1),
        )

    def alias(self, feature: str) -> str:
        """Return the feature's column name in ``rows``. Numbered names avoid collisions with imputer columns."""
        return f"_feature_{self.features.index(feature)}"

    def feature_at(self, axis_col: str) -> Column:
        """Look up the feature name for the index in ``axis_col``."""
        return F.get(F.lit(list(self.features)), axis_col)

    @property
    def axes(self) -> list[int]:
        """The indices of the targets in ``features``."""
        return [self.features.index(name) for name in self.targets]

    @property
    def aliases(self) -> list[str]:
        return [self.alias(name) for name in self.features]

    @property
    def numeric(self) -> list[str]:
        """The names of the numeric features. All other features are categorical."""
        numeric_aliases, _ = split_by_role(self.rows, self.aliases)
        return [name for name in self.features if self.alias(name) in numeric_aliases]

    def cells(self) -> DataFrame:
        """Explode each row into one row per target, with its ``feature``, ``fold`` and any ``number`` or ``text``."""
        numeric = self.numeric
        value_exprs = {
            "number": [
                self.alias(name) if name in numeric else "double(null)"
                for name in self.features
            ],
            "text": [
                "string(null)" if name in numeric else self.alias(name)
                for name in self.features
            ],
        }
        arrays_df = self.rows.withColumns(
            {
                kind: F.expr(f"array({', '.join(exprs)})")
                for kind, exprs in value_exprs.items()
            }
        )
        cells_df = arrays_df.select("*", F.posexplode("_folds").alias("_axis", "fold"))
        cell_values = {
            kind: F.when(F.col("fold") != MISSING_FOLD, F.get(kind, "_axis"))
            for kind in value_exprs
        }
        return cells_df.filter(F.col("_axis").isin(self.axes)).withColumns(
            {**cell_values, "feature": self.feature_at("_axis")}
        )

    def wanted_cells(self) -> DataFrame:
        """Return the :meth:`cells` to predict."""
        return self.cells().filter(F.col("fold").isin(*self.folds))

    def training_cells(self) -> DataFrame:
        """Return the observed :meth:`cells`, replicated for each ``fold`` that may use them as training data."""
        other_folds = F.explode(F.array_remove(F.lit(list(self.folds)), F.col("fold")))
        return (
            self.cells()
            .filter(F.col("fold") != MISSING_FOLD)
            .withColumn("fold", other_folds)
        )

    def mask_values(self, feature: str, fold: int) -> DataFrame:
        """Return the key and features under their original names, with one fold of one feature set to null."""
        masked_value = F.when(
            F.get("_folds", self.features.index(feature)) != fold,
            F.col(self.alias(feature)),
        )
        masked_df = self.rows.withColumn(self.alias(feature), masked_value)
        return masked_df.select(
            self.key, *(F.col(self.alias(name)).alias(name) for name in self.features)
        )

    def answer(
        self, cells_df: DataFrame, predicted_number: Column, predicted_text: Column
    ) -> DataFrame:
        """Project predictions for the target cells into the output schema shared by all imputers."""
        return cells_df.select(
            "feature",
            self.key,
            "fold",
            F.col("number").alias("true_number"),
            F.col("text").alias("true_text"),
            predicted_number.alias("predicted_number"),
            predicted_text.alias("predicted_text"),
        )


def resolve_feature_columns(
    df: DataFrame, key: str, columns: Sequence[str] | None
) -> list[str]:
    """Return ``columns``, defaulting to all numeric and string columns except the key and ``filled_cells``."""
    return (
        feature_columns(df, [key, FILLED_CELLS]) if columns is None else list(columns)
    )


def apply_predictions(
    df: DataFrame, key: str, columns: Sequence[str], predictions_df: DataFrame
) -> DataFrame:
    """Fill missing values with an imputer's predictions, joined on ``key``, and add ``filled_cells``."""
    numeric, _ = split_by_role(df, columns)
    fills = F.struct(
        *cells_to_columns(
            columns, numeric, F.col("predicted_number"), F.col("predicted_text")
        )
    )
    joined_df = df.join(
        predictions_df.groupBy(key).agg(fills.alias(FILLS)), key, "left"
    )
    return fill_from_struct(joined_df.select(*map(column, df.columns), FILLS), columns)


def _alias_features(
    df: DataFrame, key: str, columns: Sequence[str], folds: Column
) -> DataFrame:
    if not isinstance(df.schema[key].dataType, IntegralType):
        raise TypeError(f"The key {key} must be an integer; with_row_id can add one.")
    numeric, _ = split_by_role(df, columns)
    values = [
        as_number(df, name) if name in numeric else column(name) for name in columns
    ]
    return df.select(
        key,
        *(value.alias(f"_feature_{i}") for i, value in enumerate(values)),
        folds.alias("_folds"),
    )

"""Feature preparation as a ``pyspark.ml`` stage that can be fitted on training data, saved and applied to new data.

MLlib's equivalents behave differently: ``Imputer`` uses an approximate median, ``StandardScaler`` uses the sample
standard deviation, and ``StringIndexer`` collects every category to the driver. Here medians are exact, and the
categories stay in a lookup table that is joined.
"""

from __future__ import annotations

from typing import Any

from pyspark.ml import Estimator
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lacuna.functions.columns import as_number, column, alias_columns, split_by_role
from lacuna.models.stages import TableModel
from lacuna.operators.encoding import CategoryEncoder
from lacuna.operators.fills import medians_and_modes
from lacuna.operators.joins import Lookup
from lacuna.operators.reshape import unpivot_numeric, unpivot_text
from lacuna.operators.scaling import fit_scaling
from lacuna.session import run_concurrently
from lacuna.sources.tables import create_literal_table

_STATISTICS_SCHEMA = "feature string, median double, mean double, scale double, mode string, mode_code long, categories long"


class _PreparationParams(HasInputCols, HasOutputCol):
    standardize = Param(
        Params._dummy(),
        "standardize",
        "whether numbers become z-scores",
        TypeConverters.toBoolean,
    )
    oneHot = Param(
        Params._dummy(),
        "oneHot",
        "whether text gets flags, not a nominal slot",
        TypeConverters.toBoolean,
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(outputCol="features", standardize=True, oneHot=True)


class FeaturePreparation(
    Estimator, _PreparationParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Estimator that computes imputation, scaling and encoding statistics for ``inputCols``.

    Numeric columns get a median, mean and population standard deviation; text columns get a mode and categories.
    The defaults suit linear models. For trees, pass ``standardize=False``, and ``oneHot=False`` to allow splits on any
    subset of categories. Columns with no values in the training data are skipped.
    """

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> FeaturePreparationModel:
        spark, (numeric, categorical) = dataset.sparkSession, split_by_role(
            dataset, self.getInputCols()
        )
        fills_df = medians_and_modes(
            unpivot_numeric(dataset, numeric),
            unpivot_text(dataset, categorical),
            ["feature"],
        )
        fills, encoder = run_concurrently(
            spark, fills_df.collect, lambda: CategoryEncoder.fit(dataset, categorical)
        )
        medians = {row.feature: row.number for row in fills if row.number is not None}
        modes = {row.feature: row.text for row in fills if row.text is not None}

        modes_df = F.broadcast(
            create_literal_table(
                spark, modes.items(), "feature string, category string"
            )
        )
        encoded_modes = encoder.entries.table.join(modes_df, modes_df.columns).collect()
        stats_rows = [
            (name, None, None, None, mode, code, encoder.sizes[name])
            for name, mode, code in encoded_modes
        ]
        if medians:
            imputed = {
                name: F.coalesce(as_number(dataset, name), F.lit(median))
                for name, median in medians.items()
            }
            scaling = fit_scaling(
                dataset.select(alias_columns(imputed)), list(medians)
            ).first()
            stats_rows += [
                (*item, *scaling[2 * i : 2 * i + 2])
                for i, item in enumerate(medians.items())
            ]
        statistics = create_literal_table(
            spark, stats_rows, _STATISTICS_SCHEMA
        ).coalesce(1)
        return self._copyValues(
            FeaturePreparationModel(
                statistics=statistics, categories=encoder.entries.table
            )
        )


class FeaturePreparationModel(TableModel, _PreparationParams):
    """Appends a vector of imputed numeric features followed by categorical features, each in ``inputCols`` order.

    Categories are ordered by code point. Unseen categories are all zeros when one-hot encoded, and treated as missing
    otherwise. A ``copy`` with fewer ``inputCols`` omits the rest, so one fit can be reused for every column's model.
    """

    def __init__(self, statistics: DataFrame, categories: DataFrame) -> None:
        super().__init__(statistics=statistics, categories=categories)
        self.statistics = {row.feature: row for row in statistics.collect()}
        self.codes = CategoryEncoder(Lookup(categories))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        input_stats = [
            self.statistics[name]
            for name in self.getInputCols()
            if name in self.statistics
        ]
        text_stats = [stats for stats in input_stats if stats.categories]
        imputed = [
            F.coalesce(column(stats.feature), F.lit(stats.mode)).alias(stats.feature)
            for stats in text_stats
        ]
        numeric_cols = {}
        for stats in (stats for stats in input_stats if not stats.categories):
            value = F.coalesce(as_number(dataset, stats.feature), F.lit(stats.median))
            z_score = (value - stats.mean) / (stats.scale or 1.0)
            numeric_cols[f"_number_{len(numeric_cols)}"] = (
                z_score if self.getOrDefault(self.standardize) else value
            )
        if not input_stats:
            numeric_cols["_constant"] = F.lit(0.0)

        df = dataset.select(
            F.struct("*").alias("_given"), *alias_columns(numeric_cols), *imputed
        )
        df, text_cols = self._with_text_slots(
            self.codes.encode(df, [row.feature for row in text_stats]), text_stats
        )
        assembled_df = VectorAssembler(
            inputCols=[*numeric_cols, *text_cols], outputCol="_vector"
        ).transform(df)
        return assembled_df.select(
            "_given.*", F.col("_vector").alias(self.getOutputCol())
        )

    def _with_text_slots(
        self, encoded_df: DataFrame, text_stats: list[Row]
    ) -> tuple[DataFrame, list[str]]:
        one_hot = self.getOrDefault(self.oneHot)
        codes = {}
        for stats in text_stats:
            unseen_code = stats.categories if one_hot else stats.mode_code
            meta = {
                "ml_attr": {"type": "nominal", "num_vals": stats.categories + one_hot}
            }
            name = f"_code_{len(codes)}"
            codes[name] = (
                F.coalesce(column(stats.feature), F.lit(unseen_code))
                .cast("double")
                .alias(name, metadata=meta)
            )
        df = encoded_df.select("*", *codes.values())
        one_hot_cols = [f"{name}_flags" for name in codes]
        if not (one_hot and codes):
            return df, list(codes)
        # The encoder reads its sizes from the metadata without a scan. It drops the last category (unseen values).
        return (
            OneHotEncoder(inputCols=list(codes), outputCols=one_hot_cols)
            .fit(df)
            .transform(df),
            one_hot_cols,
        )

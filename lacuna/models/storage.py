"""Persist boosted models as plain Parquet tables, so that later runs can predict without the training data."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from lacuna.kernels.ensemble import Ensemble, Model
from lacuna.kernels.trees import Binning, SplitStep
from lacuna.models.binning import PredictorBins
from lacuna.models.boosting import BoostedModels
from lacuna.operators.encoding import CategoryEncoder
from lacuna.operators.joins import Lookup
from lacuna.sources.tables import create_literal_table, read_table

_BINS_SCHEMA = "predictor string, edges array<double>, categories long"
_ENSEMBLE_SCHEMA = (
    "model int, predictors array<string>, fold int, level int, classes long, base double, unit double, "
    "passes int, split_columns binary, offsets binary, to_right binary, leaf_values binary"
)
_STEP_TYPES = ("<i8", "<i8", "u1", "<f8")


def model_tables(spark: SparkSession, fitted: BoostedModels) -> dict[str, DataFrame]:
    """Serialize fitted models to the tables that :func:`load_models` reads, keyed by table name."""
    ensembles = [
        (
            model_id,
            list(model.binnings),
            *ensemble[:-1],
            *_serialize_steps(ensemble.steps),
        )
        for model_id, model in fitted.models.items()
        for ensemble in model.ensembles
    ]
    return {
        "ensembles": create_literal_table(spark, ensembles, _ENSEMBLE_SCHEMA),
        "bins": create_literal_table(
            spark,
            [(name, *binning) for name, binning in fitted.bins.binnings.items()],
            _BINS_SCHEMA,
        ),
        "categories": fitted.bins.codes.entries.table,
        "classes": fitted.classes.table,
    }


def load_models(spark: SparkSession, path: str) -> BoostedModels:
    """Load models from the :func:`model_tables` stored under ``path``. Categories and classes are not collected."""
    tables = {
        name: read_table(spark, path, name)
        for name in ("ensembles", "bins", "categories", "classes")
    }
    if "offsets" not in tables["ensembles"].columns:
        raise ValueError(
            f"The models in {path} were stored in an older form. Fit them again."
        )
    return models_from_tables(**tables)


def models_from_tables(
    ensembles: DataFrame, bins: DataFrame, categories: DataFrame, classes: DataFrame
) -> BoostedModels:
    """Deserialize models from the output of :func:`model_tables`."""
    models = {}
    binnings = {name: Binning(*binning) for name, *binning in bins.collect()}
    for row in ensembles.orderBy("model", "fold", "level").collect():
        model = models.setdefault(
            row.model, Model({name: binnings[name] for name in row.predictors}, [])
        )
        model.ensembles.append(
            Ensemble(
                row.fold,
                row.level,
                row.classes,
                row.base,
                row.unit,
                _deserialize_steps(row),
            )
        )
    return BoostedModels(
        models,
        PredictorBins(binnings, CategoryEncoder(Lookup(categories))),
        Lookup(classes),
    )


def _serialize_steps(steps: SplitStep | None) -> tuple:
    if steps is None:
        return (0,)
    return len(steps.column), *(
        array.astype(dtype).tobytes() for array, dtype in zip(steps, _STEP_TYPES)
    )


def _deserialize_steps(row: Row) -> SplitStep | None:
    if not row.passes:
        return None
    column, offsets, to_right, leaf_values = map(
        np.frombuffer, row[-len(_STEP_TYPES) :], _STEP_TYPES
    )
    shape = row.passes, -1
    return SplitStep(
        column.reshape(shape),
        offsets.reshape(shape),
        to_right,
        leaf_values.reshape(shape),
    )

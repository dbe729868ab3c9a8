"""Input conventions for DataFrames that hold rows for multiple models.

The ``_model`` column holds each row's model ID, and ``predictors[m]`` lists the columns that model ``m`` may use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MODEL = "_model"

Predictors = Sequence[Sequence[str]]


def all_predictors(predictors: Predictors) -> list[str]:
    """Return the distinct predictor columns across all models."""
    return list(dict.fromkeys(name for names in predictors for name in names))


def mask_unused_predictor(
    value: Column, name: str, predictors: Predictors, blank: float
) -> Column:
    """Return the predictor's value, or ``blank`` if it is null or not used by the row's model."""
    excluded_models = [
        model_id
        for model_id, allowed_cols in enumerate(predictors)
        if name not in allowed_cols
    ]
    return F.when(F.col(MODEL).isin(excluded_models) | value.isNull(), blank).otherwise(
        value
    )


def class_sizes(train_df: DataFrame) -> DataFrame:
    """Count the ``negatives`` and ``positives`` of a binary ``label`` for each model that has both classes."""
    negatives, positives = (F.count_if(F.col("label") == label) for label in (0, 1))
    counts_df = train_df.groupBy(MODEL).agg(
        negatives.alias("negatives"), positives.alias("positives")
    )
    return counts_df.filter(F.least("negatives", "positives") > 0)

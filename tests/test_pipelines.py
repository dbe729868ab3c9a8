"""Tests for the ``pyspark.ml`` stages and the MLlib models built from them."""

import numpy as np
import pytest
from lacuna.kernels.trees import BoostingSettings
from lacuna.models.preparation import FeaturePreparation
from lacuna.plans import inputs
from lacuna.schemas.trial import CUSTOMERS, FEATURES
from lacuna.sources.tables import create_literal_table
from tests.support import NAN, values

SMALL_MODEL_SETTINGS = BoostingSettings(trees=4, learning_rate=0.5, depth=3)
SCHEMA = "id int, town string, `net.size` double, flat boolean, blank double, label int"
TRAIN_ROWS = [
    (1, "b", 1.0, True, None, 0),
    (2, "", 2.0, True, NAN, 1),
    (3, "b", NAN, None, None, 1),
]
TRAIN_ROWS += [(4, None, 9.0, True, None, 0)]
TEST_ROWS = [
    (5, "never seen", 5.0, False, 3.0, None),
    (6, None, None, None, None, None),
    (7, "", 1.0, True, None, None),
]
INPUT_COLUMNS = ["net.size", "flat", "blank", "town"]


def test_features_for_trees_are_unscaled_and_nominal(spark):
    estimator = FeaturePreparation(
        inputCols=["town", "net.size"], standardize=False, oneHot=False
    )
    prepared_df = estimator.fit(
        create_literal_table(spark, TRAIN_ROWS, SCHEMA)
    ).transform(create_literal_table(spark, TEST_ROWS, SCHEMA))
    assert [list(vector) for vector in values(prepared_df, "features", "id")] == [
        [5, 1],
        [2, 1],
        [1, 0],
    ]
    assert (
        prepared_df.schema["features"].metadata["ml_attr"]["attrs"]["nominal"][0][
            "num_vals"
        ]
        == 2
    )

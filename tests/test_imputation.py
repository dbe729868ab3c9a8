import os
import pickle
from dataclasses import replace
from itertools import count
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from lacuna.imputation.blanks import MaskedCells
from lacuna.kernels.trees import Binning, BoostingSettings
from lacuna.plans import imputation, inputs
from lacuna.plans.shared_sql import RESPONSE_FEATURES, RESPONSE_NUMERIC_FEATURES
from tests.brute_force import knn_fills
from tests.support import to_sorted_pandas

SMALL_MODEL_SETTINGS = BoostingSettings(trees=12, learning_rate=0.4, depth=3)


@pytest.fixture(scope="module")
def truth() -> pd.DataFrame:
    """Ground-truth data with correlated columns, in which a third of the rows are identical."""
    rng, num_rows = np.random.default_rng(5), 600
    size = np.where(
        np.arange(num_rows) % 3 == 0, 40.0, rng.uniform(0, 90, num_rows).round(1)
    )
    columns = {
        "net.size": size,
        "text": np.array(["small", "medium", "large"], dtype=object)[
            (size // 30.1).astype(int)
        ],
        "number": 2 * size + np.where(size == 40, 0, rng.normal(0, 3, num_rows)),
        "fold": 7.0,
    }
    return pd.DataFrame(
        columns, index=pd.Index(rng.permutation(num_rows) * 7 - 100, name="id")
    ).sort_index()


@pytest.fixture(scope="module")
def gappy(truth) -> pd.DataFrame:
    """The ground truth with random missing values, an all-null row, an all-null column and a singleton category."""
    pdf = truth.mask(np.random.default_rng(6).random(truth.shape) < 0.12).assign(
        unknown=np.nan
    )
    pdf.iloc[0] = np.nan
    pdf.iloc[1, 1] = "lone"
    return pdf.astype({"text": object})


@pytest.fixture(scope="module")
def table(spark, gappy):
    return spark.createDataFrame(pa.Table.from_pandas(gappy.reset_index()))


@pytest.fixture(scope="module")
def masked(table) -> MaskedCells:
    return MaskedCells.masked(table, "id")


def get_predictions(cells: pd.DataFrame) -> list:
    return list(
        cells.predicted_text
        if cells.true_text.notna().any()
        else cells.predicted_number
    )


def test_wide_knn_imputation_matches_brute_force(spark, small_tables):
    raw = to_sorted_pandas(inputs.read_responses(spark, small_tables), "response_id")[
        RESPONSE_FEATURES
    ]
    raw = raw.astype(dict.fromkeys(RESPONSE_NUMERIC_FEATURES, float))
    imputed = to_sorted_pandas(
        imputation.wide_impute_knn(spark, small_tables), "response_id"
    )
    for feature, raw_values in raw.dropna(axis=1, how="all").items():
        expected = knn_fills(raw, feature).fill
        assert list(imputed[feature][expected.index]) == pytest.approx(list(expected))
        assert imputed[feature].drop(expected.index).equals(raw_values.dropna())

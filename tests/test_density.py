import numpy as np
import pytest
from lacuna.plans import drift
from lacuna.plans.drift_sql import density_curves_sql
from lacuna.plans.shared_sql import MEASURE_CELLS
from lacuna.sources.tables import create_literal_table
from tests.compare import run_sql
from tests.support import to_sorted_pandas

RNG = np.random.default_rng(2)
SAMPLES = {
    "bell": RNG.normal(50, 10, 700),
    "whole numbers": RNG.integers(0, 11, 500).astype(float),
    "far outliers": np.r_[-1e7, RNG.normal(0, 1, 20_000), 3.07e7],
    "pair": np.array([1.0, 2.0]),
    "constant": np.full(9, 0.1),
}


@pytest.fixture
def samples(spark):
    return create_literal_table(
        spark,
        [(name, float(x)) for name, xs in SAMPLES.items() for x in xs],
        "name string, x double",
    )


def test_approximate_density_error_is_below_one_percent_of_peak(spark, medium_tables):
    exact = (
        run_sql(density_curves_sql(MEASURE_CELLS, "feature"), medium_tables)
        .to_pandas()
        .set_index(["feature", "point"])
    )
    error = (
        to_sorted_pandas(
            drift.density_curve_approx(spark, medium_tables), "feature", "point"
        ).density
        - exact.density
    ).abs()
    assert error.notna().sum() == 800
    assert (
        error.groupby("feature").max() < 0.01 * exact.density.groupby("feature").max()
    ).all()

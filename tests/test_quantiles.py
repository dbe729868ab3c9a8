import numpy as np
import pytest

from lacuna.operators.quantiles import (
    approximate_bin_counts,
    medians,
    quantile_bins,
    quantiles,
)
from lacuna.plans import imputation, inputs, preparation
from lacuna.schemas.trial import MEASURES
from lacuna.sources.tables import create_literal_table
from tests.support import NAN, to_sorted_pandas, collect_tuples

RNG = np.random.default_rng(1)
GROUPS = {
    **{f"size {size}": RNG.normal(size=size) for size in (1, 2, 3, 4, 5, 6, 7, 11)},
    "large": RNG.normal(size=1_000),
    "heaped": RNG.choice([0.0, 0.0, 0.0, 1.0, 2.5], size=901),
    "constant": np.full(300, 0.1),
    None: RNG.integers(0, 200, size=400).astype(float),
}


@pytest.fixture
def samples(spark):
    rows = [(name, float(value)) for name, sample in GROUPS.items() for value in sample]
    return create_literal_table(
        spark, [*rows, ("large", None), ("no values", None)], "name string, x double"
    )


def test_quantiles_match_numpy(samples, any_size):
    actual = {
        row.name: row for row in quantiles(samples, "x", ["name"], parts=5).collect()
    }
    assert actual.keys() == GROUPS.keys()
    for name, sample in GROUPS.items():
        assert actual[name].n == len(sample)
        assert actual[name].quantiles == pytest.approx(
            np.quantile(sample, np.linspace(0, 1, 6)), abs=1e-12
        )


def test_medians_match_numpy(samples, any_size):
    expected = {name: np.median(sample) for name, sample in GROUPS.items()}
    assert dict(medians(samples, "x", ["name"]).collect()) == expected


def test_quantile_bins_deduplicate_edges_and_are_right_inclusive(spark):
    df = create_literal_table(
        spark,
        [(x, 4.0) for x in [1, 1, 1, 1, 1, 2, 3, 4, 5, 6, 7, NAN]],
        "x double, flat double",
    )
    bin_counts = (
        quantile_bins(df, ["x", "flat"])
        .groupBy("feature", "bin", "lower_edge", "upper_edge")
        .count()
    )
    assert collect_tuples(bin_counts) == [
        ("flat", 0, 4, 4, 12),
        ("x", 0, 1, 3, 7),
        ("x", 1, 3, 5, 2),
        ("x", 2, 5, 7, 2),
    ]


def test_approximate_bins_of_degenerate_columns(spark):
    df = create_literal_table(
        spark, [(0.0, None), (-0.0, NAN), (0.0, None)], "zero double, unknown double"
    )
    assert collect_tuples(approximate_bin_counts(df, df.columns)) == [
        ("zero", 0, 0, 0, 3)
    ]


def test_approximate_bins_have_near_quintile_edges_and_exact_counts(
    spark, medium_tables
):
    readings = to_sorted_pandas(inputs.readings(spark, medium_tables))
    for variable, bins in to_sorted_pandas(
        preparation.quantile_bins_approx(spark, medium_tables), "bin"
    ).groupby("variable"):
        sample = readings[variable].dropna()
        assert [sample.min(), *bins.upper_edge] == [*bins.lower_edge, sample.max()]
        assert list(bins.value_count.cumsum()) == [
            (sample <= edge).sum() for edge in bins.upper_edge
        ]
        ranks = [
            ((sample < edge).mean(), (sample <= edge).mean())
            for edge in bins.upper_edge
        ]
        for probability in (0.2, 0.4, 0.6, 0.8):
            assert any(
                min_rank - 0.001 <= probability <= max_rank + 0.001
                for min_rank, max_rank in ranks
            )


def test_approximate_medians_are_within_rank_error_bound(spark, medium_tables):
    raw = to_sorted_pandas(inputs.records(spark, medium_tables), "row_id")[MEASURES]
    imputed = to_sorted_pandas(
        imputation.impute_median_approx(spark, medium_tables), "row_id"
    )
    assert (imputed.filled_cells == raw.isna().sum(axis=1)).all()
    for name in MEASURES:
        observed = raw[name].dropna()
        (fill_value,) = imputed[name][raw[name].isna()].unique()
        assert imputed[name][observed.index].equals(observed)
        assert (
            max((observed < fill_value).mean(), (observed > fill_value).mean()) <= 0.501
        )

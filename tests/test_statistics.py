"""Check significance tests and metrics against hand-calculated values."""

import pytest
from pyspark.sql import functions as F
from pytest import approx
from lacuna.operators.significance import chi_square, mann_whitney
from lacuna.sources.tables import create_literal_table
from tests.support import NAN


def run_mann_whitney(spark, first_sample, second_sample):
    rows = (
        [(x, False) for x in first_sample]
        + [(x, True) for x in second_sample]
        + [(9, None)]
    )
    return mann_whitney(
        create_literal_table(spark, rows, "x double, second boolean"),
        "x",
        F.col("second"),
    ).first()


def run_chi_square(spark, counts):
    rows = [
        (i, j)
        for i, row_counts in enumerate(counts)
        for j, count in enumerate(row_counts)
        for _ in range(count)
    ]
    return chi_square(
        create_literal_table(spark, [*rows, (0, None)], "i int, j int"), "i", "j"
    ).first()


def test_mann_whitney_with_ties(spark):
    result = run_mann_whitney(spark, [1, 2, 2, 3, NAN], [2, 4, 5, None])
    assert (result.first_count, result.second_count, result.u_statistic) == (4, 3, 2)
    assert result.p_value == approx(0.199090, abs=1e-6)
    assert run_mann_whitney(spark, [2, 4, 5], [1, 2, 2, 3]).p_value == result.p_value


def test_mann_whitney_with_degenerate_samples(spark):
    assert run_mann_whitney(spark, [7, 7], [7]).p_value == 1
    assert run_mann_whitney(spark, [1, 2], []) is None


@pytest.mark.parametrize(
    "counts, dof, statistic, p_value",
    [
        ([[10, 20], [20, 10]], 1, 5.4, 0.020137),
        ([[5, 5], [5, 6]], 1, 0.0, 1.0),
        ([[4, 0], [0, 4]], 1, 4.5, 0.033895),
        ([[2, 0, 0], [0, 1, 1]], 2, 4.0, 0.135335),
    ],
)
def test_chi_square_includes_empty_cells_and_applies_yates_correction(
    spark, counts, dof, statistic, p_value
):
    row_count = sum(map(sum, counts))
    assert run_chi_square(spark, counts) == (
        row_count,
        dof,
        approx(statistic),
        approx(p_value, abs=1e-6),
    )


def test_chi_square_requires_at_least_two_rows_and_columns(spark):
    assert run_chi_square(spark, [[3, 4]]) is None

import math

import pytest
from pyspark.sql import functions as F

from lacuna.operators.sampling import holdout_quotas, stratified_folds, stratified_split
from lacuna.plans import inputs, preparation
from lacuna.schemas.trial import FEATURES, MEASURES
from lacuna.sources.tables import create_literal_table
from tests.support import simulate_large_data, to_sorted_pandas, collect_tuples, values


@pytest.mark.parametrize(
    "sizes, quotas",
    [
        ([6, 2], [1, 1]),
        ([7, 1], [2, 0]),
        ([5, 5, 5], [1, 1, 2]),
        ([1], [1]),
        ([9, 3, 1], [3, 1, 0]),
    ],
)
def test_holdout_quotas_use_largest_remainder_method(spark, sizes, quotas):
    df = create_literal_table(
        spark,
        [(label,) for label, size in enumerate(sizes) for _ in range(size)],
        "y int",
    )
    assert values(holdout_quotas(df, "y"), "test_rows", "y") == quotas


def test_holdouts_have_exact_sizes_and_are_uncorrelated_with_row_order(
    spark, medium_tables
):
    holdouts = to_sorted_pandas(preparation.stratified_holdout(spark, medium_tables))
    assert set(holdouts.missing_feature) == set(FEATURES)
    for _, rows in holdouts.groupby("missing_feature"):
        is_test = rows.split == "test"
        assert is_test.sum() == math.ceil(len(rows) / 4)
        assert abs(rows.label[is_test].sum() - is_test.sum() * rows.label.mean()) <= 0.5
        assert abs(rows.row_id.corr(is_test)) < 0.06


def test_folds_are_balanced_overall_and_per_stratum(spark, medium_tables):
    raw = to_sorted_pandas(inputs.records(spark, medium_tables), "row_id")
    bins = to_sorted_pandas(
        preparation.quantile_bins(spark, medium_tables), "feature", "row_id"
    ).bin
    for feature, cells in to_sorted_pandas(
        preparation.stratified_folds(spark, medium_tables), "row_id"
    ).groupby("feature"):
        observed = raw[feature].dropna()
        assert list(cells.stratum) == list(
            bins[feature].astype(str) if feature in MEASURES else observed
        )
        assert list(cells.fold.value_counts().sort_index()) == [
            math.ceil((len(observed) - i) / 5) for i in range(5)
        ]
        sizes = cells.groupby(["stratum", "fold"]).size().unstack(fill_value=0)
        assert (sizes.max(axis=1) - sizes.min(axis=1)).max() <= 1
        assert abs(cells.fold.corr(cells.index.to_series())) < 0.06


def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(spark):
    df = spark.range(400).select(
        "id",
        (F.col("id") % 3).alias("y"),
        (F.col("id") % 5).cast("string").alias("word"),
    )

    def collect_assignments(input_df, seed=42):
        split_df = stratified_split(input_df, "id", "y", seed=seed)
        folds_df = stratified_folds(input_df, "id", ["y", "word"], seed=seed)
        return collect_tuples(split_df), collect_tuples(folds_df)

    expected = collect_assignments(df)
    with simulate_large_data(spark):
        assert collect_assignments(df.orderBy(F.desc("id")).repartition(5)) == expected
    assert all(
        reseeded != original
        for reseeded, original in zip(collect_assignments(df, seed=1), expected)
    )

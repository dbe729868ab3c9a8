"""Stratified holdouts and folds of exact size.

Rows are sampled in the order of a seeded hash of their key, so results are deterministic across storage layouts
and after executor loss. The key must be a unique integer, which guarantees there are no hash collisions.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lacuna.functions.columns import split_by_role
from lacuna.operators.joins import join_lookup
from lacuna.operators.quantiles import (
    contains_rank,
    rank_distinct_values,
    quantile_bins,
)
from lacuna.operators.reshape import unpivot_text
from lacuna.operators.slicing import with_row_id

SEED = 42
FOLDS = 5
TEST_SHARE = Fraction(1, 4)
TRAIN, TEST = "train", "test"


def holdout_quotas(
    df: DataFrame, label: str, by: Sequence[str] = (), test_share: Fraction = TEST_SHARE
) -> DataFrame:
    """Return the total ``rows`` and allocated ``test_rows`` for each group and class.

    A group's holdout size is ``test_share`` of its rows, rounded up. It is allocated to classes by the largest
    remainder method, breaking ties by the highest label.
    """
    window = Window.partitionBy(*by)
    counts = (
        df.groupBy(*by, label)
        .agg(F.count("*").alias("rows"))
        .withColumn("_all", F.sum("rows").over(window))
    )
    holdout_size = F.ceil(F.col("_all") * test_share.numerator / test_share.denominator)
    dividend = holdout_size.cast("decimal(19, 0)") * F.col("rows")
    quotas = counts.withColumns(
        {
            "_floor": F.call_function("div", dividend, "_all"),
            "_rest": dividend % F.col("_all"),
        }
    )
    remainder_rank = F.row_number().over(window.orderBy(F.desc("_rest"), F.desc(label)))
    gets_extra_row = remainder_rank <= holdout_size - F.sum("_floor").over(window)
    return quotas.select(
        *by,
        label,
        "rows",
        (F.col("_floor") + gets_extra_row.cast("int")).alias("test_rows"),
    )


def stratified_split(
    df: DataFrame,
    key: str,
    label: str,
    by: Sequence[str] = (),
    test_share: Fraction = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column: ``test`` for rows within each group's :func:`holdout_quotas`, otherwise ``train``.

    Only each class's threshold (the hash of its last test row) is computed, so the table itself is not shuffled.
    """
    stratum_cols = [*by, label]
    hashed_df = df.withColumn("_draw", _draw(seed, "holdout", by, key))
    quotas = holdout_quotas(df, label, by, test_share).drop("rows")
    hashes = join_lookup(hashed_df.select(*stratum_cols, "_draw"), quotas, stratum_cols)
    cutoffs = rank_distinct_values(
        hashes,
        "_draw",
        [*stratum_cols, "test_rows"],
        contains_rank(F.col("test_rows") - 1),
    )
    joined_df = join_lookup(
        hashed_df,
        cutoffs.select(*stratum_cols, F.col("_draw").alias("_last")),
        stratum_cols,
    )
    split = F.when(F.col("_draw") <= F.col("_last"), TEST).otherwise(TRAIN)
    return joined_df.withColumn("split", split).drop("_draw", "_last")


def stratified_folds(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Assign each column's observed values to 1-based folds, returning one row per ``feature`` and key.

    The ``stratum`` is the category for text and the equal-frequency bin for numbers. Values are assigned
    round-robin, stratum by stratum, so fold sizes differ by at most one, both overall and within every stratum.
    """
    numeric, categorical = split_by_role(df, columns)
    bins = quantile_bins(df, numeric, [key], folds).select(
        "feature", key, F.col("bin").cast("string").alias("stratum")
    )
    text_df = (
        unpivot_text(df, categorical, [key])
        .withColumnRenamed("category", "stratum")
        .dropna(subset=["stratum"])
    )
    hashed_df = bins.unionByName(text_df).withColumns(
        {
            "_turn": F.xxhash64(F.lit(seed), "stratum"),
            "_draw": _draw(seed, "folds", ["feature"], key),
        }
    )
    ranked_df = with_row_id(hashed_df, ["_turn", "_draw"], "_dealt", ["feature"])
    return ranked_df.select(
        "feature",
        key,
        "stratum",
        ((F.col("_dealt") - 1) % folds + 1).cast("int").alias("fold"),
    )


def _draw(seed: int, namespace: str, by: Sequence[str], key: str) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(namespace), *by, F.col(key).cast("bigint"))

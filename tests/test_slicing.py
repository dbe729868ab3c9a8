import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lacuna.operators.joins import Lookup, join_lookup
from lacuna.operators.slicing import (
    SLICE,
    SLICE_ROWS_SETTING,
    running_totals,
    slice_groups,
    slice_values,
    with_group_totals,
    with_row_id,
)
from lacuna.sources.tables import create_literal_table
from tests.support import configured, final_plan, collect_tuples, values


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half of the rows have a null key and a quarter share one hot key."""
    key_expr = "case when id % 2 = 0 then null when id % 4 = 1 then 'hot' else string(id % 400) end as key"
    return spark.range(0, 6_000, 1, 5).selectExpr(
        key_expr, "xxhash64(id) as at", "id % 7 as x"
    )


def test_small_groups_are_not_sliced(skewed):
    assert not slice_groups(skewed, ["key"], ["at"]).cut


def test_slice_values_skips_hot_groups_with_low_cardinality(skewed, large):
    assert not slice_values(skewed, ["key"], "x").cut
    assert slice_values(skewed, ["key"], "at").cut


def test_hot_groups_are_split_to_approximate_slice_size(spark, skewed):
    with configured(spark, {SLICE_ROWS_SETTING: 300}):
        slices = slice_groups(skewed, ["key"], ["at"])
    sizes_df = slices.rows.groupBy(*slices.keys).count()
    assert max(values(sizes_df, "count")) < 600
    assert set(values(sizes_df.filter(F.isnotnull(SLICE)), "key")) == {None, "hot"}


def test_slice_lookup_runs_in_join_codegen_stage(skewed, large):
    """Outside the join's codegen stage, the entire array of slice boundaries would be copied for every row."""
    plan_above_join = final_plan(slice_groups(skewed, ["key"], ["at"]).rows).split(
        "BroadcastHashJoin"
    )[0]
    stage_ids = re.findall(r"\*\((\d+)\)", plan_above_join)
    assert len(set(stage_ids)) == 1
    assert (
        len(stage_ids)
        == plan_above_join.count("Project") + plan_above_join.count("Generate") + 1
    )


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_totals_match_unsliced_window(skewed, any_size, by):
    expected_df = skewed.withColumn(
        "total", F.sum("x").over(Window.partitionBy(*by).orderBy("at"))
    )
    assert collect_tuples(
        running_totals(slice_groups(skewed, by, ["at"]), {"total": F.col("x")})
    ) == collect_tuples(expected_df)


@pytest.mark.parametrize("slice_rows", [20, 700])
def test_overlap_preserves_window_frames_across_slice_boundaries(
    spark, skewed, slice_rows
):
    with configured(spark, {SLICE_ROWS_SETTING: slice_rows}):
        slices = slice_groups(skewed, ["key"], ["at"], overlap=4)
    sliced_df = slices.with_window_columns(
        {"near": F.sum("x").over(slices.window.rowsBetween(-4, 4))}
    ).drop(SLICE)
    expected_df = skewed.withColumn(
        "near",
        F.sum("x").over(Window.partitionBy("key").orderBy("at").rowsBetween(-4, 4)),
    )
    assert collect_tuples(sliced_df) == collect_tuples(expected_df)


def test_row_ids_are_consecutive_and_independent_of_partitioning(skewed, any_size):
    assert values(
        with_row_id(skewed.repartition(7), ["at"]), "row_id", order="at"
    ) == list(range(1, 6_001))


def test_plan_stays_small_with_thousands_of_slices(spark, large):
    numbered_df = with_row_id(spark.range(300_000), ["id"])
    assert len(final_plan(numbered_df.filter("row_id != id + 1"))) < 30_000
    assert numbered_df.filter("row_id = id + 1").count() == 300_000


def test_group_totals_are_added_to_every_row(skewed, any_size):
    expected_df = skewed.withColumn("total", F.sum("x").over(Window.partitionBy("key")))
    assert collect_tuples(
        with_group_totals(skewed, ["key"], {"total": F.sum("x")})
    ) == collect_tuples(expected_df)


@pytest.mark.parametrize("how, rows", [("left", 6_000), ("inner", 4_500)])
def test_join_lookup_is_null_safe_and_does_not_duplicate_rows(
    spark, skewed, any_size, how, rows
):
    lookup_df = create_literal_table(
        spark,
        [(None, "none"), ("hot", "many"), ("unused", "?")],
        "key string, name string",
    )
    joined_names = values(join_lookup(skewed, lookup_df, ["key"], how), "name")
    assert (
        len(joined_names),
        joined_names.count("none"),
        joined_names.count("many"),
    ) == (rows, 3_000, 1_500)


def test_lookup_too_large_to_broadcast_spreads_hot_key_across_partitions(
    spark, skewed, large
):
    lookup = Lookup.of(skewed.groupBy("key").count())
    assert not lookup.small
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        joined_df = lookup.attach_to(skewed, ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
        assert len({row.task for row in joined_df.collect() if row.key == "hot"}) > 1

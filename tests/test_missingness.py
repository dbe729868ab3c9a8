from datetime import date

import pytest
from pyspark.sql import functions as F

from lacuna.functions.columns import CATEGORICAL, NUMERIC, feature_columns
from lacuna.operators import missingness
from lacuna.operators.dependence import missing_crosstab
from lacuna.operators.ordering import sort_report
from lacuna.operators.reshape import (
    nan_to_null,
    select_by_role,
    filter_report,
    union_with_label,
)
from lacuna.sources.tables import create_literal_table
from tests.support import NAN, collect_tuples, values

FEATURES = ["net.sales", "kind", "member"]


@pytest.fixture
def table(spark):
    rows = [
        (1, 1.0, "", True, None),
        (2, NAN, None, False, None),
        (3, None, "Missing", True, None),
    ]
    schema = "id bigint, `net.sales` double, kind string, member boolean, day date"
    return create_literal_table(
        spark, [*rows, (4, 4.0, "NA", True, date(2020, 1, 1))], schema
    )


def test_column_roles_are_inferred_from_data_types(table):
    assert feature_columns(table, ["id"]) == FEATURES
    assert select_by_role(table, NUMERIC, exclude=["id"]).columns == [
        "net.sales",
        "member",
    ]
    assert select_by_role(table, CATEGORICAL).columns == ["kind"]


def test_nan_is_missing_and_empty_string_is_not(table):
    summary = missingness.missing_summary(table, FEATURES)
    assert collect_tuples(summary) == [
        ("kind", 1, 25, 2),
        ("member", 0, 0, 3),
        ("net.sales", 2, 50, 1),
    ]
    assert values(nan_to_null(table), "net.sales", "id") == [1, None, None, 4]
    assert missingness.incomplete_columns(table, FEATURES) == ["net.sales", "kind"]
    assert collect_tuples(missingness.table_profile(table)) == [(4, 5, 6)]


def test_rows_are_split_and_dropped_by_missingness(table):
    statuses = values(missingness.split_by_missing(table, "net.sales"), "status", "id")
    assert statuses == ["observed", "missing", "missing", "observed"]
    assert values(
        missingness.drop_missing(table, ["net.sales", "kind"]), "id", "id"
    ) == [1, 4]


def test_crosstab_keeps_zero_counts_and_groups_nulls_under_missing_label(table):
    def get_counts(**options):
        crosstab = missing_crosstab(table, ["net.sales", "kind"], **options)
        return collect_tuples(
            crosstab.select("category", "observed_count", "missing_count")
        )

    assert get_counts() == [("", 1, 0), ("Missing", 0, 2), ("NA", 1, 0)]
    assert get_counts(label="?") == [
        ("", 1, 0),
        ("?", 0, 1),
        ("Missing", 0, 1),
        ("NA", 1, 0),
    ]


def test_reports_sort_missing_values_last(table):
    clean_df = nan_to_null(table)
    assert values(sort_report(clean_df, ["net.sales", "id"]), "id") == [1, 4, 2, 3]
    assert values(
        sort_report(clean_df, ["net.sales", "id"], descending=["net.sales"]), "id"
    ) == [4, 1, 2, 3]


def test_labelled_union_can_be_filtered_by_label(table):
    union_df = union_with_label({"all": table, "first": table.filter("id = 1")}, "part")
    assert filter_report(union_df, F.col("part") != "all", {"id": "kept"}).collect()[
        0
    ].asDict() == {"kept": 1}

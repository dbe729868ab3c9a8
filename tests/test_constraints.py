import pytest

from lacuna.operators import constraints
from lacuna.operators.constraints import Constraints, ConstraintViolation
from lacuna.operators.relational import join_first_n, join_on_key
from lacuna.sources.tables import create_literal_table
from tests.support import NAN, collect_tuples

TABLE_CONSTRAINTS = {
    "parent": Constraints("id", unique=("name",)),
    "child": Constraints("id", foreign_keys={"parent_id": "parent"}),
}


def make_parent_child_tables(spark, parent_rows, child_rows):
    return {
        "parent": create_literal_table(spark, parent_rows, "id bigint, name string"),
        "child": create_literal_table(
            spark, child_rows, "id bigint, parent_id bigint, x double"
        ),
    }


def test_reports_each_violation_type_once(spark):
    tables = make_parent_child_tables(
        spark,
        [(1, "a"), (1, "b"), (2, "b")],
        [(1, 2, 0), (2, 3, 0), (3, None, 0), (4, 1, 0)],
    )
    assert collect_tuples(
        constraints.all_key_violations(tables, TABLE_CONSTRAINTS)
    ) == [
        ("child", "parent_id", "null_value", None, 1),
        ("parent", "id", "duplicate_key", "1", 2),
        ("parent", "name", "duplicate_key", "b", 2),
    ]
    assert collect_tuples(
        constraints.all_foreign_key_violations(tables, TABLE_CONSTRAINTS)
    ) == [("child", "parent_id", 3, 1)]


def test_require_valid_accepts_valid_tables_and_raises_on_orphan_row(spark):
    constraints.require_valid(
        make_parent_child_tables(spark, [(1, "a")], [(1, 1, 0)]), TABLE_CONSTRAINTS
    )
    with pytest.raises(
        ConstraintViolation, match="child.parent_id: unknown_parent '9'"
    ):
        constraints.require_valid(
            make_parent_child_tables(spark, [(1, "a")], [(1, 9, 0)]), TABLE_CONSTRAINTS
        )


def test_parent_rejection_cascades_to_child_rows(spark):
    tables = make_parent_child_tables(
        spark,
        [(1, "a"), (1, "b"), (2, "c")],
        [(1, 1, 0), (2, 2, NAN), (2, 2, None), (None, 2, 0)],
    )
    validated = constraints.validate_tables(tables, TABLE_CONSTRAINTS)
    assert collect_tuples(constraints.accepted_rows(validated["child"])) == [
        (2, 2, None)
    ]
    assert collect_tuples(
        constraints.quarantine(validated).select("table_name", "id", "reason", "rows")
    ) == [
        ("child", None, constraints.INVALID_KEY, 1),
        ("child", 1, constraints.INVALID_FOREIGN_KEY, 1),
        ("child", 2, constraints.DUPLICATE_ROW, 1),
        ("parent", 1, constraints.INVALID_KEY, 1),
        ("parent", 1, constraints.INVALID_KEY, 1),
    ]


def test_join_first_n_matches_first_rows_of_sorted_join(spark):
    left = create_literal_table(
        spark,
        [(None, "a"), (0, "a"), (1, "b"), (1, None), (2, "a")],
        "key int, word string",
    )
    right = create_literal_table(
        spark, [(None, 0), (1, 3), (1, 3), (1, None), (2, 1)], "key int, x int"
    )
    assert (
        join_first_n([left, right], "key", n=5).collect()
        == collect_tuples(join_on_key([left, right], "key"))[:5]
    )


def test_join_first_n_avoids_row_explosion_on_hot_key(spark):
    left, right = (
        spark.range(300_000).selectExpr("id * 0 as key", f"id as {column}")
        for column in "ab"
    )
    assert join_first_n([left, right], "key", n=2).collect() == [(0, 0, 0), (0, 0, 1)]

"""Tests for change detection between two versions of a keyed table."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from lacuna.__main__ import main
from lacuna.jobs.database import database_changes
from lacuna.operators.changes import (
    change_counts,
    changed_cells,
    changed_rows,
    revised_rows,
)
from lacuna.schemas.trial import CUSTOMERS
from lacuna.sources.snapshots import publish_tables
from lacuna.sources.tables import read_table

NAN = float("nan")


def collect_counts(df) -> dict:
    return {tuple(row[:-1]): row[-1] for row in df.collect()}


def test_change_counts_match_reference_dict_diff(spark):
    rng, expected = random.Random(1), Counter()
    old, new = (
        {
            key: (rng.choice([None, 1.0, 2.0]), rng.choice([None, "", "a"]))
            for key in rng.sample(range(200), 150)
        }
        for _ in range(2)
    )
    old[None], new[None] = (1.0, "a"), (2.0, "a")
    for key in old.keys() | new.keys():
        if old.get(key) != new.get(key):
            expected[
                (
                    "added"
                    if key not in old
                    else "removed" if key not in new else "changed"
                ),
                None,
            ] += 1
        for column, old_value, new_value in zip(
            ["before", "a.b"], old.get(key, ()), new.get(key, ())
        ):
            if old_value != new_value:
                expected[
                    (
                        "filled"
                        if old_value is None
                        else "blanked" if new_value is None else "altered"
                    ),
                    column,
                ] += 1
    schema = "key long, before double, `a.b` string"
    tables = [
        spark.createDataFrame([(key, *row) for key, row in rows.items()], schema)
        for rows in (old, new)
    ]
    assert collect_counts(change_counts(changed_rows(*tables, ["key"]))) == expected


def test_matches_columns_by_name_and_treats_nan_as_null(spark):
    old_df = spark.createDataFrame(
        [(1, 5, NAN, "x"), (2, 6, NAN, None)],
        "id int, size int, score double, gone string",
    )
    new_df = spark.createDataFrame(
        [(None, 5, 1, 7), (None, 6, 2, None)],
        "score double, size long, id long, extra int",
    )
    cells_df = changed_cells(changed_rows(old_df, new_df, ["id"])).withColumn(
        "key", F.col("key.id")
    )
    assert sorted(cells_df.collect()) == [
        (1, "extra", "filled", None, "7"),
        (1, "gone", "blanked", "x", None),
    ]


def test_revised_rows_compares_only_first_and_last_record_per_key(spark):
    rows = [
        (1, 1, 10.0),
        (1, 2, 99.0),
        (1, 3, 10.0),
        (2, 9, 4.0),
        (2, 4, NAN),
        (3, 5, 1.0),
    ]
    revised_df = revised_rows(
        spark.createDataFrame(rows, "id long, turn long, value double"),
        ["id"],
        ["turn"],
    )
    assert revised_df.collect() == [((2,), "changed", (2, None), (2, 4.0))]


def test_diffs_snapshots_and_writes_changed_rows(spark, tmp_path, capsys):
    database_dir = str(tmp_path / "database")
    output_dir = str(tmp_path / "changes")
    for rows in ([(1, "a"), (2, None), (3, "c")], [(2, "b"), (3, "c"), (4, "d")]):
        customers_df = spark.createDataFrame(
            rows, "customer_id long, group_name string"
        )
        publish_tables(spark, {CUSTOMERS: customers_df}, database_dir, "customer_id")
    initial_changes_df = database_changes(spark, database_dir, output_dir, version=1)
    assert collect_counts(
        initial_changes_df.select("table_name", "change", "rows")
    ) == {(CUSTOMERS, "added"): 3}

    main(["changes", database_dir, output_dir])
    assert re.search(r"filled\| *group_name\| *1\|", capsys.readouterr().out)
    stored_df = read_table(spark, output_dir, f"{CUSTOMERS}_changes").select(
        "key.customer_id", "change"
    )
    assert sorted(stored_df.collect()) == [(1, "removed"), (2, "changed"), (4, "added")]
    assert database_changes(spark, database_dir, output_dir, since=2).count() == 0

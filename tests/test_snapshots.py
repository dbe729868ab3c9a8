"""Tests for atomic table publishing and bucketed joins."""

import re
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lacuna.__main__ import main
from lacuna.jobs import database, trial_reports
from lacuna.operators import relational
from lacuna.plans import inputs
from lacuna.schemas.trial import CUSTOMERS, IMPUTED, METHODS, RESULTS
from lacuna.sources import files
from lacuna.sources.buckets import BUCKET_ROWS_SETTING
from lacuna.sources.snapshots import Snapshot, publish_tables
from lacuna.sources.versions import VersionHistory
from tests.compare import assert_same_rows
from tests.support import configured, final_plan, collect_tuples

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}
SHUFFLE_BY_CUSTOMER = r"Exchange hashpartitioning\([^)]*customer_id"


def make_tagged_tables(spark, tag: int) -> dict:
    return {
        name: spark.range(3).withColumn("mark", F.lit(tag))
        for name in ("one", "two", "three")
    }


def marks(snapshot: Snapshot) -> set[int]:
    return {row.mark for df in snapshot.values() for row in df.collect()}


@pytest.mark.parametrize("failure", [RuntimeError, SystemExit], ids=["error", "crash"])
def test_interrupted_publish_is_not_visible_and_can_be_retried(
    spark, tmp_path, failure
):
    location = str(tmp_path / "it's a folder")
    visible_tags = []
    first_snapshot = publish_tables(spark, make_tagged_tables(spark, 1), location, "id")

    def record_tags_and_fail(table_name: str) -> None:
        visible_tags.append(marks(Snapshot.open(spark, location)))
        if table_name == "two":
            raise failure

    with pytest.raises(failure):
        publish_tables(
            spark, make_tagged_tables(spark, 2), location, "id", record_tags_and_fail
        )
    assert visible_tags == [{1}, {1}] and marks(Snapshot.open(spark, location)) == {1}
    assert collect_tuples(spark.sql("SELECT DISTINCT mark FROM one")) == [(1,)]
    assert len(VersionHistory(spark, location).unused()) == (failure is SystemExit)

    assert (
        publish_tables(
            spark, make_tagged_tables(spark, 2), location, "id"
        ).version.number
        == 2
    )
    assert marks(Snapshot.open(spark, location)) == {2} and marks(first_snapshot) == {1}
    assert collect_tuples(first_snapshot.query("SELECT DISTINCT mark FROM two")) == [
        (1,)
    ]


def test_earlier_version_can_be_read_and_restored(spark, tmp_path):
    history = VersionHistory(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        history.open()
    first = history.commit(lambda _: "first")
    second = history.commit(lambda _: "second")
    assert (history.open(1), history.open(), history.unused()) == (
        first,
        second,
        [first.folder],
    )
    history.restore(1)
    assert history.open() == first._replace(number=3) and history.unused(keep=2) == []


def test_commit_conflict_retries_with_next_version_number(spark, tmp_path, monkeypatch):
    history = VersionHistory(spark, str(tmp_path))
    original_create_whole = files.create_whole

    def create_after_concurrent_commit(*args) -> bool:
        monkeypatch.undo()
        history.commit(lambda _: "rival")
        return original_create_whole(*args)

    monkeypatch.setattr(files, "create_whole", create_after_concurrent_commit)
    history.commit(lambda _: "own")
    assert [history.open(number).content for number in history.numbers()] == [
        "rival",
        "own",
    ]


@pytest.fixture(scope="module", params=[10**6, 150], ids=["even", "hot"])
def published(request, spark, small_tables, tmp_path_factory) -> tuple[str, dict, bool]:
    """Publish a database in which one customer has half of the results.

    Return its location, the source tables, and whether that customer counts as a hot key.
    """
    records_df = inputs.records(spark, small_tables).withColumnRenamed(
        "row_id", "customer_id"
    )
    tables = database.build_raw_tables(
        records_df
    ) | database.build_imputed_version_tables(spark, {"gbt": records_df.fillna(7)})
    skewed_customer_id = F.when(
        F.col("result_id") % 2 == 0, records_df.first().customer_id
    ).otherwise(F.col("customer_id"))
    tables[RESULTS] = tables[RESULTS].withColumn("customer_id", skewed_customer_id)
    with configured(spark, {BUCKET_ROWS_SETTING: request.param}):
        database.replace_database(
            tables, location := str(tmp_path_factory.mktemp("database"))
        )
    # Simulate a new session, which starts with an empty catalog.
    for entry in spark.sql("SHOW TABLES LIKE 'lacuna_*'").collect():
        spark.sql(f"DROP TABLE {entry.tableName}")
    return location, tables, request.param == 150


def test_reports_join_published_tables_without_shuffle(spark, published, monkeypatch):
    (location, source_tables, has_hot_key), plans, original_materialize = (
        published,
        [],
        relational.materialize,
    )
    stored_tables = Snapshot.open(spark, location).stored
    assert [part.count() > 150 for part in stored_tables[RESULTS].parts] == [True] * (
        1 + has_hot_key
    )

    def record_plan_and_materialize(df):
        plans.append(final_plan(df))
        return original_materialize(df)

    def build_reports(tables) -> list:
        imputed = trial_reports.with_method_names(tables[IMPUTED], tables[METHODS])
        measures_df = trial_reports.get_imputed_measures(
            tables[CUSTOMERS], tables[RESULTS], imputed
        )
        return [
            measures_df,
            *(report.compute(tables) for report in database.REPORTS.values()),
        ]

    for actual_df, expected_df in zip(
        build_reports(stored_tables), build_reports(source_tables)
    ):
        assert_same_rows(actual_df.toArrow(), expected_df.toArrow())
    # Exclude hot-key parts, which are not bucketed: they rely on broadcasting their few customers or on a skew join.
    bucketed_names = (CUSTOMERS, RESULTS, IMPUTED)
    bucketed_tables = stored_tables | {
        name: replace(stored_tables[name], parts=stored_tables[name].parts[:1])
        for name in bucketed_names
    }
    with configured(spark, NO_BROADCASTS):
        assert re.search(
            SHUFFLE_BY_CUSTOMER,
            final_plan(database.REPORTS["query_2"].compute(source_tables)),
        )
        monkeypatch.setattr(relational, "materialize", record_plan_and_materialize)
        three_way_join_plan, *report_plans = map(
            final_plan, build_reports(bucketed_tables)
        )
    assert (
        three_way_join_plan.count("SortMergeJoin") == 2
        and "ShuffleQueryStage" not in three_way_join_plan
    )
    assert not re.search(SHUFFLE_BY_CUSTOMER, "".join(plans + report_plans))


def test_cli_restores_version_and_lists_its_tables(spark, published, capsys):
    location, source_tables, _ = published
    main(["restore", location, "1"])
    main(["tables", location, "--version", "2"])
    assert (
        len(
            re.findall(
                rf"customers\| *{source_tables[CUSTOMERS].count()}\|",
                capsys.readouterr().out,
            )
        )
        == 2
    )
    assert len(list(Path(location, "loads").iterdir())) == 1

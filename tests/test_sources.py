import json
from datetime import date, datetime
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lacuna.functions.csv_fields import MISSING_TOKENS
from lacuna.sources import csv, lines
from lacuna.sources.files import exists, write_text
from lacuna.sources.keyed_table import KeyedTable
from lacuna.sources.snapshots import publish_tables
from lacuna.sources.tables import create_literal_table, stage
from lacuna.sources.workspace import (
    CHECKPOINT_SETTING,
    new_temp_path,
    scratch_folder,
    get_shared_folder,
)
from tests.support import NAN, configured, exported, collect_tuples, values


def test_schema_is_inferred_after_missing_tokens_become_null(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'x.y,whole,flag,word,blank\n1.5,1,True, NA,\nNA,null,,1d,N/A\n,3,false,"a,b",\n'
    )
    df = csv.read_csv(spark, str(tmp_path))
    assert [dtype for _, dtype in df.dtypes] == [
        "double",
        "bigint",
        "boolean",
        "string",
        "double",
    ]
    assert df.collect() == [
        (1.5, 1, True, " NA", None),
        (None, None, None, "1d", None),
        (None, 3, False, "a,b", None),
    ]


def test_missing_tokens_become_null_with_explicit_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "A,B\n" + "".join(f"{token},{token}\n" for token in MISSING_TOKENS)
    )
    df = csv.read_csv(spark, str(tmp_path), StructType.fromDDL("x double, word string"))
    assert df.collect() == [(None, None)] * len(MISSING_TOKENS)


def test_read_time_series_unions_splits_and_parses_dates(spark, tmp_path):
    (tmp_path / "train.csv").write_text("date,x\n2016-12-31,1.5\n")
    (tmp_path / "test.csv").write_text("date,x\n2017-01-01,2\n")
    series_df = csv.read_time_series(
        spark, {split: str(tmp_path / f"{split}.csv") for split in ("train", "test")}
    )
    assert collect_tuples(series_df) == [
        (date(2016, 12, 31), 1.5, "train"),
        (date(2017, 1, 1), 2, "test"),
    ]


def test_csv_export_round_trips_arbitrary_strings(spark, tmp_path):
    alphabet = ['"', ",", "\\", "\n", "\r", " ", "\t", "#", "a", "\0", "\ufeff", "😀"]
    words = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(alphabet, repeat=length)
    ]
    words += ["NA", "x" * 50_000]
    df = create_literal_table(
        spark,
        [(word, i, word) for i, word in enumerate(words)],
        "a string, id int, b string",
    )
    csv.write_csv(df, str(tmp_path))
    assert collect_tuples(
        csv.read_export(spark, str(tmp_path), df.schema)
    ) == collect_tuples(df)


def test_write_csv_overwrites_previous_export_and_writes_nan_as_null(spark, tmp_path):
    timestamp = datetime(2016, 10, 16, 0, 30, 0, 123456)
    df = create_literal_table(
        spark,
        [(NAN, "", None), (0.1 + 0.2, "a", timestamp)],
        "x double, word string, at timestamp_ntz",
    )
    csv.write_csv(df.union(df), str(tmp_path))
    csv.write_csv(df, str(tmp_path))
    assert collect_tuples(csv.read_export(spark, str(tmp_path), df.schema)) == [
        (None, None, None),
        (0.1 + 0.2, "a", timestamp),
    ]


def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("keep")
    for target in (tmp_path, tmp_path / "thesis.txt"):
        with pytest.raises(FileExistsError, match="thesis.txt"):
            csv.write_csv(spark.range(1), str(target))
    assert (tmp_path / "thesis.txt").read_text() == "keep"


def test_export_query_on_published_table_preserves_sort_order(spark, tmp_path):
    publish_tables(
        spark, {"published_numbers": spark.range(0, 50, 1, 4)}, str(tmp_path)
    )
    csv.export_query(
        spark,
        "SELECT id FROM published_numbers ORDER BY id DESC",
        str(tmp_path / "report"),
    )
    assert [int(record["id"]) for record in exported(tmp_path / "report")] == list(
        range(49, -1, -1)
    )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    for file_name, line_count in (("a.csv", 500), ("b.csv", 3)):
        (tmp_path / file_name).write_text(
            "".join(f"{line_no}\r\n" for line_no in range(1, line_count + 1))
        )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 300}):
        rows = lines.read_lines(spark, str(tmp_path)).collect()
    assert len(rows) == 503
    assert all(row.line_text == str(row.line_no) for row in rows)


def test_every_data_line_is_accepted_or_rejected_with_a_reason(spark):
    # Synthetic input with deliberately malformed lines.
    long_field = '""x' * 20_000
    raw_lines = [
        "word,x",
        "",
        "a",
        '"a,""b""", 1e2 ',
        f'"{long_field}"',
        'a"b,1',
        '"open,1',
        "a,1,",
        "a,one",
        "a,1e999",
    ]
    lines_df = create_literal_table(
        spark, enumerate(raw_lines, start=1), "line_no bigint, line_text string"
    )
    parsed_df = lines.parse_lines(lines_df, StructType.fromDDL("word string, x double"))
    assert collect_tuples(lines.get_valid_records(parsed_df)) == [
        (3, "a", None),
        (4, 'a,"b"', 100),
        (5, '"x' * 20_000, None),
    ]
    reasons = values(
        lines.get_rejected_lines(parsed_df, []), lines.REJECT_REASON, "line_no"
    )
    assert reasons == [
        "misplaced quote",
        "misplaced quote",
        "too many fields",
        "bad x",
        "bad x",
    ]


class TestKeyedTable:
    SCHEMA = "key int, version int, word string"

    @pytest.fixture
    def table(self, spark, tmp_path):
        partition_expr = (F.col("key") / 10).cast("int")
        table = KeyedTable(
            spark,
            str(tmp_path),
            StructType.fromDDL(self.SCHEMA),
            ["key"],
            ["version"],
            partition_expr,
        )
        assert table.read().isEmpty()
        table.merge(
            create_literal_table(
                spark, [(1, 2, "new"), (1, 1, "old"), (11, 1, "other")], self.SCHEMA
            )
        )
        return table

    def test_merge_keeps_entire_latest_row_and_skips_unaffected_partitions(
        self, spark, table
    ):
        table.merge(
            create_literal_table(
                spark, [(1, 1, "old"), (2, 1, "first"), (2, 2, None)], self.SCHEMA
            )
        )
        assert collect_tuples(table.read()) == [
            (1, 2, "new"),
            (2, 2, None),
            (11, 1, "other"),
        ]
        assert table.layers() == {0: {2: 5}, 1: {1: 1}}

    def test_small_batches_append_layers_until_compaction_threshold(
        self, spark, table, tmp_path
    ):
        table.merge(create_literal_table(spark, [(1, 2, "tie")], self.SCHEMA))
        assert (
            table.layers()[0] == {1: 2, 2: 1}
            and spark.read.parquet(str(tmp_path / "2")).count() == 1
        )
        assert collect_tuples(table.read()) == [(1, 2, "tie"), (11, 1, "other")]
        table.merge(create_literal_table(spark, [(1, 0, "stale")], self.SCHEMA))
        assert list(table.layers()[0]) == [3] and collect_tuples(table.read([0])) == [
            (1, 2, "tie")
        ]

    def test_manifest_without_layers_is_readable(self, spark, table, tmp_path):
        rows_before = collect_tuples(table.read())
        write_text(
            spark, str(tmp_path / "1" / "_current.json"), json.dumps({0: 1, 1: 1})
        )
        assert collect_tuples(table.read()) == rows_before

    def test_write_failure_during_merge_leaves_table_unchanged(self, spark, table):
        rows_before = collect_tuples(table.read())
        with pytest.raises(Exception, match="lost"):
            table.merge(
                spark.range(2).selectExpr(
                    "int(id) key", "9 version", "string(raise_error('lost')) word"
                )
            )
        assert collect_tuples(table.read()) == rows_before

    def test_truncated_manifest_is_ignored_and_next_merge_succeeds(
        self, spark, table, tmp_path
    ):
        (tmp_path / "2").mkdir()
        (tmp_path / "2" / "_current.json").write_text(json.dumps({0: 2, 1: 1})[:-3])
        table.merge(create_literal_table(spark, [(11, 2, "later")], self.SCHEMA))
        assert collect_tuples(table.read()) == [(1, 2, "new"), (11, 2, "later")]


def test_temp_path_is_under_configured_checkpoint_folder(spark):
    assert new_temp_path(spark, "job").startswith(spark.conf.get(CHECKPOINT_SETTING))


def test_scratch_folder_is_deleted_on_exit_without_affecting_other_data(spark):
    staged_df = stage(spark.range(3))
    with scratch_folder(spark, "test") as scratch_path:
        assert stage(spark.range(5), within=scratch_path).count() == 5
    assert not exists(spark, scratch_path) and staged_df.count() == 3


@pytest.mark.parametrize("folder", [None, "file:///scratch"])
def test_cluster_without_shared_folder_raises(folder):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: folder),
    )
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_folder(fake_spark)

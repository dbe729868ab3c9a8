"""Multiline CSV parsing, checked against Python's ``csv`` reader. All malformed input is synthetic test data."""

import csv
import random
from collections.abc import Iterator

import pandas as pd
import pytest
from lacuna.plans import files, inputs
from lacuna.sources.csv import read_csv
from lacuna.sources.tables import read_table, table_path
from tests.support import to_sorted_pandas, collect_tuples


def parse_reference_records(file_id: object, lines: list[str]) -> Iterator[tuple]:
    """Yield each record's metadata and fields. Only a record with an unclosed quote consumes the empty sentinel line."""
    reader = csv.reader([f"{line}\n" for line in [*lines, ""]])
    last_line = 0
    header_width = None
    record_no = 0
    for fields in reader:
        first_line = last_line + 1
        last_line = min(reader.line_num, len(lines))
        location = (file_id, record_no, first_line, last_line)
        text = "\n".join(lines[first_line - 1 : last_line])
        if fields and reader.line_num > len(lines):
            yield *location, "unclosed", None, text, None
        elif fields:
            header_width = header_width or len(fields)
            status = (
                "header"
                if not record_no
                else "overlong" if len(fields) > header_width else "accepted"
            )
            yield *location, status, len(fields), text, fields
            record_no += 1


def read_partner_records(data_dir: str) -> list[tuple]:
    lines = pd.read_parquet(
        table_path(data_dir, inputs.PARTNER_LINES_TABLE)
    ).sort_values("line_no")
    return [
        record
        for file_id, file_lines in lines.groupby("file_id")
        for record in parse_reference_records(file_id, list(file_lines.line_text))
    ]


def random_csv_lines(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices('"",,a\\ é', k=rng.choice([0, 1, 3, 6])))
        for _ in range(count)
    ]


EDGE_CASE_FILES = {
    "a": random_csv_lines(1, 1_500),
    "b": random_csv_lines(2, 20),
    "c": [
        "",
        "x,y",
        '1,"long',
        *["plain, text"] * 400,
        'remark"',
        '2,"cut',
        *["off"] * 200,
    ],
    "d": ['"'] * 301,
    "e": ["", ""],
}


def test_partner_records_match_python_csv_reader(spark, medium_tables):
    expected = [record[:-1] for record in read_partner_records(medium_tables)]
    assert collect_tuples(files.read_multiline_csv(spark, medium_tables)) == expected


def test_partner_records_are_parsed_with_per_file_headers(spark, small_tables):
    ingested = to_sorted_pandas(
        files.ingest_partner_csv(spark, small_tables), "file_id", "line_no"
    )
    expected = {}
    headers = {}
    for file_id, _, line_no, _, status, _, text, fields in read_partner_records(
        small_tables
    ):
        header_text, column_names = headers.setdefault(file_id, (text, fields))
        if status == "accepted" and text != header_text:
            expected[file_id, line_no] = dict(
                reversed([*zip(column_names, fields)])
            ).get("Remark", "")
    assert list(ingested.index) == list(expected) and list(
        ingested.customer_id
    ) == list(range(1, len(ingested) + 1))
    multiline_remarks = {
        location: remark for location, remark in expected.items() if "\n" in remark
    }
    assert (
        multiline_remarks
        and dict(ingested.Remark[list(multiline_remarks)]) == multiline_remarks
    )


def test_multiline_csv_export_round_trips_with_inferred_schema(spark, medium_tables):
    expected = to_sorted_pandas(
        inputs.read_responses(spark, medium_tables), "response_id"
    )
    actual = to_sorted_pandas(
        files.reread_exported_csv(spark, medium_tables), "response_id"
    )
    is_multiline = expected.remark.str.contains("\n", na=False)
    assert is_multiline.any() and actual.remark[is_multiline].equals(
        expected.remark[is_multiline]
    )
    assert actual.basket_value.equals(
        expected.basket_value
    ) and actual.newsletter.equals(expected.newsletter)

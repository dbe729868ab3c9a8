"""Date parsing with inferred formats. The invalid dates are synthetic test data."""

import re
from collections import defaultdict
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from lacuna.__main__ import main
from lacuna.functions.csv_fields import MISSING_TOKENS
from lacuna.functions.dates import DATE_FORMATS, parse_time
from lacuna.jobs import partner_files
from lacuna.plans import files
from lacuna.sources.csv import read_time_series
from lacuna.sources.tables import create_literal_table, read_table
from tests.support import collect_tuples
from tests.test_records import read_partner_records


def parse_with_strptime(text: str, fmt: str) -> datetime | None:
    pattern = re.sub("[yMd]", "9", re.escape(fmt)) + r"([ T]99:99(:99(\.9{1,6})?)?)?"
    if not re.fullmatch(pattern, re.sub("[0-9]", "9", text)):
        return None
    date_format = fmt.replace("dd", "%d").replace("yyyy", "%Y").replace("MM", "%m")
    time_format = ["", "%H:%M", "%H:%M:%S", "%H:%M:%S.%f"][
        len(re.findall("[:.]", text[10:]))
    ]
    try:
        return datetime.strptime(text, date_format + text[10:11] + time_format)
    except ValueError:
        return None


def test_parse_time_matches_strptime_for_every_format(spark):
    days = [
        "2016-02-29",
        "2015-02-29",
        "1582-10-10",
        "0000-01-01",
        "0001/01/01",
        "2016/10/16",
        "12/13/2015",
    ]
    days += [
        "13/12/2015",
        "31.04.2015",
        "30.04.2015",
        "30x04x2015",
        "2015-1-01",
        " 2015-01-01",
        "٢٠١٥-01-01",
    ]
    times = [
        "",
        " ",
        "\n",
        "T00:30",
        " 23:59:59.999999",
        " 24:00",
        " 12:60",
        " 12:00:60",
        "T1:00",
        " 12:00:00.",
    ]
    texts = [
        day + time
        for day, time in product(
            days, [*times, "T12:00Z", " 12:00:00.5", " 12:00:00.1234567"]
        )
    ]
    parsed_columns = [parse_time(F.col("text"), fmt) for fmt in DATE_FORMATS]
    parsed_df = create_literal_table(spark, zip(texts), "text string").select(
        parsed_columns
    )
    assert parsed_df.collect() == [
        tuple(parse_with_strptime(text, fmt) for fmt in DATE_FORMATS) for text in texts
    ]
    with pytest.raises(ValueError, match="once each"):
        parse_time(F.col("text"), "d/M/yy")


def test_partner_dates_match_reference_parser(spark, medium_tables, large):
    dates_by_file = defaultdict(dict)
    headers = {}
    expected = []
    for file_id, _, line_no, _, status, _, _, fields in read_partner_records(
        medium_tables
    ):
        column_names = headers.setdefault(file_id, fields)
        if status == "accepted" and column_names.count("date") == 1:
            dates_by_file[file_id][line_no] = dict(zip(column_names, fields)).get(
                "date", ""
            )
    for file_id, raw_dates in dates_by_file.items():
        match_counts = sorted(
            (
                sum(
                    bool(parse_with_strptime(text, fmt)) for text in raw_dates.values()
                ),
                fmt,
            )
            for fmt in DATE_FORMATS
        )
        fmt = match_counts[-1][1] if match_counts[-1][0] > match_counts[-2][0] else None
        for line_no, text in raw_dates.items():
            parsed_at = fmt and parse_with_strptime(text, fmt)
            status = (
                "missing"
                if text in MISSING_TOKENS
                else "refused" if not fmt else "parsed" if parsed_at else "invalid"
            )
            expected.append((file_id, line_no, fmt, status, parsed_at))
    assert collect_tuples(files.ingest_dated_csv(spark, medium_tables)) == expected


def test_dates_command_infers_format_per_file_and_quarantines_rejects(spark, tmp_path):
    (source := tmp_path / "in").mkdir()
    contents = [
        "day\n03/04/2015\n13/04/2015\n04/14/2015\n15/04/2015",
        "day\n03/04/2015\nNA",
        "day,day\n1,2",
    ]
    for index, content in enumerate([*contents, "day\nsoon"]):
        (source / f"{index}.csv").write_text(content)
    main(
        ["dates", str(source), output := str(tmp_path / "out"), "--date-column", "day"]
    )
    accepted_days = collect_tuples(
        read_table(spark, output, partner_files.DATED_RECORDS).select(
            F.day("parsed_at")
        )
    )
    assert accepted_days == [(None,), (3,), (13,), (15,)]
    assert collect_tuples(
        read_table(spark, output, partner_files.REJECTED_DATES).select(
            "line_no", "reject_reason"
        )
    ) == [
        (2, "ambiguous between MM/dd/yyyy and dd/MM/yyyy"),
        (2, "no known form fits"),
        (4, "not dd/MM/yyyy"),
    ]
    assert (
        read_table(spark, output, partner_files.DATED_FILES)
        .filter("date_fault IS NOT NULL")
        .count()
        == 3
    )


def test_read_time_series_parses_mixed_formats_and_rejects_ambiguous_or_invalid_dates(
    spark, tmp_path
):
    def read_splits(train: str, test: str, **options) -> list[tuple]:
        for split, dates in (("train", train), ("test", test)):
            (tmp_path / split).write_text(
                "date,x\n" + "".join(f"{text},1\n" for text in dates.split(";"))
            )
        return collect_tuples(
            read_time_series(
                spark,
                {split: str(tmp_path / split) for split in ("train", "test")},
                **options,
            )
        )

    assert read_splits("13.01.2016;NA", "2017-01-01 05:30") == [
        (None, 1, "train"),
        (datetime(2016, 1, 13), 1, "train"),
        (datetime(2017, 1, 1, 5, 30), 1, "test"),
    ]
    assert read_splits("01/02/2016", "NA", forms=["dd/MM/yyyy"])[-1] == (
        date(2016, 2, 1),
        1,
        "train",
    )
    with pytest.raises(ValueError, match="train: ambiguous"):
        read_splits("01/02/2016", "13/02/2017")
    with pytest.raises(ValueError, match="test: 1 are not yyyy-MM-dd"):
        read_splits("2016-01-01", "2017-01-01;2017-02-30")

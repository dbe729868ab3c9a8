import random
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lacuna.llm import line_dedup, line_groups, line_segments
from lacuna.llm.edit_distance import Lines
from lacuna.llm.line_dedup import (
    LineRule,
    dedup_lines,
    find_duplicate_lines,
    drop_duplicate_lines,
)
from lacuna.sources.tables import create_literal_table
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text
from tests.support import configured, collect_tuples


def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def add_typos(line: str, n_edits: int, rng: random.Random) -> str:
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randint(0, len(line)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        line = line[:pos] + n_inserted * rng.choice("ab😀é") + line[pos + n_deleted :]
    return line


@pytest.mark.parametrize("limit", [0, 1, 2, 5, 30, 31, 70])
def test_banded_edit_distance_matches_full_levenshtein(limit):
    rng = random.Random(limit)
    originals = ["".join(rng.choices("ab😀", k=rng.randint(0, 80))) for _ in range(400)]
    originals[:100] = [
        (line[: rng.choice([1, 2, 3, 50])] * 150)[:150] + line[:20]
        for line in originals[:100]
    ]
    variants = [
        add_typos(line, rng.randint(0, 2 * limit + 2), rng) for line in originals
    ]
    actual = Lines(pa.array(originals + variants)).distances(
        np.arange(400), np.arange(400, 800), limit
    )
    assert actual.tolist() == [
        min(levenshtein(*pair), limit + 1) for pair in zip(originals, variants)
    ]


@pytest.mark.parametrize("size", [20, 100, 400, 3000])
def test_sketches_keep_near_duplicates_and_prune_half_matching_lines(size):
    rng = random.Random(size)
    originals = ["".join(rng.choices("cdefghijklmnopqrs ", k=size)) for _ in range(100)]
    near_duplicates = [add_typos(line, size // 20, rng) for line in originals]
    half_matches = [line[: size // 2] + line[size // 2 :].upper() for line in originals]
    lines = originals + near_duplicates + half_matches
    indices = np.arange(100)
    sketches = line_groups.Sketches(
        pa.array(lines), np.array([len(line) for line in lines]), LineRule()
    )
    assert sketches.close(np.stack([indices, indices + 100])).all()
    assert not sketches.close(np.stack([indices, indices + 200])).any()


@pytest.mark.parametrize(
    ("rule", "batch_rows"),
    [
        (LineRule(), 1),
        (LineRule(15, tile_lines=8, max_copies=1000), 10_000),
        (LineRule(15, 8, max_copies=0), 7),
    ],
    ids=["whole", "tiled", "postings"],
)
def test_earliest_source_per_line_matches_brute_force(spark, rule, batch_rows):
    rng = random.Random(2)
    base_lines = [
        random_text(seed, 20)[:size]
        for seed, size in enumerate([4, 13, 23, 25, 30, 41])
    ] + ["ab" * 14]
    doc_lines = [
        [add_typos(rng.choice(base_lines), rng.randint(0, 3), rng) for _ in range(4)]
        for _ in range(45)
    ]
    line_rows = [
        (doc_id, line_no, line)
        for doc_id, lines in enumerate(doc_lines)
        for line_no, line in enumerate(lines)
    ]
    expected = []
    for index, (doc_id, line_no, line) in enumerate(line_rows):
        for source_id, source_line_no, source_line in line_rows[:index]:
            max_edits = max(len(line), len(source_line)) * rule.edit_percent // 100
            if line.strip() and abs(len(line) - len(source_line)) <= max_edits >= (
                distance := levenshtein(line, source_line)
            ):
                expected.append((doc_id, line_no, source_id, source_line_no, distance))
                break
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        duplicates_df = find_duplicate_lines(
            documents(spark, enumerate(map("\n".join, doc_lines))), rule
        )
    assert (
        collect_tuples(
            duplicates_df.select(
                "doc_id", "line_no", "source.doc_id", "source.line_no", "distance"
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "rule",
    [LineRule(), LineRule(tile_lines=8, max_copies=1000)],
    ids=["whole", "tiled"],
)
def test_earliest_source_for_longer_lines_matches_brute_force(spark, rule):
    # Synthetic lines with injected typos.
    rng = random.Random(5)
    base_lines = [random_text(size, 40)[:size] for size in (58, 60, 77, 100, 133)] + [
        "abc" * 27
    ]
    lines = [
        add_typos(rng.choice(base_lines), rng.randint(0, 6), rng) for _ in range(90)
    ]
    expected = []
    for doc_id, line in enumerate(lines):
        for source_id, source_line in enumerate(lines[:doc_id]):
            max_edits = max(len(line), len(source_line)) // 20
            if (
                abs(len(line) - len(source_line))
                <= max_edits
                >= (distance := levenshtein(line, source_line))
            ):
                expected.append((doc_id, source_id, distance))
                break
    duplicates_df = find_duplicate_lines(documents(spark, enumerate(lines)), rule)
    assert (
        collect_tuples(duplicates_df.select("doc_id", "source.doc_id", "distance"))
        == expected
    )


@pytest.mark.parametrize(
    "rule", [LineRule(), LineRule(max_copies=0)], ids=["bands", "postings"]
)
def test_lines_match_only_within_five_percent_edit_distance(spark, rule):
    # Synthetic pairs with evenly spaced edits, so that as few segments as possible stay intact.
    lines, expected = [], []
    for size, replacement, extra_edits, order in product(
        [60, 200, 619, 620, 5000], ["#", ""], [0, 1], [1, -1]
    ):
        line, n_edits = random_text(len(lines), size)[:size], size // 20 + extra_edits
        edit_positions = {
            (2 * step + 1) * size // (2 * n_edits) for step in range(n_edits)
        }
        lines += [
            line,
            "".join(
                replacement if pos in edit_positions else char
                for pos, char in enumerate(line)
            ),
        ][::order]
        expected += [] if extra_edits else [(len(lines) - 1, len(lines) - 2, n_edits)]
    duplicates_df = find_duplicate_lines(documents(spark, enumerate(lines)), rule)
    assert (
        collect_tuples(duplicates_df.select("doc_id", "source.doc_id", "distance"))
        == expected
    )


def make_template_lines(count: int) -> list[str]:
    """Generate synthetic 100-character log lines that differ only in a random ID."""
    rng = random.Random(count)
    prefix = "The nightly export of the table with id "
    suffix = " finished without warnings and was archived."
    return [f"{prefix}{rng.getrandbits(64):016x}{suffix}" for _ in range(count)]


def test_flags_only_injected_duplicates_among_templated_lines(spark):
    lines = make_template_lines(1500)
    source_ids = random.Random(1).sample(range(len(lines)), 40)
    lines += [
        f"#{lines[source_id][:45]}#{lines[source_id][46:]}" for source_id in source_ids
    ]
    docs_df = documents(spark, enumerate(lines))
    # Only the large partition has enough lines for its task to detect the segments as hot keys.
    skewed_df = (
        docs_df.filter("doc_id < 1520")
        .repartition(1)
        .union(docs_df.filter("doc_id >= 1520").repartition(2))
    )
    duplicates_df = find_duplicate_lines(
        skewed_df, LineRule(tile_lines=400, max_copies=0)
    )
    expected = [
        (1500 + index, source_id, 2) for index, source_id in enumerate(source_ids)
    ]
    assert (
        collect_tuples(duplicates_df.select("doc_id", "source.doc_id", "distance"))
        == expected
    )


def test_shuffle_bytes_scale_linearly_with_small_tiles_and_no_filter(
    spark, monkeypatch
):
    original_postings = line_segments._postings
    original_compare = line_groups._compare
    shuffle_bytes = []

    def record_bytes(df, *columns):
        shuffle_bytes[-1] += df.agg(F.sum(sum(map(F.octet_length, columns)))).first()[0]
        return df

    monkeypatch.setattr(
        line_segments,
        "_postings",
        lambda *args: record_bytes(original_postings(*args), "codes", "members"),
    )
    monkeypatch.setattr(
        line_groups,
        "_compare",
        lambda tiles_df, rule: original_compare(record_bytes(tiles_df, "line"), rule),
    )
    for count in (500, 2000):
        rng = random.Random(count)
        lines = [
            "".join(rng.choices("abcdefgh ", k=rng.randint(180, 500)))
            for _ in range(count)
        ]
        lines += [add_typos(line, 8, rng) for line in lines[: count // 4]]
        shuffle_bytes.append(0)
        duplicates_df = find_duplicate_lines(
            documents(spark, enumerate(lines)), LineRule(tile_lines=8, filter_bytes=0)
        )
        assert collect_tuples(duplicates_df.select("doc_id", "source.doc_id")) == [
            (count + index, index) for index in range(count // 4)
        ]
    assert shuffle_bytes[1] / shuffle_bytes[0] == pytest.approx(4, rel=0.1)


def test_near_duplicates_are_reported_once_with_duplicate_rows_and_null_ids(
    spark, large
):
    line = random_text(7, 40)
    rows = [(None, f"{line}!"), *[(1, f"x\n{line}")] * 50, (1, f"?{line}"), (2, None)]
    duplicates_df = find_duplicate_lines(documents(spark, rows), LineRule(max_copies=0))
    assert collect_tuples(
        duplicates_df.select("doc_id", "line_no", "source.doc_id", "distance")
    ) == [(1, 0, None, 2), (1, 1, None, 1)]


def test_zero_edit_percent_matches_only_exact_duplicates(spark):
    line = random_text(8, 40)
    rule = LineRule(edit_percent=0, max_copies=0)
    duplicates_df = find_duplicate_lines(
        documents(spark, enumerate([line, f"{line}!", line])), rule
    )
    assert collect_tuples(duplicates_df.select("doc_id", "source.doc_id")) == [(2, 0)]


def test_removes_later_duplicates_and_preserves_blank_lines(spark, any_size):
    line = random_text(1, 3000)
    unique_line = random_text(2, 9)
    rows = [
        (1, f"{line}\n\nOK\n\nOK", 0),
        (2, f"X{line[1:-1]}\n\n{unique_line}\n", 0),
        (3, f"OK\n\n{line}", 0),
        (4, " ", 0),
    ]
    docs_df = create_literal_table(
        spark, rows, "doc_id long, text string, n_chars long"
    )
    assert collect_tuples(dedup_lines(docs_df)) == [
        (1, f"{line}\n\nOK\n", 5, [4], [1]),
        (2, f"\n{unique_line}\n", 4, [0], [1]),
        (3, "", 3, [0, 2], [1]),
        (4, " ", 1, [], []),
    ]
    deduped_df = drop_duplicate_lines(docs_df, length_column="n_chars")
    assert collect_tuples(deduped_df.drop("text")) == [
        (1, len(line) + 5),
        (2, len(unique_line) + 2),
        (4, 0),
    ]


def test_edge_case_rows_without_duplicate_lines_are_unchanged(spark, odd_docs, large):
    deduped_df = drop_duplicate_lines(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert collect_tuples(deduped_df.select("doc_id", "text")) == collect_tuples(
        documents(spark, EDGE_CASE_ROWS)
    )


def test_empty_input_returns_no_rows(no_docs):
    assert dedup_lines(no_docs).count() == 0


@pytest.mark.parametrize("sizes", [(95, 125), (100, 100)], ids=["by length", "by hash"])
def test_size_limited_batches_find_all_matches(spark, monkeypatch, sizes):
    # Synthetic lines with injected typos.
    rng = random.Random(3)
    original_postings = line_segments._postings
    batches = []
    lines = [
        "".join(rng.choices("abcdefgh ", k=rng.randint(*sizes))) for _ in range(150)
    ]
    near_duplicates = [
        add_typos(line, 4, rng) if sizes[0] < sizes[1] else f"{line[:30]}##{line[32:]}"
        for line in lines
    ]
    monkeypatch.setattr(
        line_segments,
        "_postings",
        lambda *args: batches.append(args[2]) or original_postings(*args),
    )
    duplicates_df = find_duplicate_lines(
        documents(spark, enumerate(lines + near_duplicates)),
        LineRule(max_copies=0, wave_segments=700),
    )
    assert collect_tuples(duplicates_df.select("doc_id", "source.doc_id")) == [
        (150 + index, index) for index in range(150)
    ]
    assert len(batches) >= 3 and max(batch.segments for batch in batches) <= 700


def test_lines_sharing_a_passage_at_distant_offsets_are_not_fetched(spark, monkeypatch):
    # Each synthetic pair shares a passage, near the middle of one line and near the end of the other.
    rng = random.Random(4)
    original_compare = line_groups._compare
    fetched_counts = []
    lines = []
    for _ in range(50):
        left, right, passage = (
            "".join(rng.choices("abcdefgh ", k=size)) for size in (440, 440, 60)
        )
        lines += [
            left[:220] + passage + left[220:],
            right[:400] + passage + right[400:],
        ]
    lines.append(add_typos(lines[0], 20, rng))
    monkeypatch.setattr(
        line_groups,
        "_compare",
        lambda tiles_df, rule: fetched_counts.append(tiles_df.count())
        or original_compare(tiles_df, rule),
    )
    duplicates_df = find_duplicate_lines(
        documents(spark, enumerate(lines)), LineRule(max_copies=0)
    )
    assert collect_tuples(duplicates_df.select("doc_id", "source.doc_id")) == [(100, 0)]
    assert fetched_counts == [2]


def test_fetched_line_checkpoints_are_deleted_before_matches_are_joined_back(
    spark, monkeypatch
):
    original_match = line_dedup._matches_by_postings
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    stored_columns = set()

    def match_and_record_columns(*args):
        matches = original_match(*args)
        stored_columns.update(
            column
            for part_file in checkpoint_dir.glob("lines-*/*/part-*")
            for column in pq.read_schema(part_file).names
        )
        return matches

    monkeypatch.setattr(line_dedup, "_matches_by_postings", match_and_record_columns)
    duplicates_df = find_duplicate_lines(
        documents(spark, enumerate([random_text(9, 40), f"{random_text(9, 40)}!"])),
        LineRule(max_copies=0),
    )
    assert collect_tuples(duplicates_df.select("doc_id", "source.doc_id")) == [(1, 0)]
    assert (
        "source" in stored_columns
        and "line" not in stored_columns
        and not list(checkpoint_dir.glob("candidates-*"))
    )

import random
import re

import pytest

from lacuna.llm.decontamination import OverlapRule, decontaminate, find_overlaps
from lacuna.operators.joins import Lookup
from lacuna.sources.tables import create_literal_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_words_replaced,
)
from tests.support import collect_tuples


def benchmark(spark, items):
    return create_literal_table(spark, items, "item_id long, text string")


def brute_force_overlaps(
    text: str, items, rule: OverlapRule
) -> tuple[list[int], set[int]]:
    """Return the IDs of the benchmark items that overlap the text and the word positions they cover."""
    words = re.findall(r"\w+", text.lower())
    matched_ids = set()
    covered = set()
    for item_id, item_text in items:
        item_words = re.findall(r"\w+", item_text.lower())
        size = min(len(item_words), rule.window)
        for start in range(len(words) - size + 1):
            for offset in range(len(item_words) - size + 1):
                mismatches = sum(
                    left != right
                    for left, right in zip(
                        words[start : start + size], item_words[offset:]
                    )
                )
                if mismatches <= (
                    rule.substitutions if size == rule.window else size >= 8
                ):
                    matched_ids.add(item_id)
                    covered.update(range(start, start + size))
    return sorted(matched_ids), covered


def test_overlaps_match_brute_force(spark):
    rng, rule = random.Random(3), OverlapRule()
    items = [
        (item_id, random_text(item_id, size))
        for item_id, size in enumerate([5, 8, 12, 13, 14, 25, 40])
    ] + [(7, random_text(6, 20))]
    texts = []
    for doc_id in range(150):
        words = rng.choice(items)[1].split()[rng.choice([0, 0, 3]) :]
        quote = with_words_replaced(
            " ".join(words),
            rng.sample(range(len(words)), rng.randint(0, len(words) // 3)),
        )
        quote = quote.upper().replace(" ", ",\n") if doc_id % 5 == 0 else quote
        texts.append(
            f"{random_text(100 + doc_id, doc_id % 4)} {quote} {random_text(300 + doc_id, doc_id % 3)} {quote * (doc_id % 7 == 0)}"
        )
    report = (
        find_overlaps(documents(spark, enumerate(texts)), benchmark(spark, items))
        .orderBy("doc_id")
        .collect()
    )
    for row, text in zip(report, texts, strict=True):
        item_ids, covered = brute_force_overlaps(text, items, rule)
        assert (row.item_ids, row.contaminated, row.overlap_words) == (
            item_ids,
            bool(item_ids),
            len(covered),
        )
        assert {pos for span in row.spans for pos in range(*span)} == covered
    assert 30 < sum(row.contaminated for row in report) < 120


def test_short_items_match_in_full_and_allow_one_substitution_from_eight_words(spark):
    items = [(size, random_text(size, size)) for size in range(1, 13)]
    cases = [
        (size, positions)
        for size, _ in items
        for positions in [[], [0, size - 1], *([pos] for pos in range(size))]
    ]
    texts = [
        with_words_replaced(random_text(size, size), positions)
        for size, positions in cases
    ]
    report = (
        find_overlaps(documents(spark, enumerate(texts)), benchmark(spark, items))
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        ([size], size) if len(positions) <= (size >= 8) else ([], 0)
        for size, positions in cases
    ]
    assert [(row.item_ids, row.overlap_words) for row in report] == expected


def test_shared_prompt_join_scales_linearly_and_matches_all_items(spark, monkeypatch):
    original_attach_to = Lookup.attach_to
    join_row_counts = []

    def count_joined_rows(*args):
        join_row_counts[-1] += (joined_df := original_attach_to(*args)).count()
        return joined_df

    monkeypatch.setattr(Lookup, "attach_to", count_joined_rows)
    for count in (50, 200):
        texts = [
            f"{random_text(0, 18)} {random_text(seed, 15)}"
            for seed in range(1, 2 * count + 1)
        ]
        join_row_counts.append(0)
        report_df = find_overlaps(
            documents(spark, enumerate(texts[:count])),
            benchmark(spark, enumerate(texts[count:])),
        )
        assert (
            collect_tuples(report_df.select("item_ids"))
            == [(list(range(count)),)] * count
        )
    assert join_row_counts[1] < 4.1 * join_row_counts[0]


def test_rejects_rule_whose_masks_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapRule(substitutions=3)


def test_handles_edge_case_rows_in_documents_and_benchmark(spark, odd_docs, any_size):
    items = [
        (1, None),
        (2, ""),
        (None, random_text(66, 20)),
        (3, random_text(7, 15)),
        (3, random_text(7, 15)),
        (4, random_text(199, 300)),
    ]
    clean_df = decontaminate(odd_docs, benchmark(spark, items))
    expected_rows = [
        row
        for row in EDGE_CASE_ROWS
        if row[0] != 2**62 and row[1] not in (random_text(66, 30), random_text(7, 30))
    ]
    assert clean_df.columns == odd_docs.columns
    assert collect_tuples(clean_df.select("doc_id", "text")) == collect_tuples(
        documents(spark, expected_rows)
    )


def test_empty_tables(spark, odd_docs, no_docs):
    assert decontaminate(odd_docs, benchmark(spark, [])).count() == len(EDGE_CASE_ROWS)
    assert (
        find_overlaps(no_docs, benchmark(spark, [(1, random_text(1, 20))])).count() == 0
    )

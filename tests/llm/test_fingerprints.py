import hashlib
import struct

import pytest
from pyspark.sql import functions as F

from lacuna.llm.fingerprints import (
    fingerprint,
    estimate_similarity,
    update_fingerprint,
    aggregate_fingerprints,
)
from lacuna.sources.tables import create_literal_table
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text
from tests.support import configured, values


def brute_force_fingerprint(text: str | None) -> bytes:
    lanes = [0] * 384
    for paragraph in filter(None, (text or "").split("\n")):
        digest = hashlib.shake_128(paragraph.encode()).digest(288)
        signs = [2 * int(bit) - 1 for byte in digest[256:] for bit in f"{byte:08b}"]
        lanes = [
            (lane + term) % 2**16
            for lane, term in zip(
                lanes, [*struct.unpack("<128H", digest[:256]), *signs]
            )
        ]
    return struct.pack("<384H", *lanes)


def make_paragraphs(seeds) -> str:
    return "\n".join(random_text(seed, 5) for seed in seeds)


def test_fingerprints_match_brute_force_on_edge_case_rows(odd_docs, no_docs):
    rows = odd_docs.select("text", fingerprint(F.col("text"))).collect()
    assert [actual for _, actual in rows] == [
        brute_force_fingerprint(text) for text, _ in rows
    ] and len(rows) == len(EDGE_CASE_ROWS)
    assert (
        no_docs.select(fingerprint(F.col("text"))).collect()
        == aggregate_fingerprints(no_docs).collect()
        == []
    )


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates(spark):
    docs_df = documents(
        spark,
        enumerate(["a\nb\nc", "c\n\na\nb\n", "a\nb\nc\na", "a\nb\nC", "a\n" * 5000]),
    )
    actual = values(
        docs_df.withColumn("print", fingerprint(F.col("text"))), "print", order="doc_id"
    )
    assert (
        actual[0] == actual[1]
        and len(set(actual)) == 4
        and actual[4] == brute_force_fingerprint("a\n" * 5000)
    )


def test_incremental_update_matches_full_recomputation(spark):
    rows = [
        (0, brute_force_fingerprint("a\nb\nb\nc"), "b\nc", "d"),
        (1, None, None, "d"),
        (2, brute_force_fingerprint("a"), "a", ""),
    ]
    edits_df = create_literal_table(
        spark, rows, "id int, old binary, removed string, inserted string"
    )
    updated_df = edits_df.withColumn(
        "new", update_fingerprint(F.col("old"), F.col("removed"), F.col("inserted"))
    )
    assert values(updated_df, "new", order="id") == [
        brute_force_fingerprint("d\nb\na"),
        brute_force_fingerprint("d"),
        brute_force_fingerprint(""),
    ]


def test_similarity_estimates_fraction_of_shared_paragraphs(spark):
    rows = [
        (shift, make_paragraphs(range(40)), make_paragraphs(range(shift, shift + 40)))
        for shift in (0, 10, 20, 40)
    ]
    pairs_df = create_literal_table(
        spark,
        [*rows, (41, None, ""), (42, "a", None)],
        "id int, one string, other string",
    )
    similarity_df = pairs_df.withColumn(
        "alike",
        estimate_similarity(fingerprint(F.col("one")), fingerprint(F.col("other"))),
    )
    actual = values(similarity_df, "alike", order="id")
    assert (
        actual == pytest.approx([1, 0.75, 0.5, 0, 1, 0], abs=0.13)
        and actual[0] == actual[4] == 1
    )


def test_aggregated_fingerprints_match_fingerprint_of_concatenated_texts(
    spark, odd_docs
):
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        aggregates = aggregate_fingerprints(
            odd_docs.repartition(5), by=["doc_id"]
        ).collect()
    group_texts = {
        doc_id: "\n".join(
            text or "" for other_id, text in EDGE_CASE_ROWS if other_id == doc_id
        )
        for doc_id, _ in EDGE_CASE_ROWS
    }
    assert dict(aggregates) == {
        doc_id: brute_force_fingerprint(text) for doc_id, text in group_texts.items()
    } and len(aggregates) == len(group_texts)
    assert values(aggregate_fingerprints(odd_docs), "fingerprint") == [
        brute_force_fingerprint("\n".join(group_texts.values()))
    ]

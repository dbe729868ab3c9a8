"""Tests for the named corpus queries on the sample tables."""

import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from lacuna.llm import queries, queries_sql
from lacuna.sources.tables import table_path, write_table
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpora import EDGE_CASE_ROWS, tokenize
from tests.support import final_plan, to_sorted_pandas


@pytest.fixture(scope="module")
def texts(medium_tables) -> pd.Series:
    return (
        pd.read_parquet(table_path(medium_tables, "documents"))
        .set_index("doc_id")
        .text.sort_index()
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
        (queries.similar_document_groups, queries_sql.SIMILAR_DOCUMENT_GROUPS),
        (queries.near_duplicate_components, queries_sql.NEAR_DUPLICATE_COMPONENTS),
    ],
    ids=["pages", "groups", "components"],
)
def test_query_matches_reference_sql(spark, medium_tables, query, statement):
    assert_same_rows(
        query(spark, medium_tables).toArrow(), run_sql(statement, medium_tables)
    )


def test_language_model_scores_match_baseline_and_generalize_to_held_out_texts(
    spark, medium_tables
):
    scores = queries.language_model_scores(spark, medium_tables).toArrow()
    assert_same_rows(
        scores.drop_columns(["score", "n_subwords"]),
        run_sql(queries_sql.UNIGRAM_BASELINE, medium_tables),
    )
    totals = scores.to_pandas().groupby("held_out").sum()
    perplexity = 10 ** (-totals.score / totals.n_subwords)
    assert perplexity[True] < min(1.3 * perplexity[False], 100)


def test_language_model_scores_join_one_to_one_on_edge_case_rows(
    spark, odd_docs, tmp_path
):
    write_table(odd_docs, str(tmp_path), "documents")
    scores = (
        queries.language_model_scores(spark, str(tmp_path))
        .select("doc_id", "n_tokens")
        .collect()
    )
    assert Counter(map(tuple, scores)) == Counter(
        (doc_id, len(tokenize(text)) + 1) for doc_id, text in EDGE_CASE_ROWS
    )


def test_detects_toxicity_in_held_out_documents(spark, medium_tables):
    labels = pd.read_parquet(table_path(medium_tables, "labels"))
    held_out_scores = (
        to_sorted_pandas(queries.toxicity_scores(spark, medium_tables))
        .merge(labels)
        .query("held_out")
    )
    assert all(
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in held_out_scores.doc_id
    )
    assert (held_out_scores.predicted == held_out_scores.toxic).groupby(
        held_out_scores.toxic
    ).mean().min() > 0.6


def test_benchmark_overlaps_finds_all_verbatim_matches_with_few_false_positives(
    spark, medium_tables, texts
):
    items = (
        pd.read_parquet(table_path(medium_tables, "benchmark"))
        .set_index("item_id")
        .text
    )
    verbatim = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, passage in items.items()
        if passage in text
    }
    detected = set(
        to_sorted_pandas(queries.benchmark_overlaps(spark, medium_tables), "doc_id")
        .item_ids.explode()
        .dropna()
        .items()
    )
    assert verbatim <= detected and 0 < len(detected) < 1.5 * len(verbatim)


def test_line_deduplication_removes_duplicates_and_preserves_remaining_lines(
    spark, medium_tables, texts
):
    deduplicated = to_sorted_pandas(
        queries.deduplicated_lines(spark, medium_tables), "doc_id"
    )
    for doc_id, row in deduplicated.iterrows():
        assert row.text == "\n".join(
            np.delete(np.array(texts[doc_id].split("\n"), object), row.removed_lines)
        )
    lines = deduplicated.text.str.split("\n").explode()
    assert lines[lines.str.strip() != ""].is_unique and len(deduplicated) == len(texts)


def test_both_packers_preserve_all_tokens_with_little_padding(
    spark, medium_tables, texts, ids_of
):
    token_ids = {
        doc_id: np.array(ids_of(text), "<u4") for doc_id, text in texts.items()
    }
    segments = to_sorted_pandas(queries.harmonic_sequences(spark, medium_tables))
    sequences = to_sorted_pandas(queries.packed_token_files(spark, medium_tables))
    total_tokens = sum(map(len, token_ids.values()))
    assert all(
        row.ids_crc32 == zlib.crc32(token_ids[row.doc_id][row.start :][: row.length])
        for row in segments.itertuples()
    )
    assert (
        segments.length.sum()
        == total_tokens
        > 0.98 * 2048 * segments.sequence_id.nunique()
    )
    assert sequences.n_tokens.sum() == total_tokens > 0.99 * 2048 * len(sequences)


def test_shards_are_balanced_without_arrow_udfs(spark, medium_tables):
    shards = queries.balanced_shards(spark, medium_tables)
    sizes = to_sorted_pandas(shards).groupby("shard")["size"].sum()
    assert (
        len(sizes) == 8
        and sizes.max() < 1.01 * sizes.min()
        and "Arrow" not in final_plan(shards)
    )

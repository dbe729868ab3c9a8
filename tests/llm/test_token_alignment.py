import os
import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate, product

import numpy as np
import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lacuna.llm import queries
from lacuna.llm.byte_tokenizers import ByteTokenizer
from lacuna.llm.token_alignment import Alignment
from lacuna.llm.token_groups import find_group_terminals
from lacuna.sources.tables import table_path
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns

TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def tokenizers() -> list[ByteTokenizer]:
    return [ByteTokenizer.load(filename) for filename in TOKENIZER_FILES]


@pytest.fixture(scope="module")
def groups_of(tokenizers):
    """Return a reference aligner that encodes the full text with each library and splits at shared byte offsets."""
    a_path, b_path = (
        os.path.join(os.environ["TOKENIZER_DIR"], filename)
        for filename in TOKENIZER_FILES
    )
    a_tokenizer = Tokenizer.from_file(a_path)
    b_tokenizer = SentencePieceProcessor(model_file=b_path)
    a_tokenizer.encode_special_tokens = True
    vocabs = [tokenizer.spells.to_pylist() for tokenizer in tokenizers]

    def align_tokens(text: str | None) -> list[tuple[list[int], list[int]]]:
        encodings = (
            (
                a_tokenizer.encode(f" {text}", add_special_tokens=False).ids,
                b_tokenizer.encode(text),
            )
            if text
            else ([], [])
        )
        token_bytes = [
            [vocab[token_id] for token_id in ids]
            for vocab, ids in zip(vocabs, encodings)
        ]
        if any(b"".join(tokens) != f" {text}".encode() for tokens in token_bytes):
            return []
        offset_maps = [
            {
                end: count
                for count, end in enumerate(accumulate(map(len, tokens), initial=0))
            }
            for tokens in token_bytes
        ]
        boundaries = sorted(offset_maps[0].keys() & offset_maps[1].keys())
        return [
            tuple(
                ids[index[start] : index[end]]
                for ids, index in zip(encodings, offset_maps)
            )
            for start, end in zip(boundaries, boundaries[1:])
        ]

    return align_tokens


def summaries(rows, align_tokens) -> list[tuple]:
    doc_groups = [align_tokens(text) for _, text in rows]
    doc_links = []
    max_doc_freq = defaultdict(int)
    for groups in doc_groups:
        doc_links.append(Counter())
        for a_ids, b_ids in groups:
            for (a_id, a_count), (b_id, b_count) in product(
                Counter(a_ids).items(), Counter(b_ids).items()
            ):
                doc_links[-1][a_id, b_id] += a_count * b_count
    doc_freq = Counter(pair for links in doc_links for pair in links)
    for (a_id, _), freq in doc_freq.items():
        max_doc_freq[a_id] = max(max_doc_freq[a_id], freq)
    expected = []
    for (doc_id, _), groups, links in zip(rows, doc_groups, doc_links):
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        token_counts = (sum(len(group[side]) for group in groups) for side in (0, 1))
        n_best = sum(
            count
            for pair, count in links.items()
            if doc_freq[pair] == max_doc_freq[pair[0]]
        )
        count_sum = sum(count * doc_freq[pair] for pair, count in links.items())
        digest = serialized and sha256(serialized.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                *token_counts,
                len(groups),
                links.total(),
                n_best,
                count_sum,
                digest,
            )
        )
    return sorted(expected, key=str)


def collect_sorted(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_tokens_are_labelled_with_last_side_a_index_of_their_group():
    a_labels, b_labels = find_group_terminals(
        np.array([2, 2, 1, 3, 1, 1]), np.array([1, 2, 2, 3, 2])
    )
    assert (a_labels.tolist(), b_labels.tolist()) == (
        [2, 2, 2, 3, 5, 5],
        [2, 2, 2, 3, 5],
    )


def test_tokens_without_shared_interior_boundaries_form_one_group():
    labels = find_group_terminals(np.full(50_000, 2), np.array([1, *[2] * 49_999, 1]))
    assert set(np.concatenate(labels)) == {49_999}


def test_groups_match_full_text_encoding_on_edge_case_texts(
    spark, tokenizers, groups_of
):
    fragments = [*"   \n\t\r\0\x1c\x85\xa0    　﻿�"]
    fragments += [
        "a",
        "The",
        "'s",
        "'",
        ".",
        "12",
        "à",
        "中",
        "😀",
        "<|endoftext|>",
        "<s>",
        "<0x41>",
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(3_000)
    ] + ["a▁b c"]
    actual = (
        Alignment.of(documents(spark, enumerate(texts)), *tokenizers)
        .groups()
        .orderBy("doc_id")
        .collect()
    )
    assert [list(map(tuple, row.groups)) for row in actual] == list(
        map(groups_of, texts)
    )
    assert all(row.groups for row in actual[:-1]) and not actual[-1].groups


def test_edge_case_summaries_match_with_broadcast_or_joined_counts(
    spark, tokenizers, groups_of, large
):
    rows = [*EDGE_CASE_ROWS, (10, "no ▁ tokens")]
    alignment = Alignment.of(
        with_conflicting_columns(documents(spark, rows)), *tokenizers
    )
    expected = summaries(rows, groups_of)
    assert (
        collect_sorted(alignment.summaries())
        == collect_sorted(alignment.summaries(shared_pairs=100))
        == expected
    )


def test_query_matches_reference_implementation(spark, small_tables, groups_of):
    docs = pd.read_parquet(table_path(small_tables, "documents"))
    expected = summaries(list(zip(docs.doc_id.tolist(), docs.text)), groups_of)
    assert (
        collect_sorted(queries.aligned_tokenizations(spark, small_tables)) == expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["empty", "blank"])
def test_input_without_tokens_returns_zero_counts(spark, tokenizers, rows):
    summary_df = Alignment.of(documents(spark, rows), *tokenizers).summaries()
    assert collect_sorted(summary_df) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows
    ]


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteTokenizer.load("word_bpe_49k.json")

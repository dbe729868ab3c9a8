import os
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lacuna.llm import tokenizing
from lacuna.llm.corpus import most_frequent
from lacuna.llm.ragged import rebatch_by_key, with_run_first_rows
from lacuna.llm.words import split_alphanumeric, split_on_whitespace, text_chunks
from lacuna.sources.tables import create_literal_table
from tests.llm.corpora import EDGE_CASE_ROWS, tokenize

TEXTS = st.lists(st.none() | st.text("aB é\t\n\x00.", max_size=30), max_size=6)
BATCHED_KEYS = st.lists(st.lists(st.integers(0, 1), max_size=4), max_size=6)


def to_word_lists(words) -> list[list[str]]:
    decoded = [
        words.data[start : start + length].tobytes().decode()
        for start, length in zip(words.starts, words.lengths)
    ]
    return [decoded[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])]


def make_sorted_batches(
    key_deltas: list[list[int]],
) -> tuple[list[int], list[pa.RecordBatch]]:
    keys = np.cumsum([delta for batch in key_deltas for delta in batch], dtype=np.int64)
    row_indices = np.split(
        np.arange(len(keys)), np.cumsum([len(batch) for batch in key_deltas], dtype=int)
    )
    return keys.tolist(), [
        pa.record_batch({"key": keys[indices], "row": indices})
        for indices in row_indices
    ]


@given(TEXTS)
@settings(deadline=None)
def test_whitespace_split_matches_reference_without_hash_collisions(texts):
    words = split_on_whitespace(pa.array(["skipped", *texts], pa.string())[1:])
    assert to_word_lists(words) == [tokenize(text) for text in texts]
    flat_words = sum(to_word_lists(words), [])
    hashes = words.hashes().tolist()
    assert len(set(zip(flat_words, hashes))) == len(set(flat_words)) == len(set(hashes))


def test_alphanumeric_split_lowercases_and_drops_punctuation():
    assert to_word_lists(
        split_alphanumeric(pa.array(["“ÉTÉ”—it's 42, ¿no?", "好。"]))
    ) == [["été", "it", "s", "42", "no"], ["好"]]


def test_chunks_respect_size_limit_unless_a_single_text_exceeds_it():
    batch = pa.record_batch({"text": ["abc", None, "de", "x" * 9, "f"]})
    assert [len(chunk) for chunk in text_chunks([batch], limit=5)] == [3, 1, 1]


@given(BATCHED_KEYS)
@settings(deadline=None)
def test_groups_and_runs_are_independent_of_batch_boundaries(key_deltas):
    keys, batches = make_sorted_batches(key_deltas)
    groups = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert sum(groups, []) == keys and sum(len(set(group)) for group in groups) == len(
        set(keys)
    )
    pairs = with_run_first_rows(
        batches,
        lambda rows, next_rows: rows["key"].to_numpy() != next_rows["key"].to_numpy(),
    )
    assert [
        row for _, first_rows in pairs for row in first_rows["row"].to_pylist()
    ] == [keys.index(key) for key in keys]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "CHUNK_BYTES", 2000)
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 5000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    fragments = re.findall(
        "<.*?>|.", "aab AJÉ.,'s`1̌ \x1c\n<|endoftext|><|ENDOFTEXT|>", re.DOTALL
    )
    texts = [text for _, text in EDGE_CASE_ROWS] + list(
        map("".join, np.random.default_rng(0).choice(fragments, (2000, 20)))
    )
    chunks = tokenizing.Vocabulary.load(path).encode(
        [pa.record_batch({"text": texts})], end_id=7
    )
    actual = [
        text_ids.tolist()
        for _, ids, offsets in chunks
        for text_ids in np.split(ids, offsets[1:-1])
    ]
    tokenizer = Tokenizer.from_file(path)
    assert actual == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for text in texts
    ]


def test_fast_path_skips_normalizer_and_matches_reference_tokenizer(
    vocabulary, ids_of, monkeypatch
):
    original_encode = tokenizing._Encoder._together
    normalized_words = set()

    def record_words(encoder, words):
        normalized_words.update(words.to_pylist())
        return original_encode(encoder, words)

    monkeypatch.setattr(tokenizing._Encoder, "_together", record_words)
    text = f"Straße the garçon año déjà él über 42 {'ab' * 300} the"
    ((_, ids, _),) = vocabulary.encode([pa.record_batch({"text": [text]})], end_id=1)
    assert ids.tolist() == ids_of(text)
    assert normalized_words == {"Straße", "déjà", "42"}


def test_alphabetic_added_token_is_matched_inside_words(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    text = "one unblorpish word"
    tokenizer.add_tokens(["blorp"])
    extended_vocab = tokenizing.Vocabulary(
        tokenizer.to_str(), tokenizer.get_vocab_size()
    )
    ((_, ids, _),) = extended_vocab.encode(
        [pa.record_batch({"text": [text]})], end_id=1
    )
    assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]


def test_most_frequent_respects_row_limit(spark):
    counts_df = create_literal_table(
        spark, [(count,) for count in [1, 1, 2, 3, 3, 4, 900]], "count long"
    )
    top_counts = [
        sorted(most_frequent(counts_df, "count", limit)["count"].to_pylist())
        for limit in (0, 4, 5, 7)
    ]
    assert top_counts == [[], [4, 900], [2, 3, 3, 4, 900], [1, 1, 2, 3, 3, 4, 900]]

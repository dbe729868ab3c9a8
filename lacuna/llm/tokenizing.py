"""Encode texts as token ids using a pretrained ``tokenizers`` vocabulary."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from lacuna.llm.ragged import (
    lengths_to_offsets,
    from_bytes,
    from_lists,
    to_bytes,
    to_lists,
)
from lacuna.llm.words import text_chunks

DEFAULT_FILE = "word_bpe_49k.json"
CHUNK_BYTES = 2 << 20
REMEMBERED_BYTES = 32 << 20
WORDS_PER_CALL = 1024
WORDS_PER_LINE = 64

_SEPARATOR = "`"
_PROBE = " One,  Two\n\n3.5\tIt's (done), done.) a.b... \r\n"
# Lowercase Latin-1 letters whose UTF-8 bytes map to themselves in a byte-level vocabulary.
_PLAIN_LETTERS = "abcdefghijklmnopqrstuvwxyzáâãäåæçèéêëìîïðñòóôõöøùúûüýþÿ"


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer, loaded once on the driver and shipped with each task."""

    definition: str
    size: int

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Read a tokenizer file, by default ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
        tokenizer = Tokenizer.from_file(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return cls(tokenizer.to_str(), tokenizer.get_vocab_size())

    def encode(
        self, batches: Iterable[pa.RecordBatch], end_id: int
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield each chunk of rows with its token ids and text offsets, appending ``end_id`` to every text."""
        encoder = None
        for chunk in text_chunks(batches, limit=CHUNK_BYTES):
            encoder = encoder or _Encoder(Tokenizer.from_str(self.definition))
            ids, offsets = encoder.encode(pc.fill_null(chunk["text"], ""))
            yield chunk, np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                len(offsets)
            )
        del encoder
        pa.default_memory_pool().release_unused()


def smallest_unsigned_dtype(max_value: int) -> np.dtype:
    """Return little-endian uint16 if it can hold ``max_value``, otherwise little-endian uint32."""
    return np.dtype("<u2" if max_value < 1 << 16 else "<u4")


class _PlainWordEncoder:
    """BPE fast path for words of plain letters. Skipping normalization and pre-tokenization halves the cost."""

    def __init__(self, tokenizer: Tokenizer, suffix: str) -> None:
        self.merges = Tokenizer(tokenizer.model)
        self.merges.pre_tokenizer = WhitespaceSplit()
        vocabulary = tokenizer.get_vocab()
        self.ends_word = (
            np.bincount(
                list(vocabulary.values()),
                [token.endswith(suffix) for token in vocabulary],
            )
            > 0
        )

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> _PlainWordEncoder | None:
        """Build a fast-path encoder, or return None if the tokenizer is incompatible.

        Requires an end-of-word suffix, no alphabetic added tokens, and matching ids from both paths on a probe input.
        """
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        added_tokens = tokenizer.get_added_tokens_decoder()
        if not suffix or any(
            token.content.isalpha() for token in added_tokens.values()
        ):
            return None
        encoder = cls(tokenizer, suffix)
        probe = [_PLAIN_LETTERS, *_PLAIN_LETTERS]
        expected = [
            tokenizer.encode(word, add_special_tokens=False).ids for word in probe
        ]
        return (
            encoder if encoder.encode(pa.array(probe)).to_pylist() == expected else None
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word."""
        lines = [line.encode().decode("latin-1") for line in _join_into_lines(words)]
        encodings = self.merges.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.concatenate(
            [np.array(encoding.ids, np.uint32) for encoding in encodings]
        )
        return to_lists(ids, np.append(0, 1 + np.flatnonzero(self.ends_word.take(ids))))


class _Encoder:
    """Encoder with a per-task word cache, enabled if word-by-word and full-text encoding agree on a probe input."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = tokenizer
        self.separator, text_ids, *word_ids = self._ids(
            [_SEPARATOR, _PROBE, *_pretokenize(pa.array([_PROBE]))[0].as_py()]
        )
        self.word_by_word = (
            text_ids == list(chain.from_iterable(word_ids)) and len(self.separator) == 1
        )
        self.plain = _PlainWordEncoder.of(tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self.word_by_word:
            return from_lists(
                pa.concat_arrays([self._each([text]) for text in texts.to_pylist()])
            )
        pretokenized = _pretokenize(texts)
        words = pretokenized.flatten().dictionary_encode()
        ids, offsets = from_lists(self._recall(words.dictionary).take(words.indices))
        return ids, offsets[pretokenized.offsets.to_numpy()]

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct words, encoding and caching any cache misses."""
        if self.known.nbytes + self.known_ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        word_indices = pc.fill_null(
            pc.index_in(self.known, words), len(words)
        ).to_numpy()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[word_indices] = np.arange(len(self.known))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        if self.plain:
            is_plain = pc.match_substring_regex(
                words.take(misses), f"^[{_PLAIN_LETTERS}]+$"
            )
            plain_misses = misses[is_plain.to_numpy(zero_copy_only=False)]
            cache_indices[plain_misses] = self._remember(
                words.take(plain_misses), self.plain.encode
            )
        remaining_misses = misses[cache_indices[misses] < 0]
        cache_indices[remaining_misses] = self._remember(
            words.take(remaining_misses), self._together
        )
        return self.known_ids.take(cache_indices[:-1])

    def _remember(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
    ) -> np.ndarray:
        """Encode new words, append them to the cache and return their cache indices."""
        encoded = [
            encode(words[start : start + WORDS_PER_CALL])
            for start in range(0, len(words), WORDS_PER_CALL)
        ]
        self.known = pa.concat_arrays([self.known, words])
        self.known_ids = pa.concat_arrays([self.known_ids, *encoded])
        return np.arange(len(self.known) - len(words), len(self.known))

    def _together(self, words: pa.Array) -> pa.ListArray:
        """Encode separator-joined words in one call, which halves the cost.

        Fall back to encoding them individually if any word itself produces the separator's id.
        """
        lines = _join_into_lines(pc.binary_join_element_wise(words, _SEPARATOR, " "))
        ids = np.concatenate([np.array(line, np.uint32) for line in self._ids(lines)])
        is_separator = ids == self.separator[0]
        word_ends = np.flatnonzero(is_separator)
        if len(word_ends) != len(words):
            return self._each(words.to_pylist())
        return to_lists(
            ids[~is_separator], lengths_to_offsets(np.diff(word_ends, prepend=-1) - 1)
        )

    def _each(self, texts: list[str]) -> pa.ListArray:
        return pa.array(self._ids(texts), pa.list_(pa.uint32()))

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _forget(self) -> None:
        self.known, self.known_ids = pa.array([], pa.string()), self._each([])


def _join_into_lines(words: pa.Array) -> list[str]:
    offsets = np.append(np.arange(0, len(words), WORDS_PER_LINE), len(words))
    return pc.binary_join(to_lists(words, offsets), " ").to_pylist()


def _pretokenize(texts: pa.Array) -> pa.ListArray:
    """Split texts into words, normalizing them to reduce the number of distinct forms.

    Lowercase the initial of a capitalized word after a space, and split off a comma or period after a lowercase letter.
    """
    data, offsets = from_bytes(texts)
    is_lower = data - ord("a") < 26
    punctuation = 1 + np.flatnonzero(
        is_lower[:-1] & ((data[1:] == ord(",")) | (data[1:] == ord(".")))
    )
    capitals = 1 + np.flatnonzero(
        (data[:-2] == ord(" ")) & (data[1:-1] - ord("A") < 26) & is_lower[2:]
    )
    normalized = np.insert(data, punctuation, ord(" "))
    normalized[capitals + np.searchsorted(punctuation, capitals)] += ord("a") - ord("A")
    return pc.ascii_split_whitespace(
        to_bytes(normalized, offsets + np.searchsorted(punctuation, offsets)).view(
            pa.string()
        )
    )

"""A common interface for byte-level and SentencePiece tokenizers, with fast batch encoding.

Both kinds encode the text with a leading space. Their tokens never span a word and the space that follows it, so
texts are split at those boundaries, and each distinct piece of a large chunk is encoded only once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lacuna.llm.ragged import lengths_to_offsets, from_bytes, to_bytes, to_lists
from lacuna.llm.tokenizing import smallest_unsigned_dtype

WORDS_PER_CALL = 1024

# SentencePiece's whitespace marker.
_SPACE_MARK = "▁"
# Bytes that byte-level vocabularies map to themselves. The rest map, in order, to code points starting at 256.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IN_WIDE_SPACES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)

WordEncoder = Callable[[pa.Array], pa.ListArray]


@dataclass(frozen=True)
class ByteTokenizer:
    """A serializable tokenizer: ``spells`` maps token ids to bytes, and ``start`` creates an encoder in a task."""

    spells: pa.BinaryArray
    start: Callable[[], WordEncoder]

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> ByteTokenizer:
        """Load a byte-level ``.json`` file or a SentencePiece model, by default from ``TOKENIZER_DIR``."""
        path = Path(
            name
            if os.path.isabs(name)
            else os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
        )
        return (
            _load_byte_level_tokenizer(path.read_text("utf-8"))
            if path.suffix == ".json"
            else _load_sentence_piece_tokenizer(path.read_bytes())
        )

    @property
    def id_type(self) -> np.dtype:
        return smallest_unsigned_dtype(len(self.spells) - 1)

    @property
    def lengths(self) -> np.ndarray:
        return pc.binary_length(self.spells).to_numpy()

    def encoder(self) -> WordEncoder:
        """Return an encoder for pieces from :func:`split_on_spaces`. Pieces that do not round-trip encode to null."""
        encode = self.start()
        ids_type = pa.list_(pa.from_numpy_dtype(self.id_type))

        def encode_and_validate(words: pa.Array) -> pa.ListArray:
            ids = encode(words).cast(ids_type)
            decoded = pc.binary_join(
                pa.ListArray.from_arrays(ids.offsets, self.spells.take(ids.values)), b""
            )
            return pc.if_else(pc.equal(decoded, words), ids, None)

        def encode_in_batches(words: pa.Array) -> pa.ListArray:
            chunks = [
                encode_and_validate(words[i : i + WORDS_PER_CALL])
                for i in range(0, len(words), WORDS_PER_CALL)
            ]
            return pa.chunked_array(chunks, ids_type).combine_chunks()

        return encode_in_batches


def split_on_spaces(texts: pa.Array) -> pa.ListArray:
    """Prepend a space to each text and split it into space-prefixed binary pieces. Null and empty texts yield none."""
    prefixed = pc.if_else(
        pc.equal(texts, ""),
        None,
        pc.binary_join_element_wise(" ", texts.cast(pa.string()), ""),
    )
    data, offsets = from_bytes(prefixed)
    is_start = np.zeros(len(data) + 1, bool)
    word_ends = 2 + np.flatnonzero((data[2:] == 0x20) & (data[1:-1] > 0x20))
    is_start[word_ends] = (data[word_ends - 1] < 0x80) | ~np.isin(
        data[word_ends - 2], _IN_WIDE_SPACES, kind="table"
    )
    is_start[offsets - 1], is_start[offsets] = False, True
    piece_offsets = np.flatnonzero(is_start)
    return to_lists(
        to_bytes(data, piece_offsets), np.searchsorted(piece_offsets, offsets)
    )


def _load_byte_level_tokenizer(definition: str) -> ByteTokenizer:
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError(
            "A .json tokenizer must be byte-level, split by the standard pattern and normalize nothing."
        )
    non_printable = sorted(set(range(256)) - set(_PRINTABLE))
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }
    tokenizer = Tokenizer.from_str(definition)
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    token_bytes = pa.array(
        [
            bytes(char_to_byte[c] for c in token if c in char_to_byte)
            for token in tokens
        ],
        pa.binary(),
    )
    return ByteTokenizer(
        token_bytes,
        partial(
            _create_byte_level_encoder,
            definition,
            pc.binary_length(token_bytes).to_numpy(),
        ),
    )


def _create_byte_level_encoder(definition: str, lengths: np.ndarray) -> WordEncoder:
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True

    def encode(words: pa.Array) -> pa.ListArray:
        word_list = words.cast(pa.string()).to_pylist()
        (encoding,) = tokenizer.encode_batch_fast(
            [word_list], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        return to_lists(
            ids,
            np.searchsorted(
                lengths_to_offsets(lengths[ids])[:-1], from_bytes(words)[1]
            ),
        )

    return encode


def _load_sentence_piece_tokenizer(model: bytes) -> ByteTokenizer:
    processor = SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(processor.vocab_size())))
    if any(re.search(f"[^{_SPACE_MARK}]{_SPACE_MARK}", piece) for piece in pieces):
        raise ValueError(
            "A SentencePiece model must have no piece that reaches across a space."
        )
    token_bytes = [
        (
            bytes.fromhex(piece[3:-1])
            if processor.is_byte(token_id)
            else piece.replace(_SPACE_MARK, " ").encode()
        )
        for token_id, piece in enumerate(pieces)
    ]
    return ByteTokenizer(
        pa.array(token_bytes, pa.binary()),
        partial(_create_sentence_piece_encoder, model),
    )


def _create_sentence_piece_encoder(model: bytes) -> WordEncoder:
    processor = SentencePieceProcessor(model_proto=model)

    def encode(words: pa.Array) -> pa.ListArray:
        # Strip the leading space, since the model adds its own.
        stripped_words = pc.utf8_slice_codeunits(words.cast(pa.string()), 1).to_pylist()
        return pa.array(
            processor.encode(stripped_words, num_threads=1), pa.list_(pa.int32())
        )

    return encode

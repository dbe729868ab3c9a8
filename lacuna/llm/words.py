"""Vectorized tokenization and word hashing for text columns, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lacuna.llm.ragged import (
    lengths_to_offsets,
    from_bytes,
    split_by_weight,
    concat_ranges,
)

CHUNK_BYTES = 1 << 20

# 2**64 divided by the golden ratio: an odd multiplier with well-distributed bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def text_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of at most ``limit`` bytes of text to bound task memory. An oversized row gets its own chunk."""
    # Workers outlive their tasks. A shared allocator lets Arrow reuse memory freed by NumPy and release it at the end.
    pa.set_memory_pool(pa.system_memory_pool())
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy()
        yield from (batch[row_slice] for row_slice in split_by_weight(sizes, limit))
    pa.default_memory_pool().release_unused()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit values, so that each input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    hashes = (
        mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, n_extra_blocks)
    block_offsets = 8 * concat_ranges(1, n_extra_blocks)
    extra_blocks = (
        uint64_view[starts[span_indices] + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - block_offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(extra_blocks + block_offsets.astype(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(n_extra_blocks)[:-1],
    )
    return mix64(hashes)


def hash_windows(
    hashes: np.ndarray, offsets: Iterable[int], n_windows: int
) -> np.ndarray:
    """Combine the word hashes at the given relative ``offsets`` for each of the first ``n_windows`` positions."""
    combined = np.zeros(n_windows, np.uint64)
    for offset in offsets:
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)


@dataclass(frozen=True)
class Words:
    """Tokenized texts, with each word stored as a byte span. ``bounds`` holds the word offsets of each text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or only its first ``prefix_bytes`` bytes if given."""
        lengths = (
            np.minimum(self.lengths, prefix_bytes) if prefix_bytes else self.lengths
        )
        return hash_spans(self.data, self.starts, lengths)


def split_on_whitespace(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split texts on ASCII whitespace."""
    data, offsets = from_bytes(pc.ascii_lower(texts))
    return _runs(data, (data != 0x20) & (data - 0x09 > 4), offsets)


def split_alphanumeric(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric tokens, so that matching ignores case and punctuation."""
    data, offsets = from_bytes(pc.utf8_lower(texts))
    is_word_byte = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    # In UTF-8, Latin-1 symbols start with C2, general punctuation with E2 80 and CJK punctuation with E3 80.
    is_word_byte[np.flatnonzero(data[:-1] == 0xC2)[:, None] + np.arange(2)] = False
    is_word_byte[
        np.flatnonzero((data[:-2] - 0xE2 < 2) & (data[1:-1] == 0x80))[:, None]
        + np.arange(3)
    ] = False
    return _runs(data, is_word_byte, offsets)


def _runs(data: np.ndarray, is_word_byte: np.ndarray, offsets: np.ndarray) -> Words:
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
    return Words(
        data, starts, inclusive_ends + 1 - starts, np.searchsorted(starts, offsets)
    )

"""Task-local helpers to build, fingerprint and intersect sets of word shingles."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from lacuna.llm.ragged import (
    lengths_to_offsets,
    from_bytes,
    offsets_to_row_indices,
    pad_rows,
    concat_ranges,
    row_sums,
    find_run_offsets,
)
from lacuna.llm.words import hash_windows, mix64, split_on_whitespace

SET_KEY = ["set_hash", "set_check"]
MAX_MATRIX_CELLS = 1 << 22

_MAX_SHINGLE_LENGTH = 127


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles in ascending order, as flat values and row offsets.

    A text with at least one word but fewer than ``width`` yields a single shingle. Each shingle packs its negated
    length above a 56-bit hash, because long words are rare and should sort first.
    """
    words = split_on_whitespace(texts)
    counts = np.diff(words.bounds)
    counts = np.maximum(counts - width + 1, counts > 0)
    hashes, starts = pad_rows(words.hashes(), words.bounds, width)
    positions = concat_ranges(starts, counts)
    byte_offsets = lengths_to_offsets(pad_rows(words.lengths, words.bounds, width)[0])
    length_keys = np.maximum(
        _MAX_SHINGLE_LENGTH - (byte_offsets[width:] - byte_offsets[:-width]), 0
    )
    values = (
        (length_keys << 56)
        | (hash_windows(hashes, range(width), len(length_keys)) >> 8).view(np.int64)
    )[positions]
    offsets = lengths_to_offsets(counts)
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        values[start:stop].sort()
    unique_indices = find_run_offsets(values, offsets_to_row_indices(offsets))[:-1]
    return values[unique_indices], np.searchsorted(unique_indices, offsets)


def set_keys(values: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Compute a 128-bit fingerprint of each set, returned as the ``SET_KEY`` columns."""
    mixed = mix64(values.view(np.uint64))
    return dict(
        zip(
            SET_KEY,
            (
                row_sums(terms, offsets, np.uint64).view(np.int64)
                for terms in (mixed, mix64(mixed))
            ),
        )
    )


def decode_shingle_sets(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Decode the binary ``shingles`` column into one array per row."""
    data, offsets = from_bytes(batch["shingles"])
    return np.split(data.view(np.int64), offsets[1:-1] // 8)


def intersection_sizes(
    sets: Sequence[np.ndarray], query_indices: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of every set with each query set by multiplying membership matrices."""
    sizes = np.array([len(members) for members in sets])
    values = np.concatenate(sets)
    order = np.argsort(values)
    frequencies = np.diff(find_run_offsets(values[order]))
    rows = offsets_to_row_indices(lengths_to_offsets(sizes))[
        order[np.repeat(frequencies > 1, frequencies)]
    ]
    offsets = lengths_to_offsets(frequencies[frequencies > 1])
    counts = np.zeros((len(sets), len(query_indices)), np.int64)
    block_size = max(MAX_MATRIX_CELLS // len(sets), 1)
    for start in range(0, len(offsets) - 1, block_size):
        block_offsets = offsets[start : start + block_size + 1]
        membership = np.zeros((len(sets), len(block_offsets) - 1), np.float32)
        membership[
            rows[block_offsets[0] : block_offsets[-1]],
            offsets_to_row_indices(block_offsets),
        ] = 1
        counts += (membership @ membership[query_indices].T).astype(np.int64)
    counts[query_indices, np.arange(len(query_indices))] = sizes[query_indices]
    return counts


def overlaps(
    sets: Sequence[np.ndarray], query_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes of every set with each query set."""
    sizes = np.array([len(members) for members in sets])
    intersections = intersection_sizes(sets, query_indices)
    return intersections, np.add.outer(sizes, sizes[query_indices]) - intersections

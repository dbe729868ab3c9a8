"""Conversions between Arrow columns and NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_vector(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Copy a flat Arrow column into a writable NumPy array."""
    return np.array(column.to_numpy(zero_copy_only=False))


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return to_vector(pc.list_flatten(column)).reshape(len(column), -1)


def rebatch(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Combine record batches into tables of at least ``rows`` rows. The last table may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def to_list_array(
    parent_indices: np.ndarray, values: pa.Array, count: int
) -> pa.ListArray:
    """Group values into ``count`` lists, where list ``i`` holds the values whose parent index is ``i``."""
    order = np.argsort(parent_indices, kind="stable")
    offsets = np.searchsorted(parent_indices[order], np.arange(count + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.take(order))

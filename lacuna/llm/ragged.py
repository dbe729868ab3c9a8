"""Executor-side ragged arrays: flat values plus *offsets*, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive rows with the given lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def pad_rows(
    values: np.ndarray, offsets: np.ndarray, padding: int
) -> tuple[np.ndarray, np.ndarray]:
    """Insert ``padding`` zeros between rows and at both ends. Return the padded values and each row's start offset."""
    starts = offsets[:-1] + padding * np.arange(1, len(offsets))
    padded = np.zeros(
        (len(values) + padding * len(offsets), *values.shape[1:]), values.dtype
    )
    padded[concat_ranges(starts, np.diff(offsets))] = values
    return padded, starts


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Return the sum of each row, or zero for an empty row."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def split_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``max_weight``. An oversized row gets its own slice."""
    cum_weights = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            int(
                np.searchsorted(
                    cum_weights, cum_weights[start] + max_weight, side="right"
                )
            )
            - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def coalesce_arrays(
    arrays: Iterable[np.ndarray], min_columns: int
) -> Iterator[np.ndarray]:
    """Stack arrays horizontally into chunks of at least ``min_columns``. The last may be smaller, but never empty."""
    buffer, buffered_columns = [], 0
    for array in arrays:
        buffer.append(array)
        if (buffered_columns := buffered_columns + array.shape[-1]) >= min_columns:
            yield np.hstack(buffer)
            buffer, buffered_columns = [], 0
    if buffered_columns:
        yield np.hstack(buffer)


def from_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column. Nulls are treated as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column containing the raw bytes of each row."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a list column. Nulls are treated as empty."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
    return pc.list_flatten(column).to_numpy(), lengths_to_offsets(lengths)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list column from values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def pack_codes(codes: np.ndarray, **extra_cols: np.ndarray) -> pa.RecordBatch:
    """Pack sorted codes for a shuffle: one row per ``slice`` (the high 32 bits), with the low 32 bits in ``codes``."""
    offsets = find_run_offsets(codes >> 32)
    packed = {
        name: to_bytes(values, offsets)
        for name, values in ({"codes": codes.astype(np.uint32)} | extra_cols).items()
    }
    return pa.record_batch({"slice": codes[offsets[:-1]] >> 32} | packed)


def unpack_codes(batch: pa.RecordBatch) -> np.ndarray:
    """Restore the codes from rows produced by :func:`pack_codes`."""
    data, offsets = from_bytes(batch["codes"])
    return (batch["slice"].to_numpy() << 32).repeat(np.diff(offsets) // 4) | data.view(
        np.uint32
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer key so that all rows with the same key are in one batch."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or pending and pending[0][key][0].as_py() != keys[0]:
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def with_run_first_rows(
    batches: Iterable[pa.RecordBatch],
    starts_new_run: Callable[[pa.RecordBatch, pa.RecordBatch], np.ndarray],
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Yield each batch along with the first row of each row's run. Memory use is independent of run length.

    ``starts_new_run`` takes rows and their successors, and returns a mask of the successors that start a new run.
    """
    carryover: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*carryover, batch])
        is_run_start = np.append(True, starts_new_run(rows[:-1], rows[1:]))
        is_run_start[1 : len(carryover)] = False
        run_starts = np.maximum.accumulate(np.arange(len(rows)) * is_run_start)
        yield batch, rows.take(run_starts[len(carryover) :])
        carryover = [rows.take(run_starts[-1:]), rows[-1:]]

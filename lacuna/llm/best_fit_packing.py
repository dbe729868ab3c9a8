"""Best-fit-decreasing sequence packing into binary training files (Ding et al., 2024).

Only documents longer than a sequence are split. Spark repartitions the chunks into parts of a few million tokens and
sorts each by descending length. A task then assigns every chunk to the fullest sequence it fits in, and writes:

``part-N.input_ids.npy``
    The token id matrix, one padded sequence per row, ready to be memory-mapped.
``part-N.segments.npz``
    ``position_ids``, a matrix that resets to 0 at every segment and at the padding. ``cu_seqlens``, the cumulative
    segment lengths over the flattened matrix, as expected by variable-length attention. Per segment, ``doc_ids``,
    ``has_doc_id`` and ``starts``, the segment's token offset within its document, or -1 for padding.
"""

from __future__ import annotations

import io
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.llm.corpus import doc_id, prepare_for_python, text_or_empty
from lacuna.llm.outputs import require_empty_folder, part_count
from lacuna.llm.ragged import (
    lengths_to_offsets,
    from_bytes,
    concat_ranges,
    to_bytes,
    to_lists,
)
from lacuna.llm.storage import create, open_random_access
from lacuna.llm.tokenizing import Vocabulary, smallest_unsigned_dtype
from lacuna.sources.files import to_qualified_uri
from lacuna.sources.tables import read_table, write_table

PART_TEXT_BYTES = 24 << 20
DOCUMENT_BYTES = 64
SEQUENCES_PER_PART = 1 << 32
BATCH_TOKENS = 1 << 20
PADDING = -1

_MANIFEST = "parts"
_PARTS_SCHEMA = "part int, name string, sequences long, tokens long"
_SEQUENCES_SCHEMA = (
    "sequence_id long, n_tokens long, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<long>, starts array<long>"
)


class FreeSpaceTree:
    """A segment tree that indexes open sequences by free space, with one leaf per possible amount.

    Each node stores the maximum free space in its subtree, so a search takes ``log(capacity)`` steps regardless of
    the number of open sequences.
    """

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.most = [0] * (2 * self.leaves)
        self.sequences: dict[int, list[int]] = defaultdict(list)

    def add(self, sequence: int, free_space: int) -> None:
        """Index a sequence by its free space, unless it is full."""
        if free_space:
            self.sequences[free_space].append(sequence)
            self._set(free_space, free_space)

    def take(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fitting sequence for ``length`` and return it with its free space, or None if none fits."""
        if self.most[1] < length:
            return None
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.most[2 * node] < length)
        free_space = node - self.leaves
        sequence = self.sequences[free_space].pop()
        if not self.sequences[free_space]:
            self._set(free_space, 0)
        return sequence, free_space

    def _set(self, free_space: int, value: int) -> None:
        node = self.leaves + free_space
        while node and self.most[node] != value:
            self.most[node] = value
            value = max(value, self.most[node ^ 1])
            node //= 2


def best_fit(lengths: Iterable[int], capacity: int) -> np.ndarray:
    """Pack chunks by best fit in the given order, and return each one's offset in the flattened matrix."""
    tree = FreeSpaceTree(capacity)
    num_sequences = 0
    packed_offsets = []
    for length in lengths:
        sequence, free_space = tree.take(length) or (num_sequences, capacity)
        num_sequences += sequence == num_sequences
        packed_offsets.append((sequence + 1) * capacity - free_space)
        tree.add(sequence, free_space - length)
    return np.array(packed_offsets, np.int64)


def write_packed(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = 2048,
    pad_id: int = 0,
    part_bytes: int = PART_TEXT_BYTES,
) -> DataFrame:
    """Pack each text's token ids, followed by ``end_id``, into an empty folder, and return the manifest of parts.

    A part holds about ``part_bytes`` of text. Token ids and positions use 16 bits if they fit, otherwise 32. Every
    token is written exactly once, with no truncation. Null or empty text yields only ``end_id``, a null ``doc_id``
    stays null, and duplicate rows are all packed. Length ties are broken by ``doc_id``. Empty input writes no parts.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive.")
    output_folder = require_empty_folder(docs.sparkSession, folder)
    id_type = smallest_unsigned_dtype(max(vocabulary.size - 1, end_id, pad_id))

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, ids, offsets in vocabulary.encode(batches, end_id):
            counts = -(-np.diff(offsets) // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), counts)
            starts = capacity * concat_ranges(0, counts)
            chunks = to_bytes(
                ids.astype(id_type), np.append(offsets[doc_indices] + starts, len(ids))
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "ids": chunks,
                }
            )

    texts_df = docs.select(doc_id(), text_or_empty())
    num_parts = part_count(
        texts_df, F.octet_length("text") + DOCUMENT_BYTES, part_bytes
    )
    chunks_df = (
        prepare_for_python(texts_df)
        .mapInArrow(tokenize_and_chunk, "doc_id long, start long, ids binary")
        .repartition(num_parts)
    )
    sorted_df = chunks_df.sortWithinPartitions(
        F.length("ids").desc(), "doc_id", "start", "ids"
    )
    manifest_df = sorted_df.mapInArrow(
        partial(_write_part, output_folder, capacity, id_type, pad_id), _PARTS_SCHEMA
    )
    return write_table(manifest_df, folder, _MANIFEST)


def read_packed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of :func:`write_packed` as one row per sequence, excluding padding from the segment lists.

    The columns are ``sequence_id``, ``n_tokens``, the matrix rows ``input_ids`` and ``position_ids`` as bytes,
    ``cu_seqlens`` from 0 to ``n_tokens``, and each segment's entry in ``doc_ids`` and ``starts``.
    """
    manifest_df = read_table(spark, folder, _MANIFEST)
    num_tasks = part_count(manifest_df, 2 * F.col("tokens"), PART_TEXT_BYTES)
    return manifest_df.repartition(num_tasks).mapInArrow(
        partial(_read_parts, to_qualified_uri(spark, folder)), _SEQUENCES_SCHEMA
    )


def _write_part(
    folder: str,
    capacity: int,
    id_type: np.dtype,
    pad_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = list(filter(len, batches))
    if not batches:
        return
    chunks = pa.concat_batches(batches)
    data, offsets = from_bytes(chunks["ids"])
    ids = data.view(id_type)
    offsets = offsets // id_type.itemsize
    lengths = np.diff(offsets)
    packed_offsets = best_fit(lengths.tolist(), capacity)
    num_sequences = int(packed_offsets.max()) // capacity + 1

    matrix = np.full(num_sequences * capacity, pad_id, id_type)
    for dest, start, length in zip(
        packed_offsets.tolist(), offsets.tolist(), lengths.tolist()
    ):
        matrix[dest : dest + length] = ids[start : start + length]
    cu_seqlens = np.unique(
        np.concatenate([packed_offsets, packed_offsets + lengths, [len(matrix)]])
    )
    position_range = np.arange(capacity, dtype=smallest_unsigned_dtype(capacity - 1))
    positions = np.concatenate(
        [position_range[:length] for length in np.diff(cu_seqlens).tolist()]
    )

    def scatter_to_segments(values: pa.Array, pad_value: int | bool) -> np.ndarray:
        segment_values = np.full(len(cu_seqlens) - 1, pad_value)
        segment_values[np.searchsorted(cu_seqlens, packed_offsets)] = values.to_numpy(
            zero_copy_only=False
        )
        return segment_values

    partition_id = TaskContext.get().partitionId()
    name = f"part-{partition_id:05d}"
    with create(f"{folder}/{name}.input_ids.npy") as stream:
        np.save(stream, matrix.reshape(num_sequences, capacity))
    segments = io.BytesIO()
    np.savez_compressed(
        segments,
        position_ids=positions.reshape(num_sequences, capacity),
        cu_seqlens=cu_seqlens.astype(np.int32),
        doc_ids=scatter_to_segments(pc.fill_null(chunks["doc_id"], 0), 0),
        has_doc_id=scatter_to_segments(chunks["doc_id"].is_valid(), False),
        starts=scatter_to_segments(chunks["start"], PADDING),
    )
    with create(f"{folder}/{name}.segments.npz") as stream:
        stream.write(segments.getbuffer())
    summary = {"name": [name], "sequences": [num_sequences], "tokens": [len(ids)]}
    yield pa.record_batch({"part": pa.array([partition_id], pa.int32()), **summary})


def _read_parts(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for part in (part for batch in batches for part in batch.to_pylist()):
        with open_random_access(f"{folder}/{part['name']}.input_ids.npy") as file:
            matrix = np.load(file)
        with open_random_access(f"{folder}/{part['name']}.segments.npz") as file:
            segments = dict(np.load(file))
        num_sequences, capacity = matrix.shape
        non_pad = np.flatnonzero(segments["starts"] != PADDING)
        sequence_idx = segments["cu_seqlens"][non_pad] // capacity
        ends = segments["cu_seqlens"][non_pad + 1] - sequence_idx * capacity
        offsets = lengths_to_offsets(np.bincount(sequence_idx))
        row_indices = np.arange(num_sequences + 1)
        columns = {
            "sequence_id": part["part"] * SEQUENCES_PER_PART + row_indices[:-1],
            "n_tokens": ends[offsets[1:] - 1].astype(np.int64),
            "input_ids": to_bytes(matrix, capacity * row_indices),
            "position_ids": to_bytes(segments["position_ids"], capacity * row_indices),
            "cu_seqlens": to_lists(
                np.insert(ends, offsets[:-1], 0), offsets + row_indices
            ),
            "doc_ids": to_lists(
                pa.array(
                    segments["doc_ids"][non_pad], mask=~segments["has_doc_id"][non_pad]
                ),
                offsets,
            ),
            "starts": to_lists(segments["starts"][non_pad], offsets),
        }
        yield from pa.table(columns).to_batches(max(BATCH_TOKENS // capacity, 1))

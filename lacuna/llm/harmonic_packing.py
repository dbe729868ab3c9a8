"""Harmonic bin packing of documents into training sequences (Lee and Lee, 1985).

A piece whose length lies in ``(capacity / (k + 1), capacity / k]`` belongs to size class ``k``, and a sequence of that
class holds exactly ``k`` pieces. Pieces are independent, so each task packs its own documents in a streaming pass,
with one open sequence per class and no shuffle.

Packing whole documents would waste about a fifth of the capacity on padding. A document that underfills its slot is
therefore split so that its first piece exactly fills the smaller slot of a higher class.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from lacuna.llm.corpus import doc_id, prepare_for_python, text_or_empty
from lacuna.llm.tokenizing import Vocabulary

SEQUENCES_PER_TASK = 1 << 32
BATCH_TOKENS = 1 << 22

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "size_class": pa.int32(),
        "ids": pa.binary(),
    }
)


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


class PlacedPiece(NamedTuple):
    """A piece with its assigned sequence, offset and size class."""

    piece: Piece
    sequence: int
    offset: int
    size_class: int


def pack_harmonic(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = 2048,
    classes: int = 16,
    max_padding: float = 0.02,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and pack the result into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (in the sequence, contiguous from 0), ``size_class`` and ``ids`` (little-endian
    uint32). Sequence ids are unique but not consecutive. The padded fraction of a sequence is at most
    ``max_padding``, except for rounding and each task's last sequence; a value of 1 avoids splitting documents
    wherever their size class allows.

    Every token belongs to exactly one piece, regardless of text length. A null or empty text encodes to just
    ``end_id``, a null ``doc_id`` is preserved, duplicate rows are each packed, and empty input returns no rows.
    """
    if capacity < 1 or classes < 1:
        raise ValueError("capacity and classes must be positive.")
    pack = partial(
        place_pieces, capacity=capacity, classes=classes, max_padding=max_padding
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_sequence_id = TaskContext.get().partitionId() * SEQUENCES_PER_TASK
        documents = (
            Piece(document_id, stop - start, 0, ids[start:stop].astype("<u4"))
            for chunk, ids, offsets in vocabulary.encode(batches, end_id)
            for document_id, start, stop in zip(
                chunk["doc_id"].to_pylist(), offsets.tolist(), offsets[1:].tolist()
            )
        )
        for placed_pieces in batched(pack(documents), max(BATCH_TOKENS // capacity, 1)):
            rows = [
                (
                    document_id,
                    start,
                    len(ids),
                    n_tokens,
                    base_sequence_id + sequence,
                    offset,
                    size_class,
                    ids.tobytes(),
                )
                for (
                    document_id,
                    n_tokens,
                    start,
                    ids,
                ), sequence, offset, size_class in placed_pieces
            ]
            yield pa.record_batch(list(map(list, zip(*rows))), schema=_PIECES_SCHEMA)

    # Sort deterministically so that a retried task produces identical sequences.
    texts = prepare_for_python(
        docs.select(doc_id(), text_or_empty())
    ).sortWithinPartitions("doc_id", "text")
    return texts.mapInArrow(pack_partition, from_arrow_schema(_PIECES_SCHEMA))


def place_pieces(
    documents: Iterable[Piece], capacity: int, classes: int, max_padding: float
) -> Iterator[PlacedPiece]:
    """Pack a stream of documents into sequences numbered from 0.

    The last size class takes all small pieces, plus any left in incomplete sequences at the end of the stream. It
    fills one sequence at a time, splitting any piece that overflows.
    """
    pending: dict[int, list[Piece]] = defaultdict(list)
    sequence_counter, mixed_sequence, mixed_offset = count(), -1, capacity

    def pack_mixed(piece: Piece) -> Iterator[PlacedPiece]:
        nonlocal mixed_sequence, mixed_offset
        while len(piece.ids):
            if mixed_offset == capacity:
                mixed_sequence, mixed_offset = next(sequence_counter), 0
            head, piece = piece.cut(capacity - mixed_offset)
            yield PlacedPiece(head, mixed_sequence, mixed_offset, classes)
            mixed_offset += len(head.ids)

    for document in documents:
        for piece in _split_to_fit(document, capacity, classes, max_padding):
            size_class = capacity // len(piece.ids)
            if size_class >= classes:
                yield from pack_mixed(piece)
                continue
            pending[size_class].append(piece)
            if len(pending[size_class]) == size_class:
                sequence, offset = next(sequence_counter), 0
                for pending_piece in pending.pop(size_class):
                    yield PlacedPiece(pending_piece, sequence, offset, size_class)
                    offset += len(pending_piece.ids)
    for size_class in sorted(pending):
        for piece in pending[size_class]:
            yield from pack_mixed(piece)


def _split_to_fit(
    remainder: Piece, capacity: int, classes: int, max_padding: float
) -> Iterator[Piece]:
    while length := len(remainder.ids):
        size_class = capacity // length
        fits_slot = (
            size_class >= classes
            or size_class
            and length >= (1 - max_padding) * (capacity // size_class)
        )
        piece, remainder = remainder.cut(
            length if fits_slot else capacity // (size_class + 1)
        )
        yield piece

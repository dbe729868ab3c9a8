import random
from collections import Counter, defaultdict
from itertools import batched

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lacuna.llm.best_fit_packing import best_fit, read_packed, write_packed
from lacuna.llm.harmonic_packing import Piece, pack_harmonic, place_pieces
from tests.llm.corpora import EDGE_CASE_ROWS


def count_ids_by_position(pieces) -> Counter:
    """Count the occurrences of each token ID at each position of each document."""
    return Counter(
        (doc_id, start + pos, int(token))
        for doc_id, start, token_ids in pieces
        for pos, token in enumerate(token_ids)
    )


def harmonic_sequences(
    lengths, capacity: int, classes: int, max_padding: float
) -> list[list]:
    documents = [
        Piece(doc_id, length, 0, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]
    sequences = defaultdict(list)
    for placement in place_pieces(documents, capacity, classes, max_padding):
        sequences[placement.sequence].append(placement)
    return list(sequences.values())


@given(
    st.lists(st.integers(1, 150), max_size=40),
    st.integers(1, 64),
    st.integers(1, 9),
    st.sampled_from([0, 0.1, 1]),
)
@settings(deadline=None)
def test_sequence_of_size_class_k_holds_k_pieces_of_that_class(
    lengths, capacity, classes, max_padding
):
    sequences = harmonic_sequences(lengths, capacity, classes, max_padding)
    for sequence in sequences:
        sizes, size_class = [
            len(placement.piece.ids) for placement in sequence
        ], sequence[0].size_class
        assert [placement.offset for placement in sequence] == np.cumsum(
            [0, *sizes[:-1]]
        ).tolist() and sum(sizes) <= capacity
        assert (
            size_class == classes
            or [capacity // size for size in sizes] == [size_class] * size_class
        )
    pieces = [
        (piece.doc_id, piece.start, piece.ids)
        for sequence in sequences
        for piece, *_ in sequence
    ]
    assert count_ids_by_position(pieces) == count_ids_by_position(
        (doc_id, 0, range(length)) for doc_id, length in enumerate(lengths)
    )


@given(st.lists(st.integers(7, 60), max_size=60))
@settings(deadline=None)
def test_bins_of_unsplit_documents_match_standard_harmonic_packing(lengths):
    expected = []
    for size_class in range(1, 9):
        doc_ids = [
            doc_id
            for doc_id, length in enumerate(lengths)
            if 60 / (size_class + 1) < length <= 60 / size_class
        ]
        expected += [
            list(batch)
            for batch in batched(doc_ids, size_class)
            if len(batch) == size_class
        ]
    sequences = [
        sequence
        for sequence in harmonic_sequences(lengths, 60, 9, 1)
        if sequence[0].size_class < 9
    ]
    assert sorted(
        [placement.piece.doc_id for placement in sequence] for sequence in sequences
    ) == sorted(expected)


def test_harmonic_padding_stays_within_limit():
    lengths = np.random.default_rng(0).lognormal(6, 1, 2000).astype(int) + 1
    assert (
        lengths.sum()
        / (2048 * len(harmonic_sequences(lengths.tolist(), 2048, 16, 0.02)))
        > 0.98
    )


def test_harmonic_packing_emits_each_token_of_edge_case_rows_once(
    odd_docs, no_docs, vocabulary, ids_of
):
    rows = (
        pack_harmonic(odd_docs, vocabulary, 1, capacity=100)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    pieces = [(row.doc_id, row.start, np.frombuffer(row.ids, "<u4")) for row in rows]
    assert count_ids_by_position(pieces) == count_ids_by_position(
        (doc_id, 0, ids_of(text)) for doc_id, text in EDGE_CASE_ROWS
    )
    assert {(row.doc_id, row.doc_tokens) for row in rows} == {
        (doc_id, len(ids_of(text))) for doc_id, text in EDGE_CASE_ROWS
    }
    sequence_lengths = Counter()
    for row in rows:
        assert (
            row.offset == sequence_lengths[row.sequence_id]
            and row.offset + row.length <= 100
        )
        sequence_lengths[row.sequence_id] += row.length
    assert pack_harmonic(no_docs, vocabulary, 1).count() == 0


@pytest.mark.parametrize("capacity", [1, 7, 16, 100])
def test_segment_tree_selects_best_fit_sequence(capacity):
    lengths = sorted(
        random.Random(capacity).choices(range(1, capacity + 1), k=300), reverse=True
    )
    remaining_capacity = {}
    for length, global_offset in zip(lengths, best_fit(lengths, capacity)):
        sequence_id, offset = divmod(global_offset, capacity)
        best_fit_capacity = min(
            (
                remaining
                for remaining in remaining_capacity.values()
                if remaining >= length
            ),
            default=capacity,
        )
        assert (
            capacity - offset
            == remaining_capacity.get(sequence_id, capacity)
            == best_fit_capacity
        )
        remaining_capacity[sequence_id] = best_fit_capacity - length


@pytest.mark.parametrize(("pad_id", "id_type"), [(0, "<u2"), (70_000, "<u4")])
def test_packed_files_round_trip_losslessly(
    spark, odd_docs, vocabulary, ids_of, tmp_path, pad_id, id_type
):
    parts_df = write_packed(
        odd_docs,
        str(tmp_path),
        vocabulary,
        1,
        capacity=300,
        pad_id=pad_id,
        part_bytes=100_000,
    )
    pieces = []
    for row in read_packed(spark, str(tmp_path)).collect():
        *segments, padding = np.split(
            np.frombuffer(row.input_ids, id_type), row.cu_seqlens[1:]
        )
        assert padding.tolist() == [pad_id] * (300 - row.n_tokens) and not any(
            start % 300 for start in row.starts
        )
        positions = [
            pos for segment in [*segments, padding] for pos in range(len(segment))
        ]
        assert np.frombuffer(row.position_ids, "<u2").tolist() == positions
        pieces += zip(row.doc_ids, row.starts, segments, strict=True)
    assert count_ids_by_position(pieces) == count_ids_by_position(
        (doc_id, 0, ids_of(text)) for doc_id, text in EDGE_CASE_ROWS
    )
    shapes = [
        np.load(tmp_path / f"{part.name}.input_ids.npy", mmap_mode="r").shape
        for part in parts_df.collect()
    ]
    assert (
        shapes == [(part.sequences, 300) for part in parts_df.collect()]
        and len(shapes) == 3
    )


def test_empty_input_writes_no_parts_and_existing_output_is_rejected(
    spark, no_docs, vocabulary, tmp_path
):
    assert (
        write_packed(no_docs, str(tmp_path), vocabulary, 1).count()
        == read_packed(spark, str(tmp_path)).count()
        == 0
    )
    with pytest.raises(FileExistsError):
        write_packed(no_docs, str(tmp_path), vocabulary, 1)

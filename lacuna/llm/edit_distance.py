"""Bounded edit distance, vectorized over many pairs of lines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from lacuna.llm.ragged import lengths_to_offsets, from_bytes, split_by_weight
from lacuna.llm.words import GOLDEN_RATIO_64

WORD_BITS = 56
INITIAL_MAX_DISTANCE = 2 * WORD_BITS - 1
CELL_BATCH_SIZE = 1 << 20
COLUMN_BATCH_SIZE = 32


class Lines:
    """A string column stored as a flat array of code points."""

    def __init__(self, lines: pa.Array) -> None:
        text = from_bytes(lines)[0].tobytes().decode() + "\0"
        self.chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        self.lengths = pc.utf8_length(lines).to_numpy().astype(np.int64)
        self.starts = lengths_to_offsets(self.lengths)[:-1]

    def substring_hashes(self, size: int, dtype: type = np.uint64) -> np.ndarray:
        """Hash every substring of ``size`` characters, including across line boundaries. The high bits are best mixed.

        CPUs vectorize 32-bit multiplication, so 32-bit hashes are much cheaper than 64-bit ones.
        """
        bits = np.iinfo(dtype).bits
        base = int(GOLDEN_RATIO_64) >> 64 - bits
        hashes, width = self.chars * dtype(base), 1
        while step := min(width, size - width):
            extended = hashes[:-step] * dtype(pow(base, width, 1 << bits))
            extended += hashes[step:]
            hashes, width = extended, width + step
        return hashes

    def distances(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray | int
    ) -> np.ndarray:
        """Return the Levenshtein distance for each pair of line indices, capped at that pair's ``limit + 1``."""
        limits = np.broadcast_to(limit, len(left))
        band_limit = INITIAL_MAX_DISTANCE
        pending = np.flatnonzero(
            np.abs(self.lengths[left] - self.lengths[right]) <= limits
        )
        distances = limits + 1
        # The band starts at most two machine words wide, and doubles only for the pairs that exceed it.
        while len(pending):
            for chunk in split_by_weight(
                COLUMN_BATCH_SIZE * (1 + np.minimum(limits[pending], band_limit)),
                4 * CELL_BATCH_SIZE,
            ):
                batch = pending[chunk]
                pairs = np.stack([left[batch], right[batch]])
                batch_limit = min(int(limits[batch].max()), band_limit)
                starts = self.starts[pairs]
                ends = self.starts[pairs] + self.lengths[pairs]
                starts += self._common_run(starts, (ends - starts).min(axis=0), 1)
                ends -= self._common_run(ends - 1, (ends - starts).min(axis=0), -1)
                distances[batch] = np.minimum(
                    self._banded(starts, ends - starts, batch_limit), limits[batch] + 1
                )
            pending = pending[
                np.minimum(distances[pending], limits[pending]) > band_limit
            ]
            band_limit = 2 * band_limit
        return distances

    def parities(self, size: int, bits: int) -> np.ndarray:
        """Return a packed bitmap per line, marking the hash buckets that hold an odd number of its substrings.

        There are ``2 ** bits`` buckets. Shared substrings cancel out between two lines, however much text they share.
        """
        offsets = (np.arange(len(self.lengths)) << bits).repeat(self.lengths)
        end_offsets = offsets[size - 1 :]
        buckets = end_offsets + (
            self.substring_hashes(size, np.uint32)[: len(end_offsets)] >> 32 - bits
        )
        buckets[end_offsets != offsets[: len(end_offsets)]] = discard_bucket = (
            len(self.lengths) << bits
        )
        parity = (
            np.bincount(buckets, minlength=discard_bucket)[:discard_bucket].astype(
                np.uint8
            )
            & 1
        )
        return np.packbits(parity).view(np.uint64).reshape(len(self.lengths), -1)

    def _common_run(
        self, starts: np.ndarray, max_lengths: np.ndarray, direction: int
    ) -> np.ndarray:
        """Count each pair's consecutive matching characters from ``starts`` in ``direction``, up to ``max_lengths``."""
        run_lengths = np.zeros_like(max_lengths)
        active = np.flatnonzero(max_lengths)
        width = 4
        while len(active):
            width = min(2 * width, 1 + CELL_BATCH_SIZE // len(active))
            positions = (starts[:, active] + direction * run_lengths[active])[
                :, :, None
            ] + direction * np.arange(width)
            mismatches = np.not_equal(*self.chars.take(positions, mode="clip"))
            run_lengths[active] += np.where(
                mismatches.any(axis=1), mismatches.argmax(axis=1), width
            )
            active = active[
                ~mismatches.any(axis=1) & (run_lengths[active] < max_lengths[active])
            ]
        return np.minimum(run_lengths, max_lengths)

    def _banded(
        self, starts: np.ndarray, lengths: np.ndarray, limit: int
    ) -> np.ndarray:
        """Run Myers's bit-parallel algorithm on a diagonal band (Hyyrö, 2003), using multi-word bit vectors as needed.

        A path within the limit stays on ``limit + 1`` diagonals, ``upper_width`` of which lie above the main diagonal.
        Bit ``k`` of column ``j`` represents row ``j - upper_width + k``. Virtual rows above the matrix decrease toward
        it, so the band needs no special initialization. The distance is tracked along the diagonal that ends in the
        last cell. It never decreases there, so a pair exits early as soon as it exceeds the limit.
        """
        width = limit + 1
        diagonal = lengths[0] - lengths[1]
        band_mask = _pack_bit_vectors(np.ones((width, 1), bool))
        distances = np.abs(diagonal)
        processed = np.zeros_like(diagonal)
        upper_width = (limit - diagonal) // 2
        active = np.flatnonzero((lengths[1] > 0) & (distances <= limit))
        v_neg = _pack_bit_vectors(np.arange(width)[:, None] < upper_width[active])
        v_pos = band_mask ^ v_neg
        window_size = limit + COLUMN_BATCH_SIZE
        windows = sliding_window_view(
            np.pad(self.chars, (limit, window_size + limit)), window_size
        )
        while len(active):
            columns = processed[active] + np.arange(COLUMN_BATCH_SIZE)[:, None]
            # With pairs on the last axis, each diagonal is compared in one contiguous block of memory.
            row_chars = windows[
                limit + (starts[0] + processed - upper_width)[active]
            ].T.copy()
            col_chars = windows[
                limit + (starts[1] + processed)[active], :COLUMN_BATCH_SIZE
            ].T.copy()
            matches = _pack_bit_vectors(
                np.equal(
                    sliding_window_view(row_chars, col_chars.shape)[:, 0],
                    col_chars,
                    order="C",
                )
            )
            zero_deltas = np.empty_like(matches)
            for column in range(COLUMN_BATCH_SIZE):
                zero_deltas[column] = d_zero = (
                    _zero_delta_diagonals(matches[column], v_pos, v_neg) & band_mask
                )
                h_pos = v_neg | ~(d_zero | v_pos)
                h_neg = d_zero & v_pos
                d_zero_shifted = _shift_right(d_zero)
                v_pos = (h_neg | ~(d_zero_shifted | h_pos)) & band_mask
                v_neg = d_zero_shifted & h_pos
            word, bit = np.divmod((upper_width + diagonal)[active], WORD_BITS)
            increments = ~zero_deltas[:, word, np.arange(len(active))] >> bit
            distances[active] += (increments & (columns < lengths[1, active])).sum(
                axis=0
            )
            processed[active] += COLUMN_BATCH_SIZE

            # If the diagonals that matched for the whole batch keep every diagonal delta at zero, the state cannot
            # change until one of them mismatches, so skip ahead to that column.
            full_matches = np.bitwise_and.reduce(matches)
            is_stable = (
                _zero_delta_diagonals(full_matches, v_pos, v_neg) & band_mask
                == band_mask
            ).all(axis=0)
            skip = np.maximum(lengths[1, active] - processed[active], 0) * is_stable
            word, stable_idx, bit = np.nonzero(
                full_matches[:, is_stable, None] >> np.arange(min(width, WORD_BITS)) & 1
            )
            active_idx = np.flatnonzero(is_stable)[stable_idx]
            bits = WORD_BITS * word + bit
            run_starts = (
                starts[:, active[active_idx]]
                + processed[active[active_idx]]
                + [bits - upper_width[active[active_idx]], 0 * bits]
            )
            np.minimum.at(
                skip, active_idx, self._common_run(run_starts, skip[active_idx], 1)
            )
            processed[active] += skip
            still_active = (distances[active] <= limit) & (
                processed[active] < lengths[1, active]
            )
            active = active[still_active]
            v_pos = v_pos.compress(still_active, axis=1)
            v_neg = v_neg.compress(still_active, axis=1)
        return np.minimum(distances, limit + 1)


def _pack_bit_vectors(flags: np.ndarray) -> np.ndarray:
    """Pack flags of shape (bit, column, pair) into words of shape (column, word, pair), with spare bits for carries."""
    packed = flags[::8].view(np.uint8).copy()
    for bit in range(1, min(len(flags), 8)):
        packed[: len(flags[bit::8])] |= flags[bit::8].view(np.uint8) * (1 << bit)
    word, byte = np.divmod(np.arange(len(packed)), WORD_BITS // 8)
    padded = np.zeros((*flags.shape[1:-1], word[-1] + 1, flags.shape[-1], 8), np.uint8)
    padded[..., word, :, byte] = packed
    return padded.view("<i8")[..., 0]


def _zero_delta_diagonals(
    matches: np.ndarray, v_pos: np.ndarray, v_neg: np.ndarray
) -> np.ndarray:
    """Return the diagonals whose distance is unchanged in the next column, given this column's vertical deltas."""
    total = (matches & v_pos) + v_pos
    lower, upper = total[:-1], total[1:]
    while len(lower) and np.count_nonzero(carry := lower >> WORD_BITS):
        lower &= (1 << WORD_BITS) - 1
        upper += carry
    return (total ^ v_pos) | matches | v_neg


def _shift_right(words: np.ndarray) -> np.ndarray:
    """Shift multi-word bit vectors right by one bit."""
    shifted = words >> 1
    if len(words) > 1:
        shifted[:-1] |= (words[1:] & 1) << WORD_BITS - 1
    return shifted

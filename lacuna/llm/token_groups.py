"""Task-local alignment of two tokenizations of the same bytes: find groups by pointer jumping and link their tokens."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from lacuna.llm.ragged import lengths_to_offsets, concat_ranges, find_run_offsets


class Tokens(NamedTuple):
    """One tokenizer's ``ids`` for a batch of texts, with end-of-group flags (``closes``) and offsets (``bounds``)."""

    ids: np.ndarray
    closes: np.ndarray
    bounds: np.ndarray

    @property
    def groups_before(self) -> np.ndarray:
        """The group index of each token across all texts, followed by the total number of groups."""
        return lengths_to_offsets(self.closes)

    @property
    def group_bounds(self) -> np.ndarray:
        return np.append(0, np.flatnonzero(self.closes) + 1)


class Links(NamedTuple):
    """Id pairs that co-occur in a group, with their token pair ``counts`` and the text offsets (``bounds``)."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray


def find_group_terminals(
    a_lengths: np.ndarray, b_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label each token on both sides with the index of its group's last A token, given the token byte lengths.

    Each token points to the token on the other side that contains its last byte, i.e. the rightmost one it overlaps.
    If both end at the same byte, the A token points to itself. Each round of pointer jumping doubles the distance
    covered, so a group of ``n`` tokens converges in ``log2(n)`` rounds.
    """
    a_indices = np.arange(len(a_lengths))
    b_indices = np.arange(len(b_lengths))
    a_ends = a_lengths.cumsum() - 1
    b_ends = b_lengths.cumsum() - 1
    a_to_b = b_indices.repeat(b_lengths).take(a_ends)
    b_to_a = a_indices.repeat(a_lengths).take(b_ends)
    successors = np.append(
        np.where(b_ends.take(a_to_b) == a_ends, a_indices, len(a_indices) + a_to_b),
        b_to_a,
    )
    while not np.array_equal(
        next_successors := successors.take(successors), successors
    ):
        successors = next_successors
    return successors[: len(a_indices)], successors[len(a_indices) :]


def links(a: Tokens, b: Tokens) -> Links:
    """Cross join each group's distinct ids. Deduplicating avoids quadratic output for long runs of one character."""
    (a_groups, a_ids, a_counts), (b_groups, b_ids, b_counts) = _distinct_in_groups(
        a
    ), _distinct_in_groups(b)
    b_offsets = find_run_offsets(b_groups)
    fanout = np.diff(b_offsets).take(a_groups)
    left = np.arange(len(a_ids)).repeat(fanout)
    right = concat_ranges(b_offsets.take(a_groups), fanout)
    offsets = lengths_to_offsets(fanout)[
        np.searchsorted(a_groups, a.groups_before[a.bounds])
    ]
    return Links(
        a_ids.take(left),
        b_ids.take(right),
        a_counts.take(left) * b_counts.take(right),
        offsets,
    )


def interleave_by_group(
    a: Tokens, b: Tokens, a_values: np.ndarray, b_values: np.ndarray
) -> np.ndarray:
    """Merge per-token values in group order, with A's values before B's within each group."""
    merged = np.empty(len(a_values) + len(b_values), np.int64)
    merged[np.arange(len(a_values)) + b.group_bounds.take(a.groups_before[:-1])] = (
        a_values
    )
    merged[np.arange(len(b_values)) + a.group_bounds[1:].take(b.groups_before[:-1])] = (
        b_values
    )
    return merged


def _distinct_in_groups(tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys = np.sort(tokens.groups_before[:-1] << 32 | tokens.ids)
    runs = find_run_offsets(keys)
    unique_keys = keys.take(runs[:-1])
    return unique_keys >> 32, unique_keys & 0xFFFFFFFF, np.diff(runs)

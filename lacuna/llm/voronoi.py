"""Voronoi partitioning for a Jaccard self-join: region assignment, boundary windows and the task-local join.

Jaccard distance (one minus the similarity) is a metric. Each set's *primary* region is that of its nearest pivot. If
two sets within distance ``r`` have different primary regions, the triangle inequality implies that each is at most
``2r`` farther from the other's pivot than from its own. Each set is therefore *replicated* to every lower-numbered
region whose ``2r`` window contains it, and each pair is found exactly once, in the lower-numbered of its two primary
regions (Jacox and Samet, 2008).
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

from lacuna.llm.shingles import overlaps

NUM_PIVOTS = 8
MAX_SPLIT_RATIO = 0.75
ROUNDING_TOLERANCE = 1e-9


def distances_to_pivots(sets: Sequence[np.ndarray], pivots: np.ndarray) -> np.ndarray:
    """Return the Jaccard distance from each set to each pivot set."""
    intersection, union = overlaps(sets, pivots)
    return 1 - intersection / union


def place(distances: np.ndarray, threshold: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's primary region and a region membership matrix, given the distances to the pivots."""
    primary_regions = distances.argmin(axis=1)
    in_window = (
        distances - distances.min(axis=1, keepdims=True)
        <= 2 * (1 - threshold) + ROUNDING_TOLERANCE
    )
    return primary_regions, in_window & (
        np.arange(distances.shape[1]) <= primary_regions[:, None]
    )


def find_similar_pairs(
    sets: Sequence[np.ndarray], candidates: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a symmetric mask of the candidate pairs of non-empty sets that meet the similarity threshold.

    Each set is compared with a few pivots, which resolves all pairs involving a pivot and assigns the other sets to
    regions. Each region is then joined recursively. If the windows would contain nearly all sets, this falls back to
    an all-pairs comparison with every set as a pivot.
    """
    if not candidates.any():
        return candidates
    n_pivots = min(NUM_PIVOTS, (len(sets) + 1) // 2)
    pivots = np.arange(n_pivots) * len(sets) // n_pivots
    matches = np.zeros_like(candidates)
    intersection, union = overlaps(sets, pivots)
    primary_regions, membership = place(1 - intersection / union, threshold)
    membership[pivots] = False
    if np.square(membership.sum(axis=0)).sum() > MAX_SPLIT_RATIO * len(sets) ** 2:
        pivots = np.arange(len(sets))
        intersection, union = overlaps(sets, pivots)
    else:
        for region, members in enumerate(map(np.flatnonzero, membership.T)):
            block = np.ix_(members, members)
            is_replica = primary_regions[members] != region
            region_candidates = candidates[block] & ~np.outer(is_replica, is_replica)
            matches[block] |= find_similar_pairs(
                [sets[member] for member in members], region_candidates, threshold
            )
    matches[:, pivots] = (
        intersection * threshold.denominator >= union * threshold.numerator
    )
    return candidates & (matches | matches.T)

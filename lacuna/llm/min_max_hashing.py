"""Min-max hashing (Ji et al., 2013): set signatures and LSH band keys for finding similar sets.

Under a random permutation, the probability that two sets have the same minimum equals their Jaccard similarity, and
the same holds for the maximum. Keeping both gives two values per hash evaluation. They are also sampled without
replacement, so the similarity estimate stays unbiased and has lower variance than MinHash with as many values.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from lacuna.llm.words import GOLDEN_RATIO_64, mix64


@dataclass(frozen=True)
class MinMaxRule:
    """Settings for matching documents whose ``width``-word shingle sets have at least the given Jaccard ``similarity``.

    Each band holds the minima and maxima of ``band_permutations`` permutations. The number of bands is chosen so that
    a pair exactly at the threshold is missed with a probability of about ``miss_chance``; use narrower bands for low
    thresholds. ``block_sets`` roughly limits how many sets a task compares at once and only affects execution.
    """

    width: int = 5
    similarity: float = 0.8
    band_permutations: int = 3
    miss_chance: float = 1e-6
    seed: int = 0
    block_sets: int = 1024

    def __post_init__(self) -> None:
        if min(self.width, self.band_permutations, self.block_sets) < 1:
            raise ValueError(
                "width, band_permutations and block_sets must be positive."
            )
        if not (0 < self.similarity <= 1 and 0 < self.miss_chance < 1):
            raise ValueError(
                "similarity must be above 0 and at most 1, and miss_chance between them."
            )

    @property
    def threshold(self) -> Fraction:
        """The similarity threshold as a fraction, so that pairs exactly at the threshold match."""
        return Fraction(self.similarity).limit_denominator(1_000_000)

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - self.similarity ** (2 * self.band_permutations)
        return (
            math.ceil(math.log(self.miss_chance, band_miss_prob))
            if band_miss_prob
            else 1
        )


def compute_signatures(
    values: np.ndarray, offsets: np.ndarray, permutations: int, seed: int = 0
) -> np.ndarray:
    """Return the minimum and maximum hash for each set and permutation, or zeros for an empty set.

    Elements are hashed to 32 bits once. Each permutation is then a single multiplication by an odd number.
    """
    hashes = mix64(values.view(np.uint64)).astype(np.uint32)
    non_empty = np.flatnonzero(np.diff(offsets))
    multipliers = (
        mix64(
            (np.arange(permutations, dtype=np.uint64) + (seed << 32) + 1)
            * GOLDEN_RATIO_64
        ).astype(np.uint32)
        | 1
    )
    signatures = np.zeros((len(offsets) - 1, permutations, 2), np.uint32)
    permuted = np.empty_like(hashes)
    for i, multiplier in enumerate(multipliers):
        np.multiply(hashes, multiplier, out=permuted)
        signatures[non_empty, i, 0] = np.minimum.reduceat(permuted, offsets[non_empty])
        signatures[non_empty, i, 1] = np.maximum.reduceat(permuted, offsets[non_empty])
    return signatures


def band_keys(values: np.ndarray, offsets: np.ndarray, rule: MinMaxRule) -> np.ndarray:
    """Return one bucket key per set and signature band. Keys are salted by band so bands do not share buckets."""
    signatures = compute_signatures(
        values, offsets, rule.bands * rule.band_permutations, rule.seed
    )
    keys = np.arange(rule.bands, dtype=np.uint64) * GOLDEN_RATIO_64
    for row in np.moveaxis(
        signatures.reshape(len(signatures), rule.bands, 2 * rule.band_permutations),
        -1,
        0,
    ):
        keys = mix64(keys + row)
    return keys.view(np.int64)

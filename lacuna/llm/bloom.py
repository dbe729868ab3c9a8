"""A blocked Bloom filter of bounded size, built with Spark from any number of 64-bit hashes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lacuna.llm.ragged import unpack_codes, coalesce_arrays, pack_codes
from lacuna.llm.words import GOLDEN_RATIO_64, mix64

SLICE_BITS = 5
HASH_BATCH_SIZE = 1 << 20

# Precomputed masks of up to five bits. Each hash sets one mask in a single word.
_PATTERNS = np.bitwise_or.reduce(
    1
    << (mix64(np.arange(5 << 12, dtype=np.uint64) + GOLDEN_RATIO_64) >> 58).reshape(
        5, -1
    )
)

Hasher = Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter backed by a power-of-two number of 64-bit ``words``. Only the high 37 bits of a hash are used."""

    words: np.ndarray

    @classmethod
    def of(
        cls, df: DataFrame, hasher: Hasher, expected_count: int, max_bytes: int
    ) -> BloomFilter:
        """Build a filter from the hashes ``hasher`` yields for ``df``, targeting at least 16 bits per expected hash.

        Size is capped at ``max_bytes``. If that allows two bits per hash or fewer, return a filter matching everything.
        """
        if expected_count >= 4 * max_bytes:
            return cls(~np.zeros(2, np.uint64))
        bits = max(
            min((expected_count // 4).bit_length(), (max_bytes // 16).bit_length())
            - SLICE_BITS,
            0,
        )
        codes_df = df.mapInArrow(
            partial(_partition_hashes, hasher), "slice long, codes binary"
        ).repartition("slice")
        words = np.zeros((1 << SLICE_BITS, 1 << bits), np.uint64)
        for slice_id, data in codes_df.mapInArrow(
            partial(_build_filter_slices, bits), "slice long, words binary"
        ).toLocalIterator():
            words[slice_id] = np.frombuffer(data, np.uint64)
        return cls(words.ravel())

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible, but false negatives are not."""
        codes = _hashes_to_codes(hashes)
        patterns = _PATTERNS.take(codes & len(_PATTERNS) - 1)
        codes >>= 33 + SLICE_BITS - len(self.words).bit_length()
        return self.words.take(codes) & patterns == patterns


def _hashes_to_codes(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 32 - SLICE_BITS).view(np.int64)


def _partition_hashes(
    hasher: Hasher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        pack_codes(np.sort(_hashes_to_codes(hashes)))
        for hashes in coalesce_arrays(hasher(batches), HASH_BATCH_SIZE)
    )


def _build_filter_slices(
    bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    slices = defaultdict(partial(np.zeros, 1 << bits, np.uint64))
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        codes = unpack_codes(row)
        words = slices[row["slice"][0].as_py()]
        np.bitwise_or.at(
            words,
            codes >> 32 - bits & len(words) - 1,
            _PATTERNS.take(codes & len(_PATTERNS) - 1),
        )
    for slice_id, words in slices.items():
        yield pa.record_batch({"slice": [slice_id], "words": [words.tobytes()]})

"""In-task segment join, for corpora where each length band fits in a few tasks.

Distinct lines of similar length are shuffled to the same task. Each line probes an index of earlier lines' segments
with all its substrings, and the candidates are verified by edit distance. This shuffles the text little more than once,
which is less data than the postings of :mod:`.line_segments`. However, a band too large for one task is split into
tiles, and its replication factor grows with its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.llm.corpus import join_with_prefilter
from lacuna.llm.edit_distance import Lines
from lacuna.llm.line_groups import LINE_KEY, MATCH_SCHEMA, Sketches, verified
from lacuna.llm.line_segments import LineRule
from lacuna.llm.ragged import (
    coalesce_arrays,
    split_by_weight,
    concat_ranges,
    find_run_offsets,
    rebatch_by_key,
)
from lacuna.llm.tiles import find_oversized_groups, tiled
from lacuna.llm.words import text_chunks
from lacuna.operators.joins import Lookup
from lacuna.sources.tables import stage

BAND_RATIO = 1.15
TILE_BYTES = 96 << 20
HASH_BATCH_SIZE = 1 << 16
PROBE_BATCH_SIZE = 1 << 19
HIT_BATCH_SIZE = 1 << 19
PAIR_BATCH_SIZE = 1 << 19
SEGMENTS_PER_FILTER_WORD = 2

# An odd multiplier from the MurmurHash3 finalizer.
_HASH_MULTIPLIER = np.uint32(0x85EBCA6B)


@dataclass(frozen=True)
class LengthBands:
    """Join plan that partitions lines by length band.

    ``crowded`` holds the oversized bands and their part counts. ``exact`` identifies the exact duplicates to exclude.
    """

    crowded: DataFrame
    exact: DataFrame
    rule: LineRule

    @classmethod
    def measure(
        cls,
        occurrences: DataFrame,
        exact_matches: DataFrame,
        rule: LineRule,
        scratch: str,
    ) -> LengthBands:
        """Build the plan from line sizes, without reading the text."""
        oversized_bands = find_oversized_groups(
            _assign_length_bands(occurrences, exact_matches, rule),
            "band",
            F.col("bytes"),
            rule.tile_lines,
            TILE_BYTES,
        )
        return cls(stage(oversized_bands, within=scratch), exact_matches, rule)

    def most_copies(self) -> int:
        """Return the number of tiles each line of the largest band would be replicated to."""
        return self.crowded.agg(F.max("parts")).first()[0] or 1

    def matches(self, lines: DataFrame) -> DataFrame:
        """Match distinct lines to the first occurrences of earlier near-duplicates, always including the earliest."""
        banded_lines = Lookup(self.crowded).attach_to(
            _assign_length_bands(lines, self.exact, self.rule), ["band"]
        )
        tiles = (
            tiled(banded_lines, "band", "line_hash")
            .select("tile", "place", *LINE_KEY, "reach", "line")
            .repartition("tile")
        )
        return tiles.sortWithinPartitions("tile", "place").mapInArrow(
            partial(_match_tiles, self.rule), MATCH_SCHEMA
        )


def _assign_length_bands(
    lines: DataFrame, exact_matches: DataFrame, rule: LineRule
) -> DataFrame:
    """Emit each line's first occurrence once per ``band``, from its own length to its maximum match length (``reach``).

    Lines whose edit limit rounds down to zero are skipped, since exact matching already covers them.
    """
    max_match_length = F.floor(F.col("chars") * 100 / (100 - rule.edit_percent))
    allows_edits = max_match_length * rule.edit_percent >= 100
    with_exact_matches = join_with_prefilter(
        lines.filter(allows_edits), exact_matches.drop("distance"), LINE_KEY, "left"
    )
    first_occurrences = with_exact_matches.filter(
        F.isnull("source") | (F.col("source") == F.col("place"))
    )
    bands = F.sequence(
        *(F.floor(F.log(BAND_RATIO, column)) for column in ("chars", "reach"))
    )
    return first_occurrences.withColumn("reach", max_match_length).withColumn(
        "band", F.explode(bands)
    )


def _match_tiles(
    rule: LineRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each line's earliest match within its tile, if any. Input must be sorted by ``tile`` and ``place``."""
    for batch in rebatch_by_key(text_chunks(batches, "line"), "tile"):
        offsets = find_run_offsets(batch["tile"].to_numpy())
        for tile in map(batch.slice, offsets, np.diff(offsets)):
            source, distance = _find_earliest_matches(
                tile["line"].cast(pa.large_string()), tile["reach"].to_numpy(), rule
            )
            matched_indices = np.flatnonzero(source < np.arange(len(tile)))
            matches = (
                tile.select(LINE_KEY)
                .take(matched_indices)
                .append_column("source", tile["place"].take(source[matched_indices]))
            )
            yield matches.append_column("distance", distance[matched_indices])


def _find_earliest_matches(
    lines: pa.Array, max_match_lengths: np.ndarray, rule: LineRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each line's earliest match (its own index if none) and the edit distance.

    For each segment a line contains, candidates are checked in growing windows, up to its earliest match so far.
    """
    lengths = pc.utf8_length(lines).to_numpy().astype(np.int64)
    index = _SegmentIndex(lines, lengths, rule.limit(max_match_lengths) + 1)
    sketches = Sketches(lines, lengths, rule)
    source = np.arange(len(lines))
    distance = np.zeros(len(lines), np.int32)
    for hits in index.hits():
        # Sort hits by line so that a pair sharing many segments is not verified again for each one.
        (queries, cursors, ends), window_size = hits[:, hits[0].argsort()], 1
        while len(queries):
            counts = np.minimum(ends - cursors, window_size)
            for chunk in split_by_weight(counts, PAIR_BATCH_SIZE):
                later = queries[chunk].repeat(counts[chunk])
                earlier = index.owners(concat_ranges(cursors[chunk], counts[chunk]))
                pair_codes = _distinct(
                    (later * len(lines) + earlier)[earlier < source[later]]
                )
                pairs = np.stack(np.divmod(pair_codes, len(lines)))
                pairs = pairs[
                    :,
                    np.ptp(lengths[pairs], axis=0)
                    <= rule.limit(lengths[pairs].max(axis=0)),
                ]
                for (later, earlier), pair_distances in verified(
                    lines, lengths, pairs[:, sketches.close(pairs)], rule
                ):
                    np.minimum.at(source, later, earlier)
                    is_earliest = source[later] == earlier
                    distance[later[is_earliest]] = pair_distances[is_earliest]
            cursors += counts
            pending = np.flatnonzero(cursors < ends)
            pending = pending[index.owners(cursors[pending]) < source[queries[pending]]]
            queries = queries[pending]
            cursors = cursors[pending]
            ends = ends[pending]
            window_size = 8 * window_size
    return source, distance


class _SubstringHashes(NamedTuple):
    """32-bit hashes of a set of substrings and of their two halves."""

    whole: np.ndarray
    front: np.ndarray
    back: np.ndarray

    @classmethod
    def of(cls, lines: Lines, size: int) -> _SubstringHashes:
        """Hash the substring of ``size`` characters starting at each offset."""
        half_hashes = lines.substring_hashes(size - size // 2, np.uint32)
        back = half_hashes[size // 2 :]
        return cls(
            half_hashes[: len(back)] * _HASH_MULTIPLIER + back,
            half_hashes[: len(back)],
            back,
        )

    def take(self, indices: np.ndarray) -> _SubstringHashes:
        return _SubstringHashes(*(hashes.take(indices) for hashes in self))

    def filter_bits(self) -> np.ndarray:
        """Return a mask of the two bits each substring sets in its Bloom filter word."""
        return 1 << (self.front >> 27) | 1 << (self.back >> 27)

    def wide(self) -> np.ndarray:
        """Return a 64-bit hash of each substring."""
        return self.whole.astype(np.uint64) << 32 | self.front


class _SegmentIndex:
    """Inverted index of ``segment_counts`` equal-size segments per line.

    Each entry is a segment hash with the line index in its low bits. A blocked Bloom filter, which reads one word per
    substring, skips the lookup for nearly all substrings that are not segments.
    """

    def __init__(
        self, lines: pa.Array, lengths: np.ndarray, segment_counts: np.ndarray
    ) -> None:
        self.lines = lines
        self.lengths = lengths
        self.size = int((lengths // segment_counts).min())
        self.low_bits = np.uint64((1 << len(lines).bit_length()) - 1)
        word_index_bits = int(
            1 + segment_counts.sum() // SEGMENTS_PER_FILTER_WORD
        ).bit_length()
        self.filter = np.zeros(1 << word_index_bits, np.uint32)
        self.shift = 32 - word_index_bits
        self.entries = np.empty(segment_counts.sum(), np.uint64)
        num_entries = 0
        for chunk, chunk_lines, hashes in self._substrings():
            counts = segment_counts[chunk]
            segment_hashes = hashes.take(
                chunk_lines.starts.repeat(counts)
                + concat_ranges(0, counts)
                * (chunk_lines.lengths // counts).repeat(counts)
            )
            np.bitwise_or.at(
                self.filter,
                self._filter_words(segment_hashes),
                segment_hashes.filter_bits(),
            )
            entries = _distinct(
                self._tagged(
                    segment_hashes, np.arange(chunk.start, chunk.stop).repeat(counts)
                )
            )
            self.entries[num_entries : num_entries + len(entries)] = entries
            num_entries += len(entries)
        self.entries = self.entries[:num_entries]
        self.entries.sort()

    def owners(self, entry_indices: np.ndarray) -> np.ndarray:
        """Return the line index of each given entry."""
        return (self.entries[entry_indices] & self.low_bits).view(np.int64)

    def hits(self) -> Iterator[np.ndarray]:
        """Yield batches of (line index, entry start, entry end) for lines containing a segment of an earlier line."""
        return coalesce_arrays(
            map(self._look_up, coalesce_arrays(self._probes(), PROBE_BATCH_SIZE)),
            HIT_BATCH_SIZE,
        )

    def _probes(self) -> Iterator[np.ndarray]:
        for chunk, chunk_lines, hashes in self._substrings():
            bit_masks = hashes.filter_bits()
            positions = np.flatnonzero(
                self.filter.take(self._filter_words(hashes)) & bit_masks == bit_masks
            )
            line_indices = np.arange(len(chunk_lines.starts)).repeat(
                np.diff(
                    np.searchsorted(positions, chunk_lines.starts),
                    append=len(positions),
                )
            )
            in_bounds = (
                positions + self.size
                <= (chunk_lines.starts + chunk_lines.lengths)[line_indices]
            )
            yield self._tagged(
                hashes.take(positions[in_bounds]), chunk.start + line_indices[in_bounds]
            )

    def _look_up(self, probes: np.ndarray) -> np.ndarray:
        probes = _distinct(probes)
        starts = np.searchsorted(self.entries, probes & ~self.low_bits)
        has_earlier_entry = (starts < len(self.entries)) & (
            self.entries.take(starts, mode="clip") < probes
        )
        probes = probes[has_earlier_entry]
        starts = starts[has_earlier_entry]
        return np.stack(
            [
                (probes & self.low_bits).view(np.int64),
                starts,
                np.searchsorted(self.entries, probes),
            ]
        )

    def _filter_words(self, hashes: _SubstringHashes) -> np.ndarray:
        return (hashes.whole >> self.shift).astype(np.intp)

    def _tagged(self, hashes: _SubstringHashes, line_indices: np.ndarray) -> np.ndarray:
        return hashes.wide() & ~self.low_bits | line_indices.view(np.uint64)

    def _substrings(self) -> Iterator[tuple[slice, Lines, _SubstringHashes]]:
        for chunk in split_by_weight(self.lengths, HASH_BATCH_SIZE):
            chunk_lines = Lines(self.lines[chunk])
            yield chunk, chunk_lines, _SubstringHashes.of(chunk_lines, self.size)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[find_run_offsets(values)[:-1]]

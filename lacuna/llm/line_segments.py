"""Generate near-duplicate candidates by joining lines on their segments (based on Pass-Join; Li et al., 2011).

A line that allows ``k`` edits is split into ``k + 1`` segments, so any match of equal or shorter length contains one
intact: some segment ``i``, with ``i`` edits before it and the rest after. Segments and the substrings that probe for
them are *postings*, which are joined on length class, segment number and hash. No text is shuffled. A posting takes 20
bytes, and a Bloom filter of the segments drops most probes. To avoid saturating the filter and to bound the postings on
disk, a large corpus is joined in multiple passes (*waves*), each covering the segments of one range of line lengths.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lacuna.llm.bloom import BloomFilter
from lacuna.llm.edit_distance import Lines
from lacuna.llm.ragged import (
    from_bytes,
    unpack_codes,
    offsets_to_row_indices,
    coalesce_arrays,
    split_by_weight,
    concat_ranges,
    find_run_offsets,
    pack_codes,
    rebatch_by_key,
)
from lacuna.llm.words import GOLDEN_RATIO_64, mix64, text_chunks
from lacuna.operators.joins import Lookup
from lacuna.sources.tables import stage
from lacuna.sources.workspace import release_shuffles, scratch_folder

CLASS_RATIO = 1.5
CLASS_BITS = 6
SLICE_SEGMENTS = 1 << 16
CHUNK_BYTES = 4 << 20
HASH_BATCH_SIZE = 1 << 15
POSTING_BATCH_SIZE = 1 << 20
HOT_POSTINGS = 64

_CLASS_MASK = (1 << CLASS_BITS) - 1
_CLASS_SALTS = mix64(np.arange(1 << CLASS_BITS, dtype=np.uint64) + GOLDEN_RATIO_64)
# Flags stored in the low bits of a posting's code.
_IS_SEGMENT, _IS_HOT, _FLAG_BITS = 1, 2, 2


@dataclass(frozen=True)
class LineRule:
    """Lines match if their edit distance is at most ``edit_percent`` of the longer line's length in code points.

    The other fields affect only the execution plan. ``tile_lines`` caps the lines compared with each other in a task.
    Whole lines are shuffled by length band as long as no band replicates them more than ``max_copies`` times; one copy
    is about the size of the postings. Otherwise, postings are shuffled instead, for about ``wave_segments`` segments at
    a time, prefiltered by a Bloom filter of at most ``filter_bytes``.
    """

    edit_percent: int = 5
    tile_lines: int = 1 << 20
    max_copies: int = 1
    filter_bytes: int = 64 << 20
    wave_segments: int = 40 << 20

    def __post_init__(self) -> None:
        if not 0 <= self.edit_percent < 50 or self.tile_lines < 2:
            raise ValueError(
                "edit_percent must be from 0 to 49, and tile_lines at least 2."
            )

    def limit(self, max_lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance for each pair, given the length of its longer line."""
        return max_lengths * self.edit_percent // 100

    def longest_match(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum length of a matching line for each given length."""
        return lengths * 100 // (100 - self.edit_percent)

    @cached_property
    def class_starts(self) -> list[int]:
        """The lower bound of each length class, starting at the shortest length that allows an edit."""
        starts = [math.ceil(100 / self.edit_percent)] if self.edit_percent else []
        while starts and starts[-1] < 1 << 31:
            starts.append(math.ceil(CLASS_RATIO * starts[-1]))
        return starts

    def segment_size(self, class_id: int) -> int:
        """Return a segment size at which every line in the class fits one more segment than its edit limit."""
        min_length = self.class_starts[class_id]
        return 100 * min_length // (min_length * self.edit_percent + 100)


def line_key() -> Column:
    """Return the high bits of ``line_hash``, which identify a line in postings."""
    return F.shiftright("line_hash", CLASS_BITS).alias("line_key")


def length_class() -> Column:
    """Return the length class that all lines in a ``group`` belong to or probe."""
    return F.col("group").bitwiseAND(_CLASS_MASK).cast("int")


def build_segment_groups(
    lines: DataFrame, lengths: DataFrame, rule: LineRule, scratch: str
) -> DataFrame:
    """Materialize a table of ``line_key`` and ``group`` in which any two distinct matching lines share a group.

    ``lines`` has ``line_hash``, ``line`` and ``chars``, and may contain duplicates; ``lengths`` has the ``chars`` of
    the same rows. Lines that join on a segment form a *bucket*. Near-duplicates share many buckets, so to avoid
    shuffling them once per bucket, each bucket is grouped under the lowest bucket id of any of its members.
    """
    members = _bucket_members(lines, _plan_waves(lengths, rule), rule, scratch)
    with_min_bucket = members.withColumn(
        "home", F.min("bucket").over(Window.partitionBy("member"))
    )
    bucket_mapping = (
        with_min_bucket.filter(F.col("home") < F.col("bucket"))
        .groupBy("bucket")
        .agg(F.min("home").alias("home"))
    )
    mapped_members = Lookup(stage(bucket_mapping, within=scratch)).attach_to(
        members, ["bucket"]
    )
    group_id = F.shiftleft(
        F.xxhash64(F.coalesce("home", "bucket")), CLASS_BITS
    ) + F.col("member").bitwiseAND(_CLASS_MASK)
    groups = mapped_members.select(
        F.shiftright("member", CLASS_BITS).alias("line_key"), group_id.alias("group")
    )
    return stage(groups.distinct(), within=scratch)


class _Wave(NamedTuple):
    """One join pass, covering a hash shard (``share``) of the segments for line lengths ``shortest`` to ``longest``.

    ``segments`` is the estimated number of segments in the pass.
    """

    shortest: int
    longest: int
    segments: int
    share: int = 0
    shares: int = 1

    def takes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the hashes in this shard, based on bits that the Bloom filter does not use."""
        return (hashes >> 11).astype(np.uint16) % self.shares == self.share


def _plan_waves(lengths: DataFrame, rule: LineRule) -> list[_Wave]:
    """Plan waves from a length histogram with 1% bins. Only bins too large for one wave are sharded by hash."""
    segment_count = F.sum(F.floor(F.col("chars") * rule.edit_percent / 100) + 1)
    histogram = lengths.groupBy(F.floor(F.log(1.01, "chars"))).agg(
        F.min("chars"), F.max("chars"), segment_count
    )
    spans: list[_Wave] = []
    for _, min_length, max_length, count in sorted(histogram.collect()):
        if spans and spans[-1].segments + count <= rule.wave_segments:
            spans[-1] = _Wave(
                spans[-1].shortest, max_length, spans[-1].segments + count
            )
        else:
            spans.append(_Wave(min_length, max_length, count))
    waves = []
    for min_length, max_length, count, *_ in spans or [_Wave(0, 0, 1)]:
        num_shards = math.ceil(count / rule.wave_segments)
        waves += [
            _Wave(min_length, max_length, count // num_shards, shard, num_shards)
            for shard in range(num_shards)
        ]
    return waves


def _bucket_members(
    lines: DataFrame, waves: list[_Wave], rule: LineRule, scratch: str
) -> DataFrame:
    """Return a row for each ``member`` of each ``bucket``.

    With multiple waves, lines are staged partitioned by length range so that each wave reads only its own partition.
    """
    spark = lines.sparkSession

    def join_wave(wave_lines: DataFrame, wave: _Wave) -> DataFrame:
        line_texts = wave_lines.select("line_hash", "line")
        segment_filter = BloomFilter.of(
            line_texts,
            partial(_segment_hashes, rule, wave),
            wave.segments,
            rule.filter_bytes,
        )
        broadcast_filter = spark.sparkContext.broadcast(segment_filter)
        postings = (
            _postings(line_texts, broadcast_filter, wave, rule)
            .repartition("part")
            .sortWithinPartitions("part")
        )
        members = stage(
            postings.mapInArrow(
                partial(_build_buckets, rule), "member long, bucket long"
            ).distinct(),
            within=scratch,
        )
        broadcast_filter.destroy()
        release_shuffles(spark)
        return members

    if len(waves) == 1:
        return join_wave(lines, waves[0])
    span_starts = sorted({wave.shortest for wave in waves})

    def get_span_index(length: Column) -> Column:
        return F.size(F.filter(F.lit(span_starts), lambda start: start <= length)) - 1

    max_match_length = F.floor(F.col("chars") * 100 / (100 - rule.edit_percent))
    spans = F.explode(
        F.sequence(get_span_index(F.col("chars")), get_span_index(max_match_length))
    ).alias("span")
    with scratch_folder(spark, "waves") as waves_dir:
        staged_lines = stage(
            lines.select("line_hash", "line", spans), ["span"], waves_dir
        )
        wave_results = [
            join_wave(
                staged_lines.filter(F.col("span") == span_starts.index(wave.shortest)),
                wave,
            )
            for wave in waves
        ]
    return reduce(DataFrame.union, wave_results)


def _postings(
    lines: DataFrame, known: Broadcast, wave: _Wave, rule: LineRule
) -> DataFrame:
    """Generate postings, packed by their join partition key (``part``)."""

    def generate_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        probes = (
            _probes(part, known.value, wave, rule)
            for part in _hash_lines(rule, wave, batches, probing=True)
        )
        return (
            batch
            for postings in coalesce_arrays(probes, POSTING_BATCH_SIZE)
            for batch in _partition_postings(postings)
        )

    # Sort for determinism: a retried task must detect the same hot keys to send each posting to the same partition.
    sorted_lines = lines.sortWithinPartitions("line_hash")
    return sorted_lines.mapInArrow(
        generate_postings,
        "slice long, codes binary, members binary, spots binary, part long",
    )


class _HashedLines(NamedTuple):
    """A batch of ``lines``, their ids in a length class (``members``) and all segment-sized substring ``hashes``."""

    length_class: int
    lines: Lines
    members: np.ndarray
    hashes: np.ndarray


def _hash_lines(
    rule: LineRule, wave: _Wave, batches: Iterator[pa.RecordBatch], probing: bool
) -> Iterator[_HashedLines]:
    """Hash each batch's distinct lines for their own length class and, if ``probing``, for those of longer matches."""
    for batch in text_chunks(batches, "line", CHUNK_BYTES):
        line_hashes, row_indices = np.unique(
            batch["line_hash"].to_numpy(), return_index=True
        )
        lengths = pc.utf8_length(batch["line"]).to_numpy().astype(np.int64)[row_indices]
        max_match_lengths = rule.longest_match(lengths) if probing else lengths
        min_lengths = np.maximum(lengths, wave.shortest)
        max_lengths = np.minimum(max_match_lengths, wave.longest)
        first_class, last_class = (
            np.searchsorted(rule.class_starts, [min_lengths, max_lengths], "right") - 1
        )
        for class_id in range(last_class.max() + 1):
            selected = np.flatnonzero(
                (first_class <= class_id)
                & (class_id <= last_class)
                & (min_lengths <= max_lengths)
            )
            for chunk in split_by_weight(lengths[selected], HASH_BATCH_SIZE):
                lines = Lines(batch["line"].take(row_indices[selected[chunk]]))
                hashes = lines.substring_hashes(rule.segment_size(class_id))
                hashes ^= _CLASS_SALTS[class_id]
                yield _HashedLines(
                    class_id,
                    lines,
                    line_hashes[selected[chunk]] & ~_CLASS_MASK | class_id,
                    hashes,
                )


def _segment_hashes(
    rule: LineRule, wave: _Wave, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for class_id, lines, _, hashes in _hash_lines(rule, wave, batches, probing=False):
        counts = rule.limit(lines.lengths) + 1
        segment_hashes = hashes[
            lines.starts.repeat(counts)
            + rule.segment_size(class_id) * concat_ranges(0, counts)
        ]
        yield segment_hashes[wave.takes(segment_hashes)]


def _probes(
    part: _HashedLines, known: BloomFilter, wave: _Wave, rule: LineRule
) -> np.ndarray:
    """Return the codes, members and spots of substrings that may be segments, including the lines' own segments.

    A *spot* packs the line length into its high 32 bits and the substring offset into its low 32 bits.
    """
    slice_bits = (wave.segments // SLICE_SEGMENTS).bit_length()
    positions = np.flatnonzero(known.may_hold(part.hashes))
    size = rule.segment_size(part.length_class)
    line_indices = np.searchsorted(part.lines.starts, positions, "right") - 1
    offsets = positions - part.lines.starts[line_indices]
    lengths = part.lines.lengths[line_indices]
    segment_numbers = -(-offsets // (size + 1))
    is_candidate = (
        (offsets + size <= lengths)
        & (segment_numbers * (size - 1) <= offsets)
        & wave.takes(part.hashes[positions])
    )
    in_class = lengths >= max(rule.class_starts[part.length_class], wave.shortest)
    is_segment = (
        in_class & (offsets % size == 0) & (offsets <= size * rule.limit(lengths))
    )
    # Edits can shift later segments to each other's offsets, so they share one segment number.
    join_keys = (
        mix64(
            part.hashes[positions]
            + np.minimum(segment_numbers, size // 2).view(np.uint64)
        )
        >> 32 + _FLAG_BITS - slice_bits
    )
    codes = join_keys.view(np.int64) << _FLAG_BITS | is_segment * _IS_SEGMENT
    return np.stack(
        [codes, part.members[line_indices], lengths << 32 | offsets]
    ).compress(is_candidate, 1)


def _partition_postings(postings: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Assign postings to partitions, salting keys that are hot in this batch.

    One posting per hot key stays unsalted to flag the key as hot in its original partition.
    """
    codes, members, spots = postings.take(postings[0].argsort(), axis=1)
    offsets = find_run_offsets(codes >> _FLAG_BITS)
    is_salted = (np.diff(offsets) > HOT_POSTINGS).repeat(np.diff(offsets))
    codes[is_salted] |= _IS_HOT
    is_salted[offsets[:-1]] = False
    for mask, salt in ((~is_salted, 0), (is_salted, members.sum())):
        batch = pack_codes(codes[mask], members=members[mask], spots=spots[mask])
        yield batch.append_column("part", batch["slice"].to_numpy() ^ salt)


def _build_buckets(
    rule: LineRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield bucket memberships: all members of hot keys, and members of other keys that pass :func:`_is_aligned`.

    A bucket's id is its lowest member. No task sees all members of a hot key, so that bucket's id is derived from the
    key instead, and offset to sort first.
    """
    for batch in rebatch_by_key(text_chunks(batches, "members"), "part"):
        codes = unpack_codes(batch)
        members, spots = (
            from_bytes(batch[name])[0].view(np.int64) for name in ("members", "spots")
        )
        order = codes.argsort(kind="stable")
        codes, members = codes[order], members[order]
        offsets = find_run_offsets(codes >> _FLAG_BITS)
        starts, sizes = offsets[:-1], np.diff(offsets)
        flags = np.bitwise_or.reduceat(codes, starts)
        min_members = np.minimum.reduceat(members, starts)
        is_hot = flags & _IS_HOT > 0
        is_shared = (
            ~is_hot
            & (flags & _IS_SEGMENT > 0)
            & (min_members < np.maximum.reduceat(members, starts))
        )

        candidate_indices = np.flatnonzero(is_shared.repeat(sizes))
        candidate_indices = candidate_indices[
            _is_aligned(
                codes[candidate_indices],
                members[candidate_indices],
                spots[order[candidate_indices]],
                rule,
            )
        ]
        offsets = find_run_offsets(codes[candidate_indices] >> _FLAG_BITS)
        hot_indices = np.flatnonzero(is_hot.repeat(sizes))
        bucket_ids = np.minimum.reduceat(
            members[candidate_indices], offsets[:-1]
        ).repeat(np.diff(offsets))
        bucket_ids = np.append(
            bucket_ids, np.iinfo(np.int64).min + (codes[hot_indices] >> _FLAG_BITS)
        )
        yield pa.record_batch(
            {
                "member": members[np.append(candidate_indices, hot_indices)],
                "bucket": bucket_ids,
            }
        )


def _is_aligned(
    codes: np.ndarray, members: np.ndarray, spots: np.ndarray, rule: LineRule
) -> np.ndarray:
    """Return a mask of the segments and probes that pair up across lines at offsets compatible with a match.

    More lines share a phrase as a corpus grows, but few have a similar amount of text both before and after it.
    When many postings lie near a segment's offset, all are kept without pairwise checks.
    """
    positions = (
        offsets_to_row_indices(find_run_offsets(codes >> _FLAG_BITS)) << 32
        | spots & 0xFFFFFFFF
    )
    order = positions.argsort()
    positions, members, lengths = positions[order], members[order], spots[order] >> 32
    segment_indices = np.flatnonzero(codes[order] & _IS_SEGMENT)
    segment_sizes = np.array(
        [rule.segment_size(class_id) for class_id in range(len(rule.class_starts))],
        np.int64,
    )
    edits_before = (positions[segment_indices] & 0xFFFFFFFF) // segment_sizes[
        members[segment_indices] & _CLASS_MASK
    ]
    edits_after = rule.limit(lengths[segment_indices]) - edits_before
    starts, stops = np.searchsorted(
        positions,
        [
            positions[segment_indices] - edits_before,
            positions[segment_indices] + edits_before + 1,
        ],
    )

    is_dense = stops - starts > HOT_POSTINGS
    start_counts, stop_counts = (
        np.bincount(endpoints[is_dense], minlength=len(positions) + 1)
        for endpoints in (starts, stops)
    )
    keep_mask = np.empty(len(positions), bool)
    counts = np.where(is_dense, 0, stops - starts)
    keep_mask[order] = (start_counts - stop_counts).cumsum()[:-1] > 0
    for chunk in split_by_weight(counts, HASH_BATCH_SIZE):
        segments = segment_indices[chunk].repeat(counts[chunk])
        probes = concat_ranges(starts[chunk], counts[chunk])
        length_diffs = lengths[segments] - lengths[probes]
        is_compatible = np.abs(
            length_diffs + positions[probes] - positions[segments]
        ) <= edits_after[chunk].repeat(counts[chunk])
        is_compatible &= (length_diffs >= 0) & (members[segments] != members[probes])
        keep_mask[order[segments[is_compatible]]] = keep_mask[
            order[probes[is_compatible]]
        ] = True
    return keep_mask

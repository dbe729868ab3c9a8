"""Find each line's earliest match within its candidate groups.

Small groups are packed by length class so that one task verifies many at once. In a group too large for one task, all
lines are first compared with the earliest few (the *anchors*), which resolves their near-duplicates in linear time.
Only unmatched lines are then compared with the whole group, in tiles with a bounded number of pairs. A compact bit
sketch prunes most pairs, and the rest are verified earliest first until one matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lacuna.llm.edit_distance import Lines
from lacuna.llm.line_segments import CLASS_BITS, LineRule, length_class
from lacuna.llm.ragged import (
    offsets_to_row_indices,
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

LINE_KEY = ["line_hash", "line_crc32"]
MATCH_SCHEMA = "line_hash long, line_crc32 long, source struct<doc_id: long, text_hash: long, line_no: int>, distance int"

PACK_BYTES = 8 << 20
TILE_LINES = 1 << 14
TILE_BYTES = 32 << 20
ANCHORS = 16
SKETCH_CELL_BATCH_SIZE = 1 << 17
QUERY_BATCH_SIZE = 48
PAIR_BATCH_SIZE = 1 << 20
COMPARISON_BATCH_SIZE = 1 << 21


def find_earliest_matches(lines: DataFrame, rule: LineRule, scratch: str) -> DataFrame:
    """Return the earliest match (``source``) and its ``distance`` per ``group`` and line with an earlier match.

    ``lines`` must be materialized, with distinct rows of ``group``, ``LINE_KEY``, ``place``, ``bytes`` and ``line``.
    """
    oversized_groups = find_oversized_groups(
        lines, "group", F.col("bytes"), min(rule.tile_lines, TILE_LINES), TILE_BYTES
    )
    oversized_lookup = Lookup(stage(oversized_groups, within=scratch))
    matches = _compare(
        _assign_packs(oversized_lookup.attach_to(lines, ["group"], "left_anti")), rule
    )
    if oversized_lookup.table.isEmpty():
        return matches
    oversized_group_lines = stage(
        oversized_lookup.attach_to(lines, ["group"], "inner"), within=scratch
    )
    anchor_matches = stage(
        _compare(
            _pair_with_anchors(
                oversized_group_lines, min(ANCHORS, rule.tile_lines // 2)
            ),
            rule,
        ),
        within=scratch,
    )
    return matches.union(anchor_matches).union(
        _compare(_assign_tiles(oversized_group_lines, anchor_matches, scratch), rule)
    )


def _assign_packs(lines: DataFrame) -> DataFrame:
    bytes_by_class = dict(lines.groupBy(length_class()).sum("bytes").collect())
    pack_counts = F.lit(
        [
            math.ceil(bytes_by_class.get(class_id, 1) / PACK_BYTES)
            for class_id in range(1 << CLASS_BITS)
        ]
    )
    pack_id = F.xxhash64(
        length_class(), F.pmod(F.xxhash64("group"), F.get(pack_counts, length_class()))
    )
    return lines.withColumns(
        {
            "pack": pack_id,
            "tile": F.col("group"),
            "side": F.lit(0),
            "seeks": F.lit(True),
        }
    )


def _pair_with_anchors(lines: DataFrame, num_anchors: int) -> DataFrame:
    """Split each oversized group into parts and replicate its earliest lines to every part.

    Spark selects the earliest lines within each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy("group").orderBy("place"))
    anchors = (
        lines.withColumn("turn", row_number)
        .filter(F.col("turn") <= num_anchors)
        .drop("turn")
    )
    replicated_anchors = anchors.withColumns(
        {"part": F.explode(F.sequence(F.lit(0), F.col("parts") - 1)), "side": F.lit(-1)}
    )
    rows = replicated_anchors.unionByName(
        lines.withColumns({"part": F.pmod("line_hash", "parts"), "side": F.lit(1)})
    )
    tile_id = F.xxhash64("group", "part")
    return rows.withColumns(
        {"pack": tile_id, "tile": tile_id, "seeks": F.col("side") > 0}
    )


def _assign_tiles(
    lines: DataFrame, anchor_matches: DataFrame, scratch: str
) -> DataFrame:
    """Assign tiles so that lines without an anchor match are compared with the rest of their group."""
    match_counts = Lookup(
        stage(anchor_matches.groupBy("group").count(), within=scratch)
    )
    with_matches = match_counts.attach_to(
        lines.join(anchor_matches.drop("source"), ["group", *LINE_KEY], "left"),
        ["group"],
    )
    is_matched = F.isnotnull("distance")
    tiles = tiled(
        with_matches,
        "group",
        "line_hash",
        (is_matched, F.zeroifnull("count") / F.col("members")),
    )
    side = F.signum(F.col("own_part") - F.col("other_part")).cast("int")
    return tiles.withColumns(
        {"pack": F.col("tile"), "side": side, "seeks": ~is_matched}
    )


def _compare(tiles: DataFrame, rule: LineRule) -> DataFrame:
    """Compare each query line (``seeks`` is true) with earlier lines on the opposite ``side`` of its ``tile``.

    Side 0 is compared with itself.
    """
    packs = tiles.select(
        "pack", "tile", "side", "seeks", "group", *LINE_KEY, "place", "line"
    ).repartition("pack")
    sorted_packs = packs.sortWithinPartitions("pack", "tile", "place", F.desc("seeks"))
    return sorted_packs.mapInArrow(
        partial(_match_packs, rule), f"group long, {MATCH_SCHEMA}"
    )


def _match_packs(
    rule: LineRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(text_chunks(batches, "line"), "pack"):
        offsets = find_run_offsets(batch["pack"].to_numpy())
        for pack in map(batch.slice, offsets, np.diff(offsets)):
            source, distance = _find_earliest_in_pack(pack, rule)
            matched_indices = np.flatnonzero(source < np.arange(len(pack)))
            matches = pack.select(["group", *LINE_KEY]).take(matched_indices)
            source_positions = pack["place"].take(source[matched_indices])
            yield matches.append_column("source", source_positions).append_column(
                "distance", distance[matched_indices]
            )


def _find_earliest_in_pack(
    pack: pa.RecordBatch, rule: LineRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each row's earliest match (its own index if none) and the edit distance."""
    lines = pack["line"].cast(pa.large_string())
    lengths = pc.utf8_length(pack["line"]).to_numpy().astype(np.int64)
    source = np.arange(len(pack))
    distance = np.zeros(len(pack), np.int32)
    for pairs in coalesce_arrays(
        _find_candidate_pairs(pack, Sketches(lines, lengths, rule)), PAIR_BATCH_SIZE
    ):
        later_lengths, earlier_lengths = lengths[pairs]
        pairs = pairs.compress(
            np.abs(later_lengths - earlier_lengths)
            <= rule.limit(np.maximum(later_lengths, earlier_lengths)),
            axis=1,
        )
        ranks = concat_ranges(0, np.diff(find_run_offsets(pairs[0])))
        rank_limit = 1
        while len(ranks):
            for (later, earlier), pair_distances in verified(
                lines, lengths, pairs[:, ranks < rank_limit], rule
            ):
                np.minimum.at(source, later, earlier)
                is_earliest = source[later] == earlier
                distance[later[is_earliest]] = pair_distances[is_earliest]
            pending = (ranks >= rank_limit) & (source[pairs[0]] == pairs[0])
            pairs = pairs[:, pending]
            ranks = ranks[pending]
            rank_limit = 8 * rank_limit
    return source, distance


class Sketches:
    """Lazily computed n-gram parity sketches, used to prune pairs by Hamming distance.

    ``allowed`` is the maximum Hamming distance between a line's sketch and that of a match of equal or shorter length:
    one edit removes at most ``size`` n-grams of that size and adds at most as many. Long lines need longer n-grams,
    since they contain nearly all short ones.
    """

    def __init__(self, lines: pa.Array, lengths: np.ndarray, rule: LineRule) -> None:
        length_bits = int(lengths.max()).bit_length()
        self.lines = lines
        self.size = min(max((length_bits - 2) // 2, 2), 6)
        self.bits = max(length_bits + 1, 9)
        self.allowed = (2 * self.size * rule.limit(lengths)).astype(np.uint32)
        self.words = np.empty((len(lines), 1 << self.bits - 6), np.uint64)
        self.made = np.zeros(len(lines), bool)

    def of(self, rows: np.ndarray) -> np.ndarray:
        """Return the sketches of the given rows as 64-bit words, computing any that are not cached."""
        uncached = np.unique(rows[~self.made[rows]])
        chunk_size = max(SKETCH_CELL_BATCH_SIZE >> self.bits, 1)
        for chunk in (
            uncached[start : start + chunk_size]
            for start in range(0, len(uncached), chunk_size)
        ):
            self.words[chunk], self.made[chunk] = (
                Lines(self.lines.take(chunk)).parities(self.size, self.bits),
                True,
            )
        return self.words.take(rows, axis=0)

    def close(self, pairs: np.ndarray) -> np.ndarray:
        """Return a mask of the line index pairs whose sketches are within the allowed Hamming distance."""
        is_close = np.empty(pairs.shape[1], bool)
        chunk_size = max(SKETCH_CELL_BATCH_SIZE // self.words.shape[1], 1)
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(is_close), chunk_size)
        ):
            hamming_distances = np.bitwise_count(
                np.bitwise_xor(*self.of(pairs[:, chunk]))
            ).sum(axis=1, dtype=np.uint32)
            is_close[chunk] = hamming_distances <= self.allowed[pairs[:, chunk]].max(
                axis=0
            )
        return is_close


def _find_candidate_pairs(
    pack: pa.RecordBatch, sketches: Sketches
) -> Iterator[np.ndarray]:
    """Yield (later, earlier) row pairs that pass the sketch filter. A later row's pairs are contiguous and sorted."""
    rows = np.arange(len(pack))
    sides = pack["side"].to_numpy()
    tiles = offsets_to_row_indices(find_run_offsets(pack["tile"].to_numpy()))
    own_side_base, opposite_side_base = (
        (2 * tiles + side_bit) * len(pack) for side_bit in (sides > 0, sides < 0)
    )
    candidate_keys = np.sort(own_side_base + rows)
    query_keys = np.sort(
        (opposite_side_base + rows)[pack["seeks"].to_numpy(zero_copy_only=False)]
    )
    candidates = candidate_keys % len(pack)
    queries = query_keys % len(pack)
    sketch_words = sketches.of(rows).T
    thresholds = sketches.allowed
    candidate_ranges = np.searchsorted(
        candidate_keys, [query_keys - queries, query_keys]
    )
    candidate_words = sketch_words.take(candidates, axis=1)
    for batch_start in range(0, len(queries), QUERY_BATCH_SIZE):
        later, (starts, stops) = (
            queries[batch_start : batch_start + QUERY_BATCH_SIZE],
            candidate_ranges[:, batch_start : batch_start + QUERY_BATCH_SIZE],
        )
        earlier = candidates[starts[0] : stops[-1]]
        hamming_distances = np.zeros(
            (len(later), len(earlier)), np.min_scalar_type(64 * len(sketch_words))
        )
        for query_word, candidate_word in zip(
            sketch_words[:, later, None], candidate_words[:, starts[0] : stops[-1]]
        ):
            hamming_distances += np.bitwise_count(query_word ^ candidate_word)
        close_indices = np.flatnonzero(
            hamming_distances
            <= np.maximum(thresholds[later, None], thresholds[earlier])
        )
        query_indices, offsets = np.divmod(close_indices, len(earlier))
        in_range = (starts[query_indices] <= starts[0] + offsets) & (
            starts[0] + offsets < stops[query_indices]
        )
        yield np.stack([later[query_indices[in_range]], earlier[offsets[in_range]]])


def verified(
    lines: pa.Array, lengths: np.ndarray, pairs: np.ndarray, rule: LineRule
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of the line index pairs within the edit limit, along with their edit distances."""
    max_lengths = lengths[pairs].max(axis=0)
    for chunk in split_by_weight(max_lengths, COMPARISON_BATCH_SIZE):
        line_indices, local_pairs = np.unique(pairs[:, chunk], return_inverse=True)
        limits = rule.limit(max_lengths[chunk])
        distances = Lines(lines.take(line_indices)).distances(*local_pairs, limits)
        yield pairs[:, chunk][:, distances <= limits], distances[distances <= limits]

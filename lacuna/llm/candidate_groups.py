"""Verify candidates against their full shingle sets, without materializing every pair in a bucket.

Only connected components are needed, so each task emits a spanning tree of its matches. A group that is too large
for one task is *oversized*, and is processed in three steps that never drop an edge that could merge two components:

1. Split it into blocks that share a few anchor members. This alone connects a group of near-duplicates.
2. Prune members with too few cross-component shingles, such as documents that only share boilerplate, since an edge
   between components can only use those shingles. Among the rest, a matching pair needs one *strong* member.
3. Compare members outside the group's largest component with their remaining candidates, in a grid of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.functions.columns import explode_records
from lacuna.llm.components import NODE, connected_components, find_component_roots
from lacuna.llm.min_max_hashing import MinMaxRule
from lacuna.llm.ragged import (
    from_bytes,
    offsets_to_row_indices,
    find_run_offsets,
    rebatch_by_key,
)
from lacuna.llm.shingles import overlaps, decode_shingle_sets
from lacuna.llm.tiles import find_oversized_groups
from lacuna.llm.words import text_chunks
from lacuna.operators.joins import Lookup
from lacuna.sources.tables import stage

BLOCK_BYTES = 16 << 20
ANCHORS = 16

_MEMBER_COLUMNS = ["node", "bands", "shingles"]


def find_verified_roots(
    candidates: DataFrame, rule: MinMaxRule, scratch: str
) -> DataFrame:
    """Return the ``root`` of each non-root ``node``, connecting pairs that share a band and meet the threshold.

    ``candidates`` is a materialized table of ``node``, ``groups``, ``bands`` and ``shingles``.
    """
    members = candidates.select(F.explode("groups").alias("group"), *_MEMBER_COLUMNS)
    oversized_groups = find_oversized_groups(
        members, "group", F.length("shingles"), rule.block_sets, BLOCK_BYTES
    )
    oversized_lookup = Lookup(stage(oversized_groups, within=scratch))
    edges = _verify_blocks(
        _build_anchored_blocks(oversized_lookup.attach_to(members, ["group"])),
        rule.threshold,
    )
    roots = connected_components(stage(edges, within=scratch), scratch)
    if oversized_lookup.table.isEmpty():
        return roots

    unresolved = stage(
        _find_unresolved_groups(
            oversized_lookup.attach_to(members, ["group"], "left_semi"), roots, scratch
        ),
        within=scratch,
    )
    if unresolved.isEmpty():
        return roots
    eligible_members = stage(
        _prune_members(unresolved, rule.threshold, scratch), within=scratch
    )
    edges = _verify_blocks(
        _grid_blocks(eligible_members, rule.block_sets, scratch), rule.threshold
    )
    return connected_components(
        stage(edges.union(roots.select("node", "root")), within=scratch), scratch
    )


def _build_anchored_blocks(members: DataFrame) -> DataFrame:
    """Assign one ``block`` per group, or per partition of an oversized group.

    About ``ANCHORS`` members of an oversized group are replicated to all of its blocks.
    """
    member_hash = F.xxhash64("group", "node")
    num_parts = F.coalesce("parts", F.lit(1))
    is_anchor = F.pmod(F.xxhash64(member_hash), "members") < ANCHORS
    part_ids = F.when(is_anchor, F.sequence(F.lit(0), num_parts - 1)).otherwise(
        F.array(F.pmod(member_hash, num_parts))
    )
    assigned = members.withColumn("part", F.explode(part_ids))
    return assigned.withColumns(
        {"block": F.xxhash64("group", "part"), "seeks": F.lit(True)}
    )


def _find_unresolved_groups(
    members: DataFrame, roots: DataFrame, scratch: str
) -> DataFrame:
    """Return the members of groups that still have multiple components, labeled with their ``component``.

    Members of each group's largest component are flagged as ``settled``.
    """
    with_roots = Lookup(roots).attach_to(members, ["node"])
    labeled = with_roots.withColumn("component", F.xxhash64(F.coalesce("root", "node")))
    sizes = labeled.groupBy("group", "component").count().groupBy("group")
    group_stats = sizes.agg(
        F.max_by("component", "count").alias("largest"),
        F.count("*").alias("components"),
    )
    unresolved = Lookup(
        stage(group_stats.filter("components > 1"), within=scratch)
    ).attach_to(labeled, ["group"], "inner")
    return unresolved.select(
        "group",
        *_MEMBER_COLUMNS,
        "component",
        (F.col("component") == F.col("largest")).alias("settled"),
    )


def _prune_members(members: DataFrame, threshold: Fraction, scratch: str) -> DataFrame:
    """Keep the members that share enough shingles with other components to possibly match one.

    A matching pair shares at least ``2t / (1 + t)`` of its smaller set. Members that share at least that fraction
    of their own set are flagged as ``strong``.
    """
    shingle_sets = members.select(
        F.xxhash64("group", "node").alias("owner"), "group", "component", "shingles"
    )
    shingles = shingle_sets.mapInArrow(
        _explode_shingles, "owner long, component long, shingle long"
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("crosses")
    )
    cross_component = Lookup(stage(shingle_flags.filter("crosses"), within=scratch))
    counts = (
        cross_component.attach_to(shingles, ["shingle"], "left_semi")
        .groupBy("owner")
        .agg(F.count("*").alias("shared"))
    )
    keyed_members = members.withColumn("owner", F.xxhash64("group", "node"))
    with_counts = Lookup(stage(counts, within=scratch)).attach_to(
        keyed_members, ["owner"], "inner"
    )
    shared = F.col("shared")
    scaled_size = (F.length("shingles") / 8).cast("long") * threshold.numerator
    is_strong = (
        shared * (threshold.denominator + threshold.numerator) >= 2 * scaled_size
    )
    return with_counts.filter(shared * threshold.denominator >= scaled_size).withColumn(
        "strong", is_strong
    )


def _grid_blocks(members: DataFrame, block_sets: int, scratch: str) -> DataFrame:
    """Build a grid of comparison blocks in which the members that are not ``settled`` form the probe side.

    ``strong`` probes are compared with all members, and other probes only with those both ``settled`` and ``strong``.
    """
    is_settled = F.col("settled")
    is_strong = F.col("strong")
    grids = [
        (~is_settled & is_strong, F.lit(True)),
        (~is_settled & ~is_strong, is_settled & is_strong),
    ]
    grid_sides = [
        {"grid": F.lit(grid_id), "seeks": F.lit(is_probe_side), "plays": condition}
        for grid_id, conditions in enumerate(grids)
        for is_probe_side, condition in zip((True, False), conditions)
    ]
    grid_members = members.select(
        "group", *_MEMBER_COLUMNS, explode_records(grid_sides)
    ).filter("plays")

    def count_partitions(side: Column) -> Column:
        block_fraction = F.greatest(
            F.lit(1 / block_sets), F.length("shingles") / BLOCK_BYTES
        )
        return F.ceil(2 * F.sum(F.when(side, block_fraction)))

    is_probe = F.col("seeks")
    shapes = grid_members.groupBy("group", "grid").agg(
        count_partitions(is_probe).alias("rows"),
        count_partitions(~is_probe).alias("columns"),
    )
    assigned = Lookup(stage(shapes.dropna(), within=scratch)).attach_to(
        grid_members, ["group", "grid"], "inner"
    )
    for axis, is_partitioned in (("row", is_probe), ("column", ~is_probe)):
        hashed_part = F.array(F.pmod(F.xxhash64("node"), f"{axis}s"))
        all_parts = F.sequence(F.lit(0), F.col(f"{axis}s") - 1)
        assigned = assigned.withColumn(
            axis, F.explode(F.when(is_partitioned, hashed_part).otherwise(all_parts))
        )
    return assigned.withColumn("block", F.xxhash64("group", "grid", "row", "column"))


def _verify_blocks(blocks: DataFrame, threshold: Fraction) -> DataFrame:
    """Return edges from each ``node`` to a smaller ``parent`` that it is connected to within a block."""
    sorted_blocks = (
        blocks.select("block", "seeks", *_MEMBER_COLUMNS)
        .repartition("block")
        .sortWithinPartitions("block", "node")
    )
    edges = sorted_blocks.mapInArrow(
        partial(_spanning_trees, threshold), f"node {NODE}, parent {NODE}"
    )
    return edges.filter(F.col("node") != F.col("parent"))


def _spanning_trees(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(text_chunks(batches, "shingles"), "block"):
        sets = decode_shingle_sets(batch)
        is_probe = batch["seeks"].to_numpy(zero_copy_only=False)
        bands = from_bytes(batch["bands"])[0].view(np.int64).reshape(len(batch), -1)
        parents = np.arange(len(batch))
        block_offsets = find_run_offsets(batch["block"].to_numpy()).tolist()
        for block in map(slice, block_offsets, block_offsets[1:]):
            adjacency = _build_adjacency_matrix(
                sets[block], bands[block], np.flatnonzero(is_probe[block]), threshold
            )
            parents[block] = block.start + find_component_roots(adjacency)
        yield pa.record_batch(
            {"node": batch["node"], "parent": batch["node"].take(parents)}
        )


def _build_adjacency_matrix(
    sets: list[np.ndarray],
    bands: np.ndarray,
    probe_indices: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Build a block's symmetric adjacency matrix from pairs that include a probe, share a band and meet the threshold."""
    is_candidate = np.zeros((len(sets), len(probe_indices)), bool)
    for band_keys in bands.T:
        is_candidate |= band_keys[:, None] == band_keys[probe_indices]
    intersection, union = overlaps(sets, probe_indices)
    adjacency = np.zeros((len(sets), len(sets)), bool)
    adjacency[:, probe_indices] = is_candidate & (
        intersection * threshold.denominator >= union * threshold.numerator
    )
    return adjacency | adjacency.T


def _explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per member and shingle. Shingles are XORed with the group id so groups are counted separately."""
    for batch in text_chunks(batches, "shingles"):
        data, offsets = from_bytes(batch["shingles"])
        exploded = batch.drop_columns("shingles").take(
            offsets_to_row_indices(offsets // 8)
        )
        yield exploded.drop_columns("group").append_column(
            "shingle", data.view(np.int64) ^ exploded["group"].to_numpy()
        )

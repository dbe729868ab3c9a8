"""Split Jaccard join regions that are too large for a single task.

A member is a row with ``region``, ``node``, ``copies`` (duplicate count), ``shingles`` and ``marks``. A set can belong
to many regions, so marks prevent double counting: two members that share a mark are accounted for elsewhere and are
not compared in this region.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lacuna.llm.ragged import lengths_to_offsets, to_lists
from lacuna.llm.shingles import decode_shingle_sets
from lacuna.llm.tiles import find_oversized_groups, tiled
from lacuna.llm.voronoi import (
    NUM_PIVOTS,
    ROUNDING_TOLERANCE,
    MAX_SPLIT_RATIO,
    distances_to_pivots,
    place,
)
from lacuna.operators.joins import Lookup
from lacuna.sources.tables import stage

REGION_BYTES = 16 << 20
MEMBER_COLUMNS = ["node", "copies", "shingles"]


@dataclass(frozen=True)
class RegionSplitter:
    """Splits regions over ``max_sets`` members or ``REGION_BYTES``, staging intermediate results in ``scratch``."""

    threshold: Fraction
    max_sets: int
    scratch: str

    def with_cores(self, sets: DataFrame, radius: Fraction) -> DataFrame:
        """Assign a ``core`` to each set within ``radius`` of a pivot in the largest of its ``regions``.

        By the triangle inequality, any two sets in a core are at most ``2 * radius`` apart, so joining a cluster of
        near duplicates takes only a few distance computations per set. Sets in no oversized region get a null core.
        """
        memberships = sets.withColumn("region", F.explode("regions"))
        oversized = self._large(memberships)
        if oversized.table.isEmpty():
            return sets.withColumn("core", F.lit(None).cast("long"))
        by_node = oversized.attach_to(
            memberships.select("node", "region"), ["region"], "inner"
        ).groupBy("node")
        largest_regions = by_node.agg(
            F.max(F.struct("members", "region", "parts")).alias("crowd")
        ).select("node", "crowd.*")
        largest_regions = self._stored(largest_regions)
        assignments = self._placed(largest_regions.attach_to(sets, ["node"], "inner"))
        core_pivot = F.array_position(
            F.transform(
                "distances",
                lambda distance: distance <= float(radius) - ROUNDING_TOLERANCE,
            ),
            True,
        )
        sets_with_cores = assignments.select(
            *sets.columns,
            F.when(core_pivot > 0, F.xxhash64(core_pivot, "region")).alias("core"),
        )
        return sets_with_cores.unionByName(
            largest_regions.attach_to(sets, ["node"], "left_anti"),
            allowMissingColumns=True,
        )

    def fitting(self, members: DataFrame) -> DataFrame:
        """Split oversized regions by pivots, breadth-first, until each fits in a task.

        A region that pivots cannot split effectively is tiled instead, skipping tiles whose members all share the
        region's most frequent mark.
        """
        completed = []
        while not (oversized := self._large(members)).table.isEmpty():
            completed.append(oversized.attach_to(members, ["region"], "left_anti"))
            assignments = self._placed(
                oversized.attach_to(members, ["region"], "inner")
            )
            evaluated = self._stored(_evaluate_split_strategies(assignments)).attach_to(
                assignments, ["region"]
            )

            pruning_spec = F.array_contains("marks", F.col("commonest")), F.col(
                "settled_share"
            )
            tiles = tiled(
                evaluated.where(~F.col("divides")), "region", "node", pruning_spec
            )
            same_part_mark = F.when(
                F.col("own_part") != F.col("other_part"), F.xxhash64("tile", "own_part")
            )
            completed.append(_reassign_region(tiles, F.col("tile"), same_part_mark))

            replicated = evaluated.where("divides").withColumn(
                "visit", F.explode("visits")
            )
            subregion = F.xxhash64("region", "visit")
            members = _reassign_region(
                replicated,
                subregion,
                F.when(F.col("visit") != F.col("home"), subregion),
            )
        return reduce(lambda acc, df: acc.unionByName(df), completed, members)

    def _large(self, members: DataFrame) -> Lookup:
        return self._stored(
            find_oversized_groups(
                members, "region", F.length("shingles"), self.max_sets, REGION_BYTES
            )
        )

    def _stored(self, df: DataFrame) -> Lookup:
        return Lookup(stage(df, within=self.scratch))

    def _placed(self, members: DataFrame) -> DataFrame:
        """Assign members to subregions around pivots sampled from their region.

        Adds ``distances`` (to each pivot), ``home`` (the primary subregion) and ``visits`` (all assigned subregions).
        """
        columns = members.columns
        threshold = self.threshold
        member_hash = F.xxhash64("node", "region")

        def assign_subregions(table: pa.Table) -> pa.Table:
            batch = pa.concat_batches(table.sort_by("pivot").to_batches())
            n_pivots = len(batch) - batch["pivot"].null_count
            distances = distances_to_pivots(
                decode_shingle_sets(batch), np.arange(n_pivots)
            )[n_pivots:]
            primary_regions, region_mask = place(distances, threshold)
            new_columns = {
                "distances": to_lists(
                    distances.ravel(), n_pivots * np.arange(len(primary_regions) + 1)
                ),
                "home": primary_regions,
                "visits": to_lists(
                    np.flatnonzero(region_mask) % n_pivots,
                    lengths_to_offsets(region_mask.sum(axis=1)),
                ),
            }
            return pa.table(
                {name: batch[name][n_pivots:] for name in columns} | new_columns
            ).cast(arrow_schema)

        pivots = members.groupBy(
            "region", "parts", F.pmod(member_hash, F.lit(NUM_PIVOTS)).alias("pivot")
        )
        pivots = pivots.agg(F.min_by("shingles", member_hash).alias("shingles"))
        pivots = pivots.withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        )
        combined = members.withColumn("part", F.pmod(member_hash, "parts")).unionByName(
            pivots, allowMissingColumns=True
        )
        new_fields = StructType.fromDDL(
            "distances array<double>, home long, visits array<long>"
        )
        schema = StructType([*members.schema.toNullable(), *new_fields])
        arrow_schema = to_arrow_schema(schema)
        return stage(
            combined.groupBy("region", "part").applyInArrow(assign_subregions, schema),
            within=self.scratch,
        )


def _evaluate_split_strategies(assignments: DataFrame) -> DataFrame:
    """Return each region's most frequent mark, its relative frequency, and whether pivots cost less than tiling."""

    def compute_frequencies(array_col: str) -> GroupedData:
        grouped = assignments.withColumn("item", F.explode(array_col)).groupBy(
            "region", "members", "item"
        )
        return grouped.agg((F.count("*") / F.col("members")).alias("share")).groupBy(
            "region"
        )

    split_costs = compute_frequencies("visits").agg(
        F.sum(F.col("share") ** 2).alias("work")
    )
    top_marks = compute_frequencies("marks").agg(
        F.max(F.struct("share", "item")).alias("mark")
    )
    top_mark_fraction = F.zeroifnull("mark.share")
    return split_costs.join(top_marks, "region", "left").select(
        "region",
        F.col("mark.item").alias("commonest"),
        top_mark_fraction.alias("settled_share"),
        (F.col("work") <= MAX_SPLIT_RATIO * (1 - top_mark_fraction**2)).alias(
            "divides"
        ),
    )


def _reassign_region(members: DataFrame, region: Column, mark: Column) -> DataFrame:
    """Assign members to a new region, appending ``mark`` to their marks unless it is null."""
    marks = F.array_compact(F.array_append("marks", mark))
    return members.select(region.alias("region"), *MEMBER_COLUMNS, marks.alias("marks"))

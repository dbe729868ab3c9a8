"""Merkle trees stored in a single table, with each node labelled by the interval of leaf ranks it covers.

Each node has a ``tree``, a ``level`` above the leaves, a half-open rank interval ``[lo, hi)`` and a ``digest``.
Relationships are derived from intervals rather than pointers: a node's ancestors are the nodes whose intervals contain
its own, and its siblings cover the rest of its parent's interval.

Levels are processed in tiers of a few at a time. Within a tier, a *bucket* is the subtree rooted at one of its
top-level nodes. Both construction and joins operate on these fixed-size buckets, regardless of tree size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.sources.tables import stage

_BUCKET_KEY = ["tree", "bucket"]


def hash_of(digests: Column) -> Column:
    """Concatenate an array of hexadecimal digests and return the SHA-256 of the result."""
    return F.sha2(F.array_join(digests, ""), 256)


def fold(leaf: Column, path: Column) -> Column:
    """Compute the root digest from a leaf digest and its :meth:`MerkleForest.with_paths` path; null for a null leaf."""
    root = F.aggregate(
        path,
        leaf,
        lambda acc, step: hash_of(F.concat(step["left"], F.array(acc), step["right"])),
    )
    return F.when(leaf.isNotNull(), root)


def sibling_digests(path: Column) -> Column:
    """Return all sibling digests in a path, ordered by level and then from left to right."""
    return F.flatten(
        F.transform(path, lambda step: F.concat(step["left"], step["right"]))
    )


@dataclass(frozen=True)
class MerkleForest:
    """The layout of trees with up to ``most_leaves`` leaves, where each node hashes ``fan_out`` consecutive children.

    The last node of a level may have as few as one child. A single-leaf tree has no internal nodes; the leaf is its
    root.
    """

    most_leaves: int
    fan_out: int
    tier_levels: int

    def grow(self, leaves: DataFrame, scratch_dir: str) -> DataFrame:
        """Build all internal nodes, including their ``children``.

        ``leaves`` must have the columns ``tree``, ``lo``, ``digest`` and ``size`` (the tree's leaf count).
        """
        tiers, base_nodes = [], leaves
        for base_level in self._bases():
            bucketed = self._in_buckets(
                base_nodes.filter(F.col("size") > self.fan_out**base_level), base_level
            )
            ordered_digests = F.sort_array(F.collect_list(F.struct("lo", "digest")))[
                "digest"
            ]
            buckets = bucketed.groupBy(*_BUCKET_KEY, "size").agg(
                ordered_digests.alias("digests")
            )
            tiers.append(stage(self._tier(buckets, base_level), within=scratch_dir))
            base_nodes = tiers[-1].filter(
                F.col("level") == base_level + self.tier_levels
            )
        return reduce(lambda acc, tier: acc.unionByName(tier), tiers)

    def with_paths(self, leaves: DataFrame, nodes: DataFrame) -> DataFrame:
        """Add a Merkle ``path`` (``left`` and ``right`` siblings per level) to distinct rows of ``tree`` and ``lo``.

        Tiers are processed top-down. Each tier's base nodes are joined to the ancestors in their bucket and inherit
        the rest of the path from the bucket's root, so a shared upper path is computed only once.
        """
        upper_paths = None
        for base_level in reversed(self._bases()):
            base_nodes = (
                nodes.filter(F.col("level") == base_level).select("tree", "lo")
                if base_level
                else leaves
            )
            paths = self._steps(
                self._in_buckets(base_nodes, base_level).repartition(*_BUCKET_KEY),
                nodes,
                base_level,
            )
            if upper_paths is not None:
                paths = paths.join(
                    upper_paths.hint("shuffle_hash"), _BUCKET_KEY, "left"
                )
                paths = paths.withColumn(
                    "path", F.concat("path", F.coalesce("above", F.array()))
                )
            rank = F.expr(f"lo div {self.fan_out**base_level}")
            upper_paths = paths.select(
                "tree", rank.alias("bucket"), F.col("path").alias("above")
            )
        return paths.select(*leaves.columns, "path")

    def _bases(self) -> range:
        """Return the base level of each tier, which is the level directly below it."""
        height = next(
            level for level in count(1) if self.fan_out**level >= self.most_leaves
        )
        return range(0, height, self.tier_levels)

    def _in_buckets(self, nodes: DataFrame, base_level: int) -> DataFrame:
        return nodes.withColumn(
            "bucket",
            F.expr(f"lo div {self.fan_out ** (base_level + self.tier_levels)}"),
        )

    def _runs(self, digests: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(digests), F.lit(self.fan_out))
        return F.transform(starts, lambda start: F.slice(digests, start, self.fan_out))

    def _tier(self, buckets: DataFrame, base_level: int) -> DataFrame:
        """Build the nodes of one tier from each bucket's base-level ``digests``."""

        def append_parent_level(levels: Column, _: Column) -> Column:
            return F.concat(
                levels,
                F.array(F.transform(self._runs(F.element_at(levels, -1)), hash_of)),
            )

        def build_child(digest: Column, position: Column) -> Column:
            lo = F.col("lo") + position * F.col("width")
            return F.struct(
                lo.alias("lo"),
                F.least(lo + F.col("width"), "size").alias("hi"),
                digest.alias("digest"),
            )

        initial_levels = F.array("digests").cast("array<array<string>>")
        levels = F.aggregate(
            F.array_repeat(F.lit(0), self.tier_levels - 1),
            initial_levels,
            append_parent_level,
        )
        widths = F.array(
            *(
                F.lit(self.fan_out ** (base_level + step)).cast("long")
                for step in range(self.tier_levels)
            )
        )
        child_levels = buckets.select(
            *_BUCKET_KEY, "size", F.posexplode(levels).alias("step", "digests")
        )
        child_levels = child_levels.withColumn("width", F.get(widths, "step")).filter(
            F.col("size") > F.col("width")
        )
        sibling_groups = child_levels.select(
            "*", F.posexplode(self._runs(F.col("digests"))).alias("index", "run")
        )
        first_rank = F.col("bucket") * self.fan_out ** (base_level + self.tier_levels)
        return sibling_groups.withColumn(
            "lo", first_rank + F.col("index") * F.col("width") * self.fan_out
        ).select(
            "tree",
            "size",
            (F.col("step") + base_level + 1).alias("level"),
            "lo",
            F.least(F.col("lo") + F.col("width") * self.fan_out, "size").alias("hi"),
            hash_of(F.col("run")).alias("digest"),
            F.transform("run", build_child).alias("children"),
        )

    def _steps(
        self, base_nodes: DataFrame, nodes: DataFrame, base_level: int
    ) -> DataFrame:
        """Compute the segment of each base node's ``path`` that lies within one tier."""
        tier = self._in_buckets(
            nodes.filter(
                F.col("level").between(base_level + 1, base_level + self.tier_levels)
            ),
            base_level,
        )
        ancestors = tier.select(
            *(F.col(name).alias(f"ancestor_{name}") for name in tier.columns)
        )
        lo = F.col("lo")
        children = F.col("ancestor_children")
        same_bucket = [F.col(name) == F.col(f"ancestor_{name}") for name in _BUCKET_KEY]
        joined = base_nodes.join(
            ancestors,
            [*same_bucket, F.col("ancestor_lo") <= lo, lo < F.col("ancestor_hi")],
            "left",
        )
        step = F.struct(
            F.col("ancestor_level").alias("level"),
            F.filter(children, lambda child: child["hi"] <= lo)["digest"].alias("left"),
            F.filter(children, lambda child: child["lo"] > lo)["digest"].alias("right"),
        )
        steps = F.sort_array(F.collect_list(F.when(children.isNotNull(), step)))
        return joined.groupBy(*base_nodes.columns).agg(steps.alias("path"))

"""Merkle manifest for a dataset: a root hash that commits to every row, plus an inclusion proof per row.

Each group (for example, a language) has its own tree with rows as leaves, so it can be distributed and verified
independently against its *subroot*. The subroots are the leaves of the *top tree*. All trees are built with
:mod:`.interval_trees`, using only built-in Spark functions. Texts are hashed map-side, so only digests are shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.functions.columns import column
from lacuna.llm.corpus import doc_id
from lacuna.llm.interval_trees import MerkleForest, fold
from lacuna.llm.outputs import require_empty_folder
from lacuna.operators.joins import Lookup
from lacuna.operators.slicing import with_row_id
from lacuna.sources.files import read_text, write_text
from lacuna.sources.tables import read_table, stage, write_table, write_tables
from lacuna.sources.workspace import scratch_folder

TOP_TREE_ID = -1

_SUMMARY_FILE = "manifest.json"


@dataclass(frozen=True)
class ManifestRule:
    """Manifest settings: the ``fields`` hashed into each leaf, the ``group`` column and the tree ``fan_out``.

    ``tier_levels`` only affects execution: tasks process subtrees of ``fan_out ** tier_levels`` nodes at a time.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    fan_out: int = 2
    tier_levels: int = 6

    def __post_init__(self) -> None:
        if not self.fields or self.fan_out < 2 or self.tier_levels < 1:
            raise ValueError(
                "A manifest needs a field, a fan_out of at least 2 and a positive tier_levels."
            )

    def leaf(self) -> Column:
        """Return the SHA-256 of the fields, each encoded as ``<UTF-8 byte length>:<value>``, or ``-`` if null."""
        values = [column(name).cast("string") for name in self.fields]
        encoded = [
            F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
            for value in values
        ]
        return F.sha2(F.concat(*encoded), 256)

    def forest(self, max_leaves: int) -> MerkleForest:
        return MerkleForest(max_leaves, self.fan_out, self.tier_levels)


@dataclass(frozen=True)
class Manifest:
    """A stored manifest: the ``leaves``, ``nodes`` and ``groups`` tables in a folder, and their ``root`` hash."""

    spark: SparkSession
    folder: str
    rule: ManifestRule
    root: str | None
    n_groups: int
    most_leaves: int

    @classmethod
    def build(
        cls, docs: DataFrame, folder: str, rule: ManifestRule = ManifestRule()
    ) -> Manifest:
        """Hash every row without truncation and write the manifest to an empty folder.

        Groups are sorted by their UTF-8 bytes and leaves by ``doc_id``, both with nulls first. Ties on id are broken
        by digest, and each duplicate row gets its own leaf. Null and empty values hash differently, and columns not
        listed in the rule are ignored. Empty input produces no leaves and a root of None.
        """
        spark = docs.sparkSession
        require_empty_folder(spark, folder)
        with scratch_folder(spark, "manifest") as scratch:
            materialize = partial(stage, within=scratch)
            hashed = materialize(
                _hash_rows(docs, rule, column(rule.group).cast("string").alias("group"))
            )
            group_sizes = materialize(
                hashed.groupBy("group").agg(F.count("*").alias("size"))
            )
            n_groups, max_leaves = group_sizes.agg(
                F.count("*"), F.zeroifnull(F.max("size"))
            ).first()
            groups = materialize(_with_rank(group_sizes, ["group"], "tree"))
            ranked = Lookup(groups).attach_to(
                _with_rank(hashed, ["doc_id", "digest", "tie"], "lo", ["group"]),
                ["group"],
            )
            leaves = write_table(
                ranked.select("tree", "size", "lo", "doc_id", "digest"),
                folder,
                "leaves",
            )

            nodes = rule.forest(max_leaves).grow(leaves, scratch)
            groups = materialize(
                groups.join(
                    _get_tree_roots(leaves, nodes).withColumnRenamed(
                        "digest", "subroot"
                    ),
                    "tree",
                )
            )
            subroots = _top_tree_leaves(groups).withColumn(
                "size", F.lit(n_groups).cast("long")
            )
            top_nodes = rule.forest(n_groups).grow(subroots, scratch)
            write_tables(
                spark, {"nodes": nodes.unionByName(top_nodes), "groups": groups}, folder
            )
            root = _get_tree_roots(subroots, top_nodes).agg(F.max("digest")).first()[0]
        summary = {
            "rule": asdict(rule),
            "root": root,
            "n_groups": n_groups,
            "most_leaves": max_leaves,
        }
        write_text(
            spark, f"{folder}/{_SUMMARY_FILE}", json.dumps(summary), replace=False
        )
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Manifest:
        """Load a manifest. The summary file is written last, so an incomplete manifest is treated as missing."""
        if (text := read_text(spark, f"{folder}/{_SUMMARY_FILE}")) is None:
            raise FileNotFoundError(f"There is no manifest in {folder}.")
        summary = json.loads(text)
        return cls(spark, folder, ManifestRule(**summary.pop("rule")), **summary)

    def proofs(self) -> DataFrame:
        """Return each leaf's proof: ``doc_id``, ``leaf``, ``subroot``, ``root`` and leaf-to-root sibling ``path``."""
        return self._with_proofs(
            self._table("leaves").select(
                "tree", "lo", "doc_id", F.col("digest").alias("leaf")
            )
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify rows against the :meth:`proofs` for their ids, adding ``folded_root`` and a ``verified`` flag.

        ``folded_root`` is the recomputed root. It is null for leaves with no matching input row and for rows missing
        from the manifest, which also have no proof. Both cases fail verification. Rows with the same id, including
        null, are matched to leaves in digest order.
        """
        leaves = self._table("leaves").select(
            "tree", "lo", "doc_id", F.col("digest").alias("leaf")
        )
        expected = _with_rank(leaves, ["leaf", "tree", "lo"], "turn", ["doc_id"])
        actual = _with_rank(
            stage(_hash_rows(docs, self.rule)), ["digest", "tie"], "turn", ["doc_id"]
        ).drop("tie")
        join_key = F.struct("doc_id", "turn")
        expected, actual = (
            df.withColumn("id", join_key).drop("doc_id", "turn")
            for df in (expected, actual)
        )
        joined = stage(
            expected.join(actual, "id", "full").select(
                "id.doc_id", "tree", "lo", "leaf", "digest"
            )
        )

        in_manifest = self._with_proofs(joined.filter(F.isnotnull("leaf")))
        recomputed = in_manifest.withColumn(
            "folded_root", fold(F.col("digest"), F.col("path"))
        ).drop("digest")
        result = recomputed.unionByName(
            joined.filter(F.isnull("leaf")).select("doc_id"), allowMissingColumns=True
        )
        return result.withColumn(
            "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
        )

    def _with_proofs(self, leaves: DataFrame) -> DataFrame:
        nodes = self._table("nodes")
        in_top_tree = F.col("tree") == TOP_TREE_ID
        top_paths = self.rule.forest(self.n_groups).with_paths(
            _top_tree_leaves(self._table("groups")), nodes.filter(in_top_tree)
        )
        top_lookup = Lookup(
            stage(
                top_paths.select("lo", "digest", "path").toDF(
                    "tree", "subroot", "upper_path"
                )
            )
        )
        joined = top_lookup.attach_to(
            self.rule.forest(self.most_leaves).with_paths(
                leaves, nodes.filter(~in_top_tree)
            ),
            ["tree"],
        )
        proof_cols = F.lit(self.root).cast("string").alias("root"), F.concat(
            "path", "upper_path"
        ).alias("path")
        return joined.select(*leaves.drop("tree", "lo").columns, "subroot", *proof_cols)

    def _table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)


def _hash_rows(docs: DataFrame, rule: ManifestRule, *extra_cols: Column) -> DataFrame:
    """Return each row's id and digest. Once materialized, ``tie`` lets heavily duplicated rows span slices."""
    return docs.select(
        doc_id(),
        rule.leaf().alias("digest"),
        F.monotonically_increasing_id().alias("tie"),
        *extra_cols,
    )


def _with_rank(
    df: DataFrame,
    order_by: Sequence[str],
    rank_col: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    return with_row_id(df, order_by, rank_col, partition_by).withColumn(
        rank_col, F.col(rank_col) - 1
    )


def _get_tree_roots(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each tree's root ``digest``, taken from the node spanning all its leaves or from its only leaf."""
    root_nodes = nodes.filter(F.col("hi") - F.col("lo") == F.col("size"))
    return root_nodes.select("tree", "digest").union(
        leaves.filter(F.col("size") == 1).select("tree", "digest")
    )


def _top_tree_leaves(groups: DataFrame) -> DataFrame:
    return groups.select(F.lit(TOP_TREE_ID).cast("long"), "tree", "subroot").toDF(
        "tree", "lo", "digest"
    )

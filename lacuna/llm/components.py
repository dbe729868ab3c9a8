"""Distributed connected components for graphs that may not fit on a single machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.llm.corpus import DOCUMENT_KEY
from lacuna.operators.joins import Lookup
from lacuna.sources.tables import stage

NODE = "struct<no_id: boolean, doc_id: long, text_hash: long>"


def document_node() -> Column:
    """Return the struct that identifies a document as a graph node. Nodes sort by id, nulls last."""
    return F.struct(F.isnull("doc_id"), *DOCUMENT_KEY).cast(NODE)


def connected_components(edges: DataFrame, scratch: str) -> DataFrame:
    """Return each node's ``root``, the smallest in its component, given edges from ``node`` to a smaller ``parent``.

    Roots themselves are omitted. Each iteration links a node's other parents to its smallest parent and points the
    node at that parent's smallest parent (pointer jumping), so even long chains shrink geometrically. Each iteration
    is materialized in ``scratch``.
    """
    while True:
        min_parents = Lookup(
            stage(
                edges.groupBy("node").agg(F.min("parent").alias("root")), within=scratch
            )
        )
        grandparents = min_parents.narrowed(lambda df: df.toDF("parent", "above"))
        joined = grandparents.attach_to(
            min_parents.attach_to(edges, ["node"]), ["parent"]
        )
        is_min_parent = F.col("parent") == F.col("root")
        if joined.filter(~is_min_parent | F.isnotnull("above")).isEmpty():
            return min_parents.table
        node = F.when(is_min_parent, F.col("node")).otherwise(F.col("parent"))
        parent = F.when(is_min_parent, F.coalesce("above", "parent")).otherwise(
            F.col("root")
        )
        edges = stage(
            joined.select(node.alias("node"), parent.alias("parent")).distinct(),
            within=scratch,
        )


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each row's connected component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        root = unvisited.argmax()
        frontier = np.array([root])
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots

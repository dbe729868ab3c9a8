"""Near-duplicate removal using locality-sensitive hashing (LSH) on min-max signatures.

Documents with identical shingle sets are collapsed first. Sets that share a :mod:`.min_max_hashing` bucket become
candidates, and only candidate texts are shuffled. :mod:`.candidate_groups` verifies candidate pairs on the full sets,
so there are no false positives, and the false negative probability is set by the rule's ``miss_chance``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.llm.candidate_groups import find_verified_roots
from lacuna.llm.components import document_node
from lacuna.llm.corpus import (
    DOCUMENT_KEY,
    join_with_prefilter,
    document_key,
    keep_first_occurrences,
    prepare_for_python,
    text_or_empty,
)
from lacuna.llm.min_max_hashing import MinMaxRule, band_keys
from lacuna.llm.ragged import to_bytes, to_lists
from lacuna.llm.shingles import SET_KEY, set_keys, shingle_sets
from lacuna.llm.words import text_chunks
from lacuna.operators.joins import Lookup
from lacuna.sources.tables import stage
from lacuna.sources.workspace import scratch_folder

_SKETCHES_SCHEMA = "doc_id long, text_hash long, set_hash long, set_check long, n_shingles long, bands array<long>"
_CANDIDATES_SCHEMA = (
    "doc_id long, text_hash long, groups array<long>, bands binary, shingles binary"
)


def min_max_groups(docs: DataFrame, rule: MinMaxRule = MinMaxRule()) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Texts are split on ASCII whitespace, with A to Z lowercased, and are never truncated.
    Returns one row per input row: ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` (the smallest id in the
    component, possibly the row's own) and ``is_first``, which flags the component's representative document.

    A text with fewer than ``width`` words forms a single shingle. A null text or one with no words matches nothing.
    Duplicate rows get the same result, rows that share only an id are distinguished by ``text_hash``, and null ids
    sort last. Other columns are ignored, and empty input returns no rows.
    """
    texts = prepare_for_python(docs.select(*document_key(), text_or_empty()))
    with scratch_folder(docs.sparkSession, "min-max") as scratch:
        materialize = partial(stage, within=scratch)
        sketches = materialize(
            texts.mapInArrow(partial(_compute_sketches, rule), _SKETCHES_SCHEMA)
        )
        classes = sketches.filter(F.col("n_shingles") > 0).groupBy(*SET_KEY)
        agg_exprs = (
            F.min(document_node()).alias("node"),
            F.count("*").alias("copies"),
            F.first("bands").alias("bands"),
        )
        classes = materialize(classes.agg(*agg_exprs))

        candidate_keys = classes.join(
            _build_candidate_groups(classes, scratch), "set_hash"
        ).select("node.doc_id", "node.text_hash", "groups")
        candidate_texts = join_with_prefilter(
            texts, materialize(candidate_keys), DOCUMENT_KEY, "inner"
        ).distinct()
        candidates = candidate_texts.mapInArrow(
            partial(_build_shingle_sets, rule), _CANDIDATES_SCHEMA
        ).withColumn("node", document_node())
        roots = find_verified_roots(
            materialize(candidates.drop(*DOCUMENT_KEY)), rule, scratch
        )

        duplicate_sets = classes.join(roots, "node", "left").filter(
            F.isnotnull("root") | (F.col("copies") > 1)
        )
        root_lookup = Lookup(
            materialize(
                duplicate_sets.select(
                    *SET_KEY, F.coalesce("root", "node").alias("root")
                )
            )
        )
        root = F.coalesce("root", document_node())
        component_cols = root["doc_id"].alias("component_id"), (
            root == document_node()
        ).alias("is_first")
        return stage(
            root_lookup.attach_to(sketches.drop("bands"), SET_KEY).select(
                *DOCUMENT_KEY, "n_shingles", *component_cols
            )
        )


def min_max_dedup(docs: DataFrame, rule: MinMaxRule = MinMaxRule()) -> DataFrame:
    """Keep one row, with all columns, per :func:`min_max_groups` component. Rows with no words are always kept."""
    return keep_first_occurrences(
        docs, min_max_groups(docs, rule).filter(F.col("n_shingles") > 0)
    )


def _compute_sketches(
    rule: MinMaxRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        values, offsets = shingle_sets(chunk["text"], rule.width)
        bands = to_lists(
            band_keys(values, offsets, rule).ravel(),
            rule.bands * np.arange(len(offsets)),
        )
        sketch_cols = set_keys(values, offsets) | {
            "n_shingles": np.diff(offsets),
            "bands": bands,
        }
        yield pa.record_batch(
            {name: chunk[name] for name in DOCUMENT_KEY} | sketch_cols
        )


def _build_shingle_sets(
    rule: MinMaxRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        values, offsets = shingle_sets(chunk["text"], rule.width)
        bands = to_bytes(
            band_keys(values, offsets, rule), rule.bands * np.arange(len(offsets))
        )
        with_bands = chunk.drop_columns("text").append_column("bands", bands)
        yield with_bands.append_column("shingles", to_bytes(values, offsets))


def _build_candidate_groups(classes: DataFrame, scratch: str) -> DataFrame:
    """Return the candidate ``groups`` for each ``set_hash`` that shares a bucket. Buckets are never split.

    Near duplicates share many buckets and should not be shuffled once per bucket. Each bucket therefore uses its
    smallest ``set_hash`` as its leader, and is assigned to the group of the smallest set in any of the leader's buckets.
    """
    postings = classes.select(F.explode("bands").alias("bucket"), "set_hash")
    buckets = postings.groupBy("bucket").agg(
        F.min("set_hash").alias("leader"), F.count("*").alias("members")
    )
    shared_buckets = stage(
        buckets.filter("members > 1").drop("members"), within=scratch
    )
    set_leaders = stage(
        join_with_prefilter(postings, shared_buckets, ["bucket"], "inner")
        .drop("bucket")
        .distinct(),
        within=scratch,
    )
    leader_groups = stage(
        set_leaders.groupBy("set_hash").min("leader").toDF("leader", "group"),
        within=scratch,
    )
    return (
        Lookup(leader_groups)
        .attach_to(set_leaders, ["leader"])
        .groupBy("set_hash")
        .agg(F.collect_set("group").alias("groups"))
    )

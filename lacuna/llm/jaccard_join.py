"""An exact Jaccard self-join of documents on word shingles, using recursive Voronoi partitioning.

Identical shingle sets are deduplicated before the join. The initial pivots are single shingles
(:mod:`.shingle_regions`), and only documents that share an initial region have their sets shuffled. Later pivots are
documents, with distance windows derived from the triangle inequality (:mod:`.voronoi`). Spark splits regions that are
too large for one task (:mod:`.large_regions`), and each task splits its regions further. Tasks emit link counts and
spanning trees, never the full list of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.llm.components import (
    NODE,
    connected_components,
    document_node,
    find_component_roots,
)
from lacuna.llm.corpus import (
    DOCUMENT_KEY,
    join_with_prefilter,
    doc_id,
    document_key,
    keep_first_occurrences,
    most_frequent,
    prepare_for_python,
    text_or_empty,
)
from lacuna.llm.large_regions import MEMBER_COLUMNS, RegionSplitter
from lacuna.llm.ragged import from_lists, find_run_offsets, to_bytes, rebatch_by_key
from lacuna.llm.shingle_regions import (
    count_shingle_collisions,
    assign_initial_regions,
    profile,
)
from lacuna.llm.shingles import (
    SET_KEY,
    intersection_sizes,
    shingle_sets,
    decode_shingle_sets,
)
from lacuna.llm.voronoi import find_similar_pairs
from lacuna.llm.words import text_chunks
from lacuna.operators.joins import Lookup, join_lookup
from lacuna.sources.tables import stage
from lacuna.sources.workspace import scratch_folder


@dataclass(frozen=True)
class JaccardRule:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``similarity``.

    ``region_sets`` caps the number of sets that one task joins at once. ``common_shingles`` caps the number of frequent
    shingles sent to every task to be deprioritized as pivots. Both affect only the execution plan, not the result.
    """

    width: int = 5
    similarity: float = 0.8
    region_sets: int = 1024
    common_shingles: int = 1 << 20

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "width must be positive, and similarity above 0 and at most 1."
            )

    @property
    def threshold(self) -> Fraction:
        """The similarity as an exact fraction, so that pairs exactly at the threshold are linked."""
        return Fraction(self.similarity).limit_denominator(1_000_000)


def near_duplicate_groups(
    docs: DataFrame, rule: JaccardRule = JaccardRule(), count_links: bool = True
) -> DataFrame:
    """Link all documents that meet the similarity threshold, and group them into connected components.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. Returns one row per input row: ``doc_id``,
    ``text_hash``, ``n_shingles``, ``component_id`` (the smallest id in its component), ``is_first`` (whether it is the
    component's root), ``linked`` and ``n_links`` (the number of links to other rows). If ``count_links`` is false,
    ``n_links`` is omitted, and sets that link to the same pivot are never compared with each other.

    A text with fewer than ``width`` words forms one shingle. A text that is null or has no words is never linked.
    Long texts are not truncated. Duplicate rows are linked like any other copies. Null ids sort last, and empty
    input returns no rows.
    """
    texts = prepare_for_python(docs.select(*document_key(), text_or_empty()))
    with scratch_folder(docs.sparkSession, "jaccard") as scratch_dir:
        materialize = partial(stage, within=scratch_dir)
        common_shingles = most_frequent(
            materialize(count_shingle_collisions(texts, rule.width)),
            "meetings",
            rule.common_shingles,
        )
        profiles = materialize(
            profile(texts, rule.width, rule.threshold, common_shingles)
        )
        classes = profiles.filter(F.col("n_shingles") > 0).groupBy(*SET_KEY)
        classes = classes.agg(
            F.min(document_node()).alias("node"), F.count("*").alias("copies")
        )
        classes = classes.join(
            assign_initial_regions(profiles, rule.threshold), "set_hash", "left"
        )
        classes = materialize(
            classes.filter(F.isnotnull("regions") | (F.col("copies") > 1))
        )

        edges = materialize(
            _find_links(
                materialize(_build_shingle_sets(texts, classes, rule.width)),
                rule,
                count_links,
                scratch_dir,
            )
        )
        roots = connected_components(
            edges.filter("node != parent").select("node", "parent"), scratch_dir
        )
        link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        class_results = classes.join(link_counts, "node", "left").join(
            roots, "node", "left"
        )
        n_links = F.zeroifnull("links") + F.col("copies") - 1
        class_results = materialize(
            class_results.select(
                *SET_KEY,
                F.coalesce("root", "node").alias("root"),
                n_links.alias("n_links"),
            )
        )

        doc_results = Lookup(class_results).attach_to(profiles, SET_KEY)
        root = F.coalesce("root", document_node())
        groups = doc_results.select(
            *DOCUMENT_KEY,
            "n_shingles",
            root["doc_id"].alias("component_id"),
            (root == document_node()).alias("is_first"),
            (F.zeroifnull("n_links") > 0).alias("linked"),
            F.zeroifnull("n_links").alias("n_links"),
        )
        return stage(groups if count_links else groups.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame, rule: JaccardRule = JaccardRule()
) -> DataFrame:
    """Keep the row with the smallest id in each of the :func:`near_duplicate_groups`, preserving all columns."""
    return keep_first_occurrences(
        docs, near_duplicate_groups(docs, rule, count_links=False).filter("linked")
    )


def deduplicate_by_groups(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate by id, using :func:`near_duplicate_groups` computed on an earlier snapshot of the corpus.

    Keeps the smallest id still present in each group. Ids that are null, missing from ``groups`` or were shared by
    different texts are excluded from deduplication, and their rows are kept.
    """
    members = groups.groupBy("doc_id").agg(
        F.min("component_id").alias("component_id"),
        (F.bool_and("linked") & (F.min("text_hash") == F.max("text_hash"))).alias(
            "decides"
        ),
    )
    remaining = stage(
        members.filter("decides").join(docs.select(doc_id()).distinct(), "doc_id")
    )
    min_ids = remaining.groupBy("component_id").agg(F.min("doc_id").alias("smallest"))
    duplicate_ids = (
        join_lookup(remaining, min_ids, ["component_id"])
        .filter(F.col("doc_id") > F.col("smallest"))
        .select("doc_id")
    )
    keyed_docs = docs.select(doc_id(), F.struct("*").alias("row"))
    return join_with_prefilter(
        keyed_docs, stage(duplicate_ids), ["doc_id"], "left_anti"
    ).select("row.*")


def _build_shingle_sets(texts: DataFrame, classes: DataFrame, width: int) -> DataFrame:
    """Compute ``shingles`` for each equivalence class of identical sets that has at least one initial region."""

    def add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            yield chunk.drop_columns("text").append_column(
                "shingles", to_bytes(*shingle_sets(chunk["text"], width))
            )

    candidates = classes.dropna(subset="regions").select(
        "node.doc_id", "node.text_hash", "copies", "regions"
    )
    candidate_texts = join_with_prefilter(
        texts, candidates, DOCUMENT_KEY, "inner"
    ).distinct()
    schema = (
        "doc_id long, text_hash long, copies long, regions array<long>, shingles binary"
    )
    return (
        candidate_texts.mapInArrow(add_shingles, schema)
        .withColumn("node", document_node())
        .select(*MEMBER_COLUMNS, "regions")
    )


def _find_links(
    sets: DataFrame, rule: JaccardRule, count_links: bool, scratch_dir: str
) -> DataFrame:
    """Return rows of a ``node``, a ``parent`` (<= ``node``) in the same component, and a partial ``links`` count."""
    splitter = RegionSplitter(rule.threshold, rule.region_sets, scratch_dir)
    max_distance = 1 - rule.threshold
    sets = splitter.with_cores(sets, max_distance / 2 if count_links else max_distance)
    core_sets = sets.filter(F.isnotnull("core"))
    core_stats = core_sets.groupBy("core").agg(
        F.min("node").alias("parent"), F.sum("copies").alias("rows")
    )
    core_members = Lookup(stage(core_stats, within=scratch_dir)).attach_to(
        core_sets, ["core"], "inner"
    )

    exploded = sets.select("*", F.posexplode("regions").alias("earlier", "region"))
    marks = F.array_compact(
        F.array_append(F.slice("regions", 1, F.col("earlier")), F.col("core"))
    )
    members = splitter.fitting(
        exploded.select("region", *MEMBER_COLUMNS, marks.alias("marks"))
    )
    sorted_members = members.repartition("region").sortWithinPartitions(
        "region", "node"
    )
    edges = sorted_members.mapInArrow(
        partial(_join_regions, rule.threshold),
        f"node {NODE}, parent {NODE}, links long",
    )
    return edges.union(
        core_members.select("node", "parent", F.col("rows") - F.col("copies"))
    )


def _join_regions(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Self-join each region, yielding each linked member's link count and component root within that region."""
    for batch in rebatch_by_key(text_chunks(batches, "shingles"), "region"):
        sets = decode_shingle_sets(batch)
        copies = batch["copies"].to_numpy()
        marks, mark_offsets = from_lists(batch["marks"])
        marks = np.split(marks, mark_offsets[1:-1])
        link_counts = np.zeros(len(batch), np.int64)
        parents = np.arange(len(batch))
        region_offsets = find_run_offsets(batch["region"].to_numpy()).tolist()
        for start, stop in zip(region_offsets, region_offsets[1:]):
            candidate_mask = (
                intersection_sizes(marks[start:stop], np.arange(stop - start)) == 0
            )
            np.fill_diagonal(candidate_mask, False)
            adjacency = find_similar_pairs(sets[start:stop], candidate_mask, threshold)
            link_counts[start:stop], parents[start:stop] = adjacency @ copies[
                start:stop
            ], start + find_component_roots(adjacency)
        edges = pa.record_batch(
            {
                "node": batch["node"],
                "parent": batch["node"].take(parents),
                "links": link_counts,
            }
        )
        yield edges.filter(link_counts > 0)

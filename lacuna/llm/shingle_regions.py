"""First level of the Jaccard similarity join: partition shingle sets into regions, using shingles as pivots.

Documents make poor pivots for partitioning a corpus, because all unrelated documents are at distance 1 from them.
Instead, every shingle is a pivot. A set is equidistant from all of its own shingles, so a global order breaks ties.
A set must drop ``i`` of its ``n`` shingles, a distance of ``i / n``, before the next one becomes its nearest pivot,
so it is only replicated to its first few regions. This is standard prefix filtering, which has no false negatives
under any order. Rare shingles sort first, so almost every region contains a single document and is pruned.

In a large corpus even rare shingles collide by chance, so the prefix is slightly longer than required. Matching sets
then share one more region per extra prefix position, and sets with fewer shared regions are pruned as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.llm.corpus import DOCUMENT_KEY
from lacuna.llm.ragged import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    find_run_offsets,
    to_lists,
    with_run_first_rows,
)
from lacuna.llm.shingles import SET_KEY, set_keys, shingle_sets
from lacuna.llm.words import text_chunks

SHINGLE_COUNT_CHUNK_BYTES = 4 << 20
MIN_SPARE_PLACES, SHINGLES_PER_SPARE_PLACE = 2, 32

_PROFILE_SCHEMA = (
    "doc_id long, text_hash long, set_hash long, set_check long, n_shingles long, "
    "pivots array<long>, regions array<long>"
)


def profile(
    texts: DataFrame, width: int, threshold: Fraction, common: pa.Table
) -> DataFrame:
    """Compute the 128-bit fingerprint, size and prefix of each row's shingle set.

    Prefix shingles found in ``common`` are mapped directly to ``regions``. The rest are returned as ``pivots``.
    """
    columns = (common[name].to_numpy() for name in ("shingle", "meetings", "region"))
    return texts.mapInArrow(
        partial(_build_profiles, width, threshold, *columns), _PROFILE_SCHEMA
    )


def count_shingle_collisions(texts: DataFrame, width: int) -> DataFrame:
    """Count the pairs of distinct texts that share each ``shingle`` within a chunk, and assign it a ``region``.

    The count, ``meetings``, is quadratic in the shingle's frequency. The long tail of rare shingles is never shuffled.
    The region id is the hash of one text containing the shingle, so shingles from the same passage share a region.
    """
    chunk_counts = texts.mapInArrow(
        partial(_count_chunk_collisions, width),
        "shingle long, meetings long, region long",
    )
    return chunk_counts.groupBy("shingle").agg(
        F.sum("meetings").alias("meetings"), F.min("region").alias("region")
    )


def assign_initial_regions(profiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the sorted ``regions`` of each ``set_hash`` that shares enough regions with other sets.

    Each pivot's posting list is split wherever adjacent set sizes are too far apart to meet the threshold. Each
    segment uses its first member's hash as its region id, which merges the many regions shared by near-duplicates.
    """
    sets = profiles.select(*SET_KEY, "n_shingles", "pivots", "regions").distinct()
    postings = sets.select(
        F.explode("pivots").alias("pivot"), "n_shingles", "set_hash"
    ).repartition("pivot")
    rare_memberships = postings.sortWithinPartitions(postings.columns).mapInArrow(
        partial(_assign_region_memberships, threshold),
        "n_shingles long, set_hash long, region long",
    )
    memberships = rare_memberships.union(
        profiles.select("n_shingles", "set_hash", F.explode("regions"))
    )
    min_match_size = F.expr(
        f"min(n_shingles) * {threshold.numerator} div {threshold.denominator}"
    )
    prefix_extension = MIN_SPARE_PLACES + F.floor(
        min_match_size / SHINGLES_PER_SPARE_PLACE
    )
    regions_by_set = memberships.groupBy("set_hash").agg(
        F.sort_array(F.collect_set("region")).alias("regions"),
        (F.count("*") >= F.least(prefix_extension + 1, min_match_size)).alias("enough"),
    )
    return regions_by_set.where("enough").drop("enough")


def _count_chunk_collisions(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches, limit=SHINGLE_COUNT_CHUNK_BYTES):
        text_hashes, unique_rows = np.unique(
            batch["text_hash"].to_numpy(), return_index=True
        )
        sets = [
            shingle_sets(chunk["text"], width)
            for chunk in text_chunks([batch.take(unique_rows)])
        ]
        shingles = np.concatenate([values for values, _ in sets])
        postings = np.repeat(
            text_hashes, np.concatenate([np.diff(offsets) for _, offsets in sets])
        )
        order = np.argsort(shingles)
        runs = find_run_offsets(shingles[order])
        shared = np.flatnonzero(np.diff(runs) > 1)
        counts = np.diff(runs)[shared]
        regions = np.minimum.reduceat(
            postings[order[concat_ranges(runs[shared], counts)]],
            lengths_to_offsets(counts)[:-1],
        )
        columns = {
            "shingle": shingles[order[runs[shared]]],
            "meetings": counts * (counts - 1) // 2,
            "region": regions,
        }
        yield pa.record_batch(columns)


def _build_profiles(
    width: int,
    threshold: Fraction,
    common: np.ndarray,
    meetings: np.ndarray,
    regions: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    common_index = pd.Index(common)
    frequency_buckets = np.append(np.frexp(meetings)[1], 0)
    for chunk in text_chunks(batches):
        shingles, offsets = shingle_sets(chunk["text"], width)
        sizes = np.diff(offsets)
        positions = common_index.get_indexer(shingles)
        rare_first = np.argsort(
            64 * offsets_to_row_indices(offsets) + frequency_buckets[positions],
            kind="stable",
        )
        max_unmatched = sizes * (1 - threshold).numerator // (1 - threshold).denominator
        prefix_sizes = np.minimum(
            max_unmatched + 1 + MIN_SPARE_PLACES + sizes // SHINGLES_PER_SPARE_PLACE,
            sizes,
        )
        prefix = rare_first[concat_ranges(offsets[:-1], prefix_sizes)]
        prefix_offsets = lengths_to_offsets(prefix_sizes)
        rare = np.flatnonzero(positions[prefix] < 0)
        frequent = np.flatnonzero(positions[prefix] >= 0)
        profile_columns = set_keys(shingles, offsets) | {
            "n_shingles": sizes,
            "pivots": to_lists(
                shingles[prefix[rare]], np.searchsorted(rare, prefix_offsets)
            ),
            "regions": to_lists(
                regions[positions[prefix[frequent]]],
                np.searchsorted(frequent, prefix_offsets),
            ),
        }
        yield pa.record_batch(
            {name: chunk[name] for name in DOCUMENT_KEY} | profile_columns
        )


def _assign_region_memberships(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def is_region_boundary(
        rows: pa.RecordBatch, next_rows: pa.RecordBatch
    ) -> np.ndarray:
        sizes = rows["n_shingles"].to_numpy()
        next_sizes = next_rows["n_shingles"].to_numpy()
        fails_size_filter = (
            sizes * threshold.denominator < next_sizes * threshold.numerator
        )
        return fails_size_filter | (
            rows["pivot"].to_numpy() != next_rows["pivot"].to_numpy()
        )

    for rows, first_rows in with_run_first_rows(batches, is_region_boundary):
        regions = first_rows["set_hash"].to_numpy()
        tail_indices = np.flatnonzero(rows["set_hash"].to_numpy() != regions)
        tail_starts = tail_indices[
            find_run_offsets(
                rows["pivot"].to_numpy()[tail_indices], regions[tail_indices]
            )[:-1]
        ]
        members = pa.concat_batches(
            [rows.take(tail_indices), first_rows.take(tail_starts)]
        ).drop_columns("pivot")
        yield members.append_column(
            "region", regions[np.append(tail_indices, tail_starts)]
        )

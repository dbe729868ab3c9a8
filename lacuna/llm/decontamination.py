"""Detect benchmark contamination in a corpus using spaced seeds (Ma, Tromp and Li, 2002).

A seed hashes the words at a mask's 1 positions and ignores those at its 0 positions, so it tolerates substitutions
that would break a plain n-gram. Corpus seeds are joined with benchmark seeds, and the words around each hit are then
compared. A Bloom filter of bounded size removes almost all corpus seeds before that join.

Many items and documents may share a prompt, so hits are never compared pairwise. Instead, each distinct window around
a hit is hashed once per combination of omitted words, and those *variants* are the join keys. The items that share a
variant form a *class*, which is stored once. Cost therefore scales with documents plus items, not with their product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lacuna.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    prepare_for_python,
    text_or_empty,
    join_document_results,
)
from lacuna.llm.ragged import from_bytes, pad_rows, to_bytes
from lacuna.llm.words import Words, split_alphanumeric, hash_windows, mix64, text_chunks
from lacuna.operators.joins import Lookup, join_null_safe
from lacuna.sources.tables import stage
from lacuna.sources.workspace import scratch_folder

FILTER_BITS_PER_SEED = 128
MAX_FILTER_BITS = 1 << 28

_FILTER_SHIFTS = (0, 18, 36)
_BENCHMARK_SEEDS_SCHEMA = (
    "item_id long, size long, mask long, position long, seed long, context binary"
)
_CORPUS_SEEDS_SCHEMA = (
    "doc_id long, text_hash long, position long, seed long, context binary"
)


def _mask_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` consecutive words of an item, with at most ``substitutions`` of them replaced.

    Shorter items must match in full. Those with at least ``tolerant_item_words`` words allow at most one substitution
    and also use the lower-weight ``short_masks``; the rest must match exactly. Masks that could miss an overlap are
    rejected. All items are checked by default; raise ``min_item_words`` if the shortest ones are common phrases.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1101111", "110100111")
    min_item_words: int = 1
    tolerant_item_words: int = 8
    short_masks: tuple[str, ...] = ("111011",)

    def __post_init__(self) -> None:
        if not all(
            mask[0] == mask[-1] == "1" and len(mask) <= self.window
            for mask, _, _ in self.seed_masks
        ):
            raise ValueError("A mask must begin and end with 1 and fit the window.")
        for size in range(1, self.window + 1):
            masks = [
                mask
                for mask, min_words, max_words in self.seed_masks
                if min_words <= size <= max_words
            ]
            placements = [
                {start + i for i in _mask_positions(mask)}
                for mask in masks
                for start in range(size - len(mask) + 1)
            ]
            for replaced in combinations(range(size), int(self.allowed(size))):
                if not any(positions.isdisjoint(replaced) for positions in placements):
                    raise ValueError(
                        f"The masks miss an overlap whose words {replaced} of {size} are replaced."
                    )

    @property
    def seed_masks(self) -> list[tuple[str, int, int]]:
        """Each mask with the minimum and maximum overlap length it covers. The shortest overlaps are hashed in full."""
        min_fuzzy_words = min(self.tolerant_item_words, self.window)
        return [
            *((mask, min_fuzzy_words, self.window) for mask in self.masks),
            *(
                (mask, min_fuzzy_words, self.window - 1)
                for mask in self.short_masks
                if min_fuzzy_words < self.window
            ),
            *(("1" * size, size, size) for size in range(1, min_fuzzy_words)),
        ]

    def allowed(self, num_words: np.ndarray | int) -> np.ndarray:
        """Return the number of substitutions allowed in an overlap of ``num_words`` words."""
        short_item_limit = min(self.substitutions, 1) * (
            num_words >= self.tolerant_item_words
        )
        return np.where(num_words == self.window, self.substitutions, short_item_limit)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Check each document's full text against a benchmark of ``item_id`` and ``text``, ignoring case and punctuation.

    Returns one row per input row: its ``doc_id`` and ``text_hash``, ``n_words``, ``contaminated``, the sorted
    ``item_ids``, the merged ``spans`` as word positions (``start`` zero-based, ``end`` exclusive) and ``overlap_words``.

    Null and empty texts never match, on either side. An item with a null id counts as contamination but is omitted
    from ``item_ids``. Duplicate rows get the same result, and an empty benchmark flags no documents.
    """
    with scratch_folder(docs.sparkSession, "overlaps") as scratch:
        word_counts, overlaps, variants = _search(docs, benchmark, rule, scratch)
        classes = stage(variants.select("class", "item_ids").distinct(), within=scratch)
        doc_overlaps = stage(
            _aggregate_by_document(stage(overlaps, within=scratch), classes),
            within=scratch,
        )
        result_cols = [
            F.isnotnull("spans").alias("contaminated"),
            *(
                F.coalesce(name, F.array()).alias(name)
                for name in ("item_ids", "spans")
            ),
            F.zeroifnull("overlap_words").alias("overlap_words"),
        ]
        return stage(
            Lookup(doc_overlaps)
            .attach_to(word_counts, DOCUMENT_KEY)
            .select(*word_counts.columns, *result_cols)
        )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the documents that :func:`find_overlaps` flags as contaminated, preserving all columns."""
    with scratch_folder(docs.sparkSession, "overlaps") as scratch:
        _, overlaps, _ = _search(docs, benchmark, rule, scratch)
        contaminated = stage(overlaps.select(DOCUMENT_KEY).distinct())
    return join_document_results(docs, contaminated, "left_anti").select("row.*")


def _search(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule, scratch: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's ``n_words``, the matching windows with their ``classes``, and each class's ``item_ids``."""
    materialize = partial(stage, within=scratch)
    texts = prepare_for_python(docs.select(*document_key(), text_or_empty()))
    items = benchmark.select(F.col("item_id").cast("long"), text_or_empty())
    item_seeds = materialize(
        items.mapInArrow(partial(_benchmark_seeds, rule), _BENCHMARK_SEEDS_SCHEMA)
    )
    masks, sizes = map(
        sorted, item_seeds.agg(F.collect_set("mask"), F.collect_set("size")).first()
    )
    scanned = materialize(
        texts.mapInArrow(
            partial(_corpus_seeds, rule, masks, _build_bloom_filter(item_seeds)),
            _CORPUS_SEEDS_SCHEMA,
        )
    )
    doc_seeds = scanned.filter(F.isnotnull("seed"))
    shared_seeds = Lookup(
        materialize(
            doc_seeds.select("seed")
            .distinct()
            .join(item_seeds.select("seed").distinct(), "seed")
        )
    )

    def build_windows(seeds: DataFrame, owner: Sequence[str]) -> DataFrame:
        schema = (
            "".join(f"{name} long, " for name in (*owner, "start", "end"))
            + "words binary"
        )
        return shared_seeds.attach_to(seeds, ["seed"], "left_semi").mapInArrow(
            partial(_extract_windows, rule, sizes, owner), schema
        )

    def build_variants(windows: DataFrame, id_col: str) -> DataFrame:
        distinct = windows.select(F.col(id_col).alias("name"), "words").distinct()
        return distinct.mapInArrow(
            partial(_hash_window_variants, rule), "name long, variant long"
        ).withColumnRenamed("name", id_col)

    items_by_variant = build_variants(
        build_windows(item_seeds, ["item_id"]), "item_id"
    ).groupBy("variant")
    variant_items = items_by_variant.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    variants = materialize(variant_items.withColumn("class", F.xxhash64("item_ids")))
    windows = materialize(
        build_windows(doc_seeds, DOCUMENT_KEY).withColumn("window", F.xxhash64("words"))
    )
    verified = Lookup(variants.drop("item_ids")).attach_to(
        build_variants(windows, "window"), ["variant"], "inner"
    )
    window_classes = Lookup(
        materialize(
            verified.groupBy("window").agg(F.collect_set("class").alias("classes"))
        )
    )
    word_counts = scanned.filter(F.isnull("seed")).select(
        *DOCUMENT_KEY, F.col("position").alias("n_words")
    )
    return (
        word_counts,
        window_classes.attach_to(windows, ["window"], "inner").drop("window", "words"),
        variants,
    )


def _extract_seeds(
    words: Words,
    rule: OverlapRule,
    masks: Sequence[int],
    select_indices: Callable[[np.ndarray], np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]]:
    """For each mask, yield the selected seeds' row indices, positions, hashes and zero-padded context words."""
    radius = rule.window - 1
    hashes, starts = pad_rows(words.hashes() | 1, words.bounds, radius)
    for mask_id in masks:
        mask = rule.seed_masks[mask_id][0]
        seeds = hash_windows(
            hashes, _mask_positions(mask), len(hashes) - radius
        ) + np.uint64(mask_id)
        indices = select_indices(seeds)
        indices = indices[
            (hashes[indices] != 0) & (hashes[indices + len(mask) - 1] != 0)
        ]
        row_indices = np.searchsorted(starts, indices, side="right") - 1
        context_hashes = hashes.astype(np.uint32)[
            indices[:, None] + np.arange(-radius, radius + 1)
        ]
        context = to_bytes(
            context_hashes, context_hashes.shape[1] * np.arange(len(indices) + 1)
        )
        yield row_indices, indices - starts[row_indices], seeds[indices].view(
            np.int64
        ), context


def _benchmark_seeds(
    rule: OverlapRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        words = split_alphanumeric(chunk["text"])
        masks = range(len(rule.seed_masks))
        seeds_by_mask = _extract_seeds(
            words, rule, masks, lambda seeds: np.arange(len(seeds))
        )
        for mask_id, (row_indices, positions, seeds, context) in enumerate(
            seeds_by_mask
        ):
            lengths, (_, min_words, max_words) = (
                np.diff(words.bounds)[row_indices],
                rule.seed_masks[mask_id],
            )
            sizes = np.minimum(lengths, rule.window)
            is_eligible = (lengths >= max(min_words, rule.min_item_words)) & (
                sizes <= max_words
            )
            item_cols = {
                "item_id": chunk["item_id"].take(row_indices),
                "size": sizes,
                "mask": np.full_like(sizes, mask_id),
            }
            yield pa.record_batch(
                item_cols | {"position": positions, "seed": seeds, "context": context}
            ).filter(is_eligible)


def _corpus_seeds(
    rule: OverlapRule,
    masks: Sequence[int],
    bloom: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the seeds that pass the Bloom filter, plus one null-seed row per text whose position is its word count."""
    for chunk in text_chunks(batches):
        words = split_alphanumeric(chunk["text"])
        num_rows = len(chunk)
        end_markers = (
            np.arange(num_rows),
            np.diff(words.bounds),
            pa.nulls(num_rows, pa.int64()),
            pa.nulls(num_rows, pa.binary()),
        )
        for row_indices, *columns in [
            end_markers,
            *_extract_seeds(words, rule, masks, partial(_probe_bloom_filter, bloom)),
        ]:
            keys = chunk.select(DOCUMENT_KEY).take(row_indices).columns
            yield pa.record_batch(
                [*keys, *columns], [*DOCUMENT_KEY, "position", "seed", "context"]
            )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build the Bloom filter as a byte array. Bits are set in Spark, so only the filter is collected to the driver."""
    num_bits = min(
        64 << (seeds.count() * FILTER_BITS_PER_SEED // 64).bit_length(), MAX_FILTER_BITS
    )
    probes = [
        F.shiftrightunsigned("seed", shift).bitwiseAND(num_bits - 1)
        for shift in _FILTER_SHIFTS
    ]
    bits = seeds.select(F.explode(F.array(*probes)).alias("bit"))
    blocks = (
        bits.groupBy(F.shiftright("bit", 6))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    bloom = np.zeros(num_bits // 64, "<i8")
    bloom[blocks[0].to_numpy()] = blocks[1].to_numpy()
    return bloom.view(np.uint8)


def _probe_bloom_filter(bloom: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    indices = np.arange(len(seeds))
    for shift in _FILTER_SHIFTS:
        bit = (seeds >> shift).view(np.int64) & (8 * len(bloom) - 1)
        hits = np.flatnonzero((bloom[bit >> 3] >> (bit.astype(np.uint8) & 7)) & 1)
        indices, seeds = indices[hits], seeds[hits]
    return indices


def _extract_windows(
    rule: OverlapRule,
    sizes: Sequence[int],
    owner: Sequence[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the windows of each size that contain a hit, deduplicated per batch. Items only use their own size."""
    for hits in filter(len, batches):
        context = from_bytes(hits["context"])[0].view(np.uint32).reshape(len(hits), -1)
        for size in sizes:
            windows = sliding_window_view(
                context[:, rule.window - size : rule.window + size - 1], size, axis=1
            )
            size_matches = (
                hits["size"].to_numpy()[:, None] == size
                if "size" in hits.column_names
                else True
            )
            hit_indices, shift = np.nonzero(windows.all(axis=2) & size_matches)
            end = hits["position"].to_numpy()[hit_indices] + shift + 1
            words = to_bytes(
                windows[hit_indices, shift], size * np.arange(len(hit_indices) + 1)
            )
            keys = {name: hits[name].take(hit_indices) for name in owner}
            table = pa.table(keys | {"start": end - size, "end": end, "words": words})
            yield from table.group_by(table.column_names, use_threads=False).aggregate(
                []
            ).to_batches()


def _hash_window_variants(
    rule: OverlapRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash each window once per combination of omitted words. Windows match if and only if they share a variant."""
    for windows in filter(len, batches):
        data, offsets = from_bytes(windows["words"])
        for size in np.unique(np.diff(offsets) // 4).tolist():
            row_indices = np.flatnonzero(np.diff(offsets) == 4 * size)
            positions = np.arange(size)
            words = data.view(np.uint32)[offsets[row_indices, None] // 4 + positions]
            terms = mix64(
                (words + ((size * rule.window + positions) << 32)).astype(np.uint64)
            )
            omitted = np.array(
                list(combinations(positions, int(rule.allowed(size)))), np.intp
            )
            variants = (
                terms.sum(axis=1, keepdims=True) - terms[:, omitted].sum(axis=2)
            ).view(np.int64)
            ids = windows["name"].take(row_indices.repeat(len(omitted)))
            yield pa.record_batch({"name": ids, "variant": variants.ravel()})


def _aggregate_by_document(overlaps: DataFrame, classes: DataFrame) -> DataFrame:
    """Return each document's ``item_ids``, ``spans`` and ``overlap_words``, merging overlapping or adjacent spans."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = overlaps.drop("classes").withColumn(
        "apart", F.col("start") > prev_max_end
    )
    spans = with_gap_flag.withColumn(
        "span", F.count_if("apart").over(doc_window)
    ).groupBy(*DOCUMENT_KEY, "span")
    merged_spans = spans.agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    ).groupBy(*DOCUMENT_KEY)
    doc_spans = merged_spans.agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        F.sum(F.col("end") - F.col("start")).alias("overlap_words"),
    )
    doc_classes = overlaps.select(
        *DOCUMENT_KEY, F.explode("classes").alias("class")
    ).distinct()
    item_ids = F.sort_array(
        F.array_distinct(F.flatten(F.collect_list("item_ids")))
    ).alias("item_ids")
    doc_items = (
        Lookup(classes)
        .attach_to(doc_classes, ["class"])
        .groupBy(*DOCUMENT_KEY)
        .agg(item_ids)
    )
    return join_null_safe(doc_spans, doc_items, DOCUMENT_KEY)

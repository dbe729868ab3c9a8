"""Hash sharding with a fixed number of virtual slots.

Each record hashes to one of a few thousand virtual slots, and a small slot map assigns each slot to a shard. Only the
map ever changes. Rebalancing or changing the shard count updates a few entries and saves a new version, so only the
records in the reassigned slots move.
"""

from __future__ import annotations

import json
import re
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.llm.corpus import doc_id, text_or_empty
from lacuna.operators.slicing import with_row_id
from lacuna.sources.files import list_folder, read_text, write_text
from lacuna.sources.tables import stage, write_table

VIRTUAL_SLOTS = 4096
BALANCE_TOLERANCE = 0.002

_VERSION_FILE = re.compile(r"slot-map-(\d+)\.json")


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard mapping. ``shard_of`` has one entry per virtual slot.

    Records are hashed by text and id, or by text alone if ``copies_together`` is set.
    """

    version: int
    shards: int
    shard_of: list[int]
    copies_together: bool

    @classmethod
    def even(
        cls, n_shards: int, n_slots: int = VIRTUAL_SLOTS, copies_together: bool = False
    ) -> SlotMap:
        """Create version 0, which assigns slots round-robin regardless of the data."""
        _require_slot_per_shard(n_shards, n_slots)
        return cls(
            0, n_shards, [slot % n_shards for slot in range(n_slots)], copies_together
        )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> SlotMap | None:
        """Load the given version (the latest by default), or return None if it does not exist."""
        if version is None:
            matches = filter(
                None, map(_VERSION_FILE.fullmatch, list_folder(spark, folder))
            )
            version = max((int(match[1]) for match in matches), default=0)
        text = read_text(spark, _version_path(folder, version))
        return None if text is None else cls(**json.loads(text))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save this version. Versions are never overwritten, so the second of two concurrent writers fails."""
        write_text(
            spark,
            _version_path(folder, self.version),
            json.dumps(asdict(self)),
            replace=False,
        )

    def virtual_slot(self, text_crc32: Column, record_id: Column) -> Column:
        """Return the virtual slot that a record hashes to."""
        hash_cols = [text_crc32] if self.copies_together else [text_crc32, record_id]
        return F.pmod(F.xxhash64(*hash_cols), F.lit(len(self.shard_of))).cast("int")

    def shard(self, virtual_slot: Column) -> Column:
        """Return the shard that a virtual slot is assigned to."""
        return _lookup_array_literal(self.shard_of, virtual_slot).cast("int")

    def moves_since(self, previous: SlotMap) -> list[tuple[int, int, int]]:
        """Return ``(slot, old_shard, new_shard)`` for each slot reassigned since ``previous``."""
        pairs = enumerate(zip(previous.shard_of, self.shard_of, strict=True))
        return [(slot, old, new) for slot, (old, new) in pairs if old != new]


def assign_shards(
    docs: DataFrame,
    map_folder: str,
    n_shards: int,
    n_slots: int = VIRTUAL_SLOTS,
    tolerance: float = BALANCE_TOLERANCE,
    copies_together: bool = False,
) -> DataFrame:
    """Assign each row to a shard, balancing the shards by byte size.

    The latest map in ``map_folder`` is rebalanced for these documents and saved as a new version if it changed.
    Returns ``doc_id``, ``size`` (UTF-8 bytes plus one), ``text_crc32``, ``virtual_slot``, ``shard``, ``position``
    (contiguous from 0 within the shard) and ``map_version``. With ``copies_together``, identical texts always share a
    shard, even if they exceed its target size. That setting and ``n_slots`` are fixed by the first version.

    Null texts are treated as empty and null ids sort first. Duplicate rows get adjacent positions in the same shard.
    Texts are never split, so one larger than the target shard size causes skew. Empty input returns no rows.
    """
    spark, text = docs.sparkSession, text_or_empty()
    size = F.octet_length(text).cast("long") + 1
    records = stage(
        docs.select(doc_id(), size.alias("size"), F.crc32(text).alias("text_crc32"))
    )
    latest = SlotMap.load(spark, map_folder) or SlotMap.even(
        n_shards, n_slots, copies_together
    )

    weights = _sum_bytes_by_slot(records, latest)
    updated = replace(
        latest,
        shards=n_shards,
        shard_of=rebalance(latest.shard_of, weights, n_shards, tolerance),
    )
    if updated != latest or not latest.version:
        updated = replace(updated, version=latest.version + 1)
        updated.save(spark, map_folder)

    sharded = _with_slot(records, updated).withColumn(
        "shard", updated.shard(F.col("virtual_slot"))
    )
    return _with_positions(sharded, updated).withColumn(
        "map_version", F.lit(updated.version)
    )


def write_shards(
    docs: DataFrame, slot_map: SlotMap, folder: str, name: str = "shards"
) -> DataFrame:
    """Write the documents as a table partitioned by ``shard``, replacing any existing column of that name."""
    slot = slot_map.virtual_slot(F.crc32(text_or_empty()), doc_id())
    sharded = docs.withColumn("shard", slot_map.shard(slot)).hint("rebalance", "shard")
    return write_table(sharded, folder, name, ["shard"])


def rebalance(
    shard_of: list[int],
    weights: np.ndarray,
    n_shards: int,
    tolerance: float = BALANCE_TOLERANCE,
) -> list[int]:
    """Reassign slots until shard loads differ by at most ``tolerance`` times their mean, or no single move helps.

    Slots of removed shards are reassigned first. After that, slots only move to the least loaded shard.
    """
    _require_slot_per_shard(n_shards, len(shard_of))
    shard_of = np.array(shard_of)
    loads = np.bincount(shard_of, weights, n_shards)[:n_shards]
    mean_load = weights.sum() / n_shards
    for slot in sorted(
        np.flatnonzero(shard_of >= n_shards), key=lambda slot: -weights[slot]
    ):
        shard_of[slot] = loads.argmin() if weights[slot] else slot % n_shards
        loads[shard_of[slot]] += weights[slot]
    while np.ptp(loads) > tolerance * mean_load:
        target = loads.argmin()
        candidates = np.flatnonzero(
            (weights > 0) & (weights < loads[shard_of] - loads[target])
        )
        if not len(candidates):
            break
        source = shard_of[candidates[loads[shard_of[candidates]].argmax()]]
        source_slots = candidates[shard_of[candidates] == source]
        slot = source_slots[
            np.abs(
                weights[source_slots]
                - min(loads[source] - mean_load, mean_load - loads[target])
            ).argmin()
        ]
        shard_of[slot] = target
        loads[[source, target]] += [-weights[slot], weights[slot]]
    return shard_of.tolist()


def _with_positions(sharded: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Number each shard's rows by hash bucket (``strip``). The hash includes the id to avoid skew from duplicate texts."""
    buckets_per_shard = len(slot_map.shard_of) // slot_map.shards
    bucket = F.col("shard") * buckets_per_shard + F.pmod(
        F.xxhash64("doc_id", "text_crc32"), F.lit(buckets_per_shard)
    )
    bucketed = sharded.withColumn("strip", bucket.cast("int"))
    counts = _sum_by_index(
        bucketed, "strip", F.lit(1), slot_map.shards * buckets_per_shard
    ).reshape(slot_map.shards, buckets_per_shard)
    bucket_offset = _lookup_array_literal(
        (counts.cumsum(axis=1) - counts).ravel().tolist(), F.col("strip")
    )
    ranked = with_row_id(
        bucketed, ["doc_id", "text_crc32", "size"], "rank", by=["strip"]
    )
    return ranked.select(
        *sharded.columns, (bucket_offset + F.col("rank") - 1).alias("position")
    )


def _sum_bytes_by_slot(records: DataFrame, slot_map: SlotMap) -> np.ndarray:
    return _sum_by_index(
        _with_slot(records, slot_map),
        "virtual_slot",
        F.col("size"),
        len(slot_map.shard_of),
    )


def _sum_by_index(
    df: DataFrame, index_col: str, value: Column, length: int
) -> np.ndarray:
    """Sum ``value`` by ``index_col`` and collect the result, whose size is bounded by the number of virtual slots."""
    sums = df.groupBy(index_col).agg(F.sum(value)).toArrow()
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), length).astype(np.int64)


def _with_slot(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    return records.withColumn(
        "virtual_slot", slot_map.virtual_slot(F.col("text_crc32"), F.col("doc_id"))
    )


def _lookup_array_literal(values: list[int], index: Column) -> Column:
    """Index into a constant array. It is sent to the JVM as JSON in a single call and constant-folded there."""
    return F.get(F.from_json(F.lit(json.dumps(values)), "array<long>"), index)


def _version_path(folder: str, version: int) -> str:
    return f"{folder.rstrip('/')}/slot-map-{version:06d}.json"


def _require_slot_per_shard(n_shards: int, n_slots: int) -> None:
    if not 0 < n_shards <= n_slots:
        raise ValueError(f"{n_slots} virtual slots cannot fill {n_shards} shards.")

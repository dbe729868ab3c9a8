"""Homomorphic fingerprints of the multiset of a text's paragraphs (based on Bellare and Micciancio, 1997).

Each paragraph (non-empty line) is hashed to a vector of 16-bit lanes, and a fingerprint is the sum of those vectors
modulo 2**16. Fingerprints are therefore independent of order but sensitive to duplicates, and can be updated
incrementally by adding and subtracting only the paragraphs that changed.

The leading lanes are uniformly random and used for equality checks. The others add 1 or -1, so the dot product of two
fingerprints over those lanes estimates how many paragraphs they share (Alon, Matias and Szegedy, 1996).

The column functions operate row by row, so they work on any table, including one with duplicate rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import shake_128

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.functions.columns import column
from lacuna.llm.ragged import from_bytes, find_run_offsets, to_bytes

EQUALITY_LANES = 128
SIGN_LANES = 256
LANES = EQUALITY_LANES + SIGN_LANES
PARAGRAPH_BATCH_SIZE = 4096
MERGE_FAN_IN = 64

_LANE = np.dtype("<u2")
_EQUALITY_BYTES = EQUALITY_LANES * _LANE.itemsize


def fingerprint(text: Column) -> Column:
    """Compute the 768-byte fingerprint of a text. A null or empty text produces all zeros."""
    return F.arrow_udf(_fingerprint, "binary")(text.cast("string"))


def update_fingerprint(previous: Column, removed: Column, inserted: Column) -> Column:
    """Subtract the ``removed`` paragraphs from a fingerprint and add the ``inserted`` ones. Null counts as empty."""
    return F.arrow_udf(_update_fingerprint, "binary")(
        previous.cast("binary"), removed.cast("string"), inserted.cast("string")
    )


def estimate_similarity(first: Column, second: Column) -> Column:
    """Estimate the paragraph overlap of two fingerprints as a Dice coefficient from 0 to 1.

    Equal fingerprints score 1, even for empty texts, and null counts as empty. The standard error is at most 1/16.
    A paragraph repeated over 32,767 times overflows its lanes, which invalidates the estimate but not equality checks.
    """
    return F.arrow_udf(_estimate_similarity, "double")(
        first.cast("binary"), second.cast("binary")
    )


def aggregate_fingerprints(
    docs: DataFrame, by: Sequence[str] = (), output_col: str = "fingerprint"
) -> DataFrame:
    """Compute one fingerprint per group of texts, to compare collections regardless of ordering or splitting.

    Null is a valid grouping key, and empty input returns no rows. Partial sums are merged in two stages so that no
    single task has to process all of a large group.
    """
    keys = F.struct(F.lit(0), *map(column, by))
    keyed_df = docs.select(
        keys.alias("keys"), F.col("text").cast("string").alias("value")
    )
    keyed_df = keyed_df.withColumn(
        "group", F.to_json("keys", {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSZ"})
    )
    schema = keyed_df.withColumn("value", F.col("value").cast("binary")).schema
    sums_df = keyed_df.mapInArrow(_merge_groups, schema)
    for salt in (F.spark_partition_id() % MERGE_FAN_IN, F.lit(0)):
        sums_df = (
            sums_df.repartition("group", salt)
            .sortWithinPartitions("group")
            .mapInArrow(_merge_groups, schema)
        )
    return sums_df.select(
        *(F.col("keys")[key].alias(key) for key in by), F.col("value").alias(output_col)
    )


def _fingerprint(texts: pa.Array) -> pa.Array:
    return _pack_lanes(_text_sums(texts))


def _update_fingerprint(
    previous: pa.Array, removed: pa.Array, inserted: pa.Array
) -> pa.Array:
    return _pack_lanes(
        _unpack_lanes(previous) - _text_sums(removed) + _text_sums(inserted)
    )


def _estimate_similarity(first: pa.Array, second: pa.Array) -> pa.Array:
    a, b = (
        _unpack_lanes(packed)[:, EQUALITY_LANES:].astype(np.int16)
        for packed in (first, second)
    )
    dot_product, *squared_norms = (
        np.einsum("ij,ij->i", *pair, dtype=np.int64)
        for pair in [(a, b), (a, a), (b, b)]
    )
    total = sum(squared_norms)
    return pa.array(
        np.divide(
            2 * np.maximum(dot_product, 0),
            total,
            out=np.ones(len(total)),
            where=total > 0,
        )
    )


def _merge_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum fingerprints by group within each batch, hashing text values first. Sorted input yields one row per group."""
    carryover = []
    for batch in filter(len, batches):
        if batch["value"].type in (pa.string(), pa.large_string()):
            batch = batch.set_column(1, "value", _fingerprint(batch["value"]))
        batch = pa.concat_batches(
            [*(tail.cast(batch.schema) for tail in carryover), batch]
        )
        group_ids = batch["group"].dictionary_encode().indices.to_numpy()
        order = np.argsort(group_ids, kind="stable")
        group_starts = find_run_offsets(group_ids[order])[:-1]
        sums = np.add.reduceat(
            _unpack_lanes(batch["value"])[order], group_starts, dtype=np.uint16
        )
        merged = batch.take(order[group_starts]).set_column(
            1, "value", _pack_lanes(sums)
        )
        yield merged[:-1]
        carryover = [merged[-1:]]
    yield from carryover


def _text_sums(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts.cast(pa.large_binary()), b"\n")
    non_empty = pc.greater(pc.binary_length(lines.flatten()), 0)
    paragraphs = lines.flatten().filter(non_empty)
    row_ids = pc.list_parent_indices(lines).filter(non_empty).to_numpy()
    sums = np.zeros((len(texts), LANES), _LANE)
    for start in range(0, len(paragraphs), PARAGRAPH_BATCH_SIZE):
        chunk = slice(start, start + PARAGRAPH_BATCH_SIZE)
        vectors = _paragraph_vectors(paragraphs[chunk].to_pylist())
        offsets = find_run_offsets(row_ids[chunk]).tolist()
        for run_start, run_stop in zip(offsets, offsets[1:]):
            sums[row_ids[start + run_start]] += vectors[run_start:run_stop].sum(
                axis=0, dtype=np.uint16
            )
    return sums


def _paragraph_vectors(paragraphs: list[bytes]) -> np.ndarray:
    digests = b"".join(
        shake_128(paragraph).digest(_EQUALITY_BYTES + SIGN_LANES // 8)
        for paragraph in paragraphs
    )
    hash_bytes = np.frombuffer(digests, np.uint8).reshape(len(paragraphs), -1)
    signs = 2 * np.unpackbits(hash_bytes[:, _EQUALITY_BYTES:], axis=1).astype(_LANE) - 1
    return np.hstack([hash_bytes[:, :_EQUALITY_BYTES].view(_LANE), signs])


def _unpack_lanes(fingerprints: pa.Array) -> np.ndarray:
    data, _ = from_bytes(pc.fill_null(fingerprints, bytes(LANES * _LANE.itemsize)))
    return data.view(_LANE).reshape(len(fingerprints), LANES)


def _pack_lanes(sums: np.ndarray) -> pa.Array:
    return to_bytes(sums, LANES * np.arange(len(sums) + 1))

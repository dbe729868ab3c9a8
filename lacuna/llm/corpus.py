"""Document keys and helpers for joining per-document results back to the corpus."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.operators.joins import Lookup
from lacuna.sources.tables import stage

DOCUMENT_KEY = ["doc_id", "text_hash"]
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000
BITMAP_CELLS = 1 << 20


def doc_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def document_key() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns. Rows share a key only if both their id and text match."""
    return [doc_id(), F.xxhash64(text_or_empty()).alias("text_hash")]


def in_fold(num_folds: int, remainder: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``num_folds`` equals ``remainder``. Null ids are in no fold."""
    return (F.crc32(doc_id().cast("string")) % num_folds).eqNullSafe(remainder)


def prepare_for_python(df: DataFrame) -> DataFrame:
    """Prepare texts for heavy Python processing, repartitioning if at least half the cores would be idle.

    Spark's default Arrow batches hold 10,000 texts, and several copies are kept off-heap at once. This therefore also
    caps the batch size in bytes for the session, unless a limit is already configured.
    """
    spark = df.sparkSession
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    num_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )


def shrink_executor_heaps(spark: SparkSession) -> None:
    """Trigger garbage collection on the executors, so heaps that grew during shuffles release memory for Python."""
    num_cores = spark.sparkContext.defaultParallelism
    spark.range(0, num_cores, numPartitions=num_cores).select(
        F.reflect(F.lit("java.lang.System"), F.lit("gc"))
    ).collect()


def join_document_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to a materialized table that has at most one row per ``DOCUMENT_KEY``.

    The original document columns are nested in the ``row`` struct to avoid name collisions.
    """
    return join_with_prefilter(
        docs.select(*document_key(), F.struct("*").alias("row")),
        results,
        DOCUMENT_KEY,
        how,
    )


def keep_first_occurrences(docs: DataFrame, dedup_flags: DataFrame) -> DataFrame:
    """Drop rows whose ``is_first`` flag is false and deduplicate those where it is true. Unevaluated rows are kept.

    ``dedup_flags`` has one row, including the ``DOCUMENT_KEY``, for each row that was evaluated.
    """
    key_counts = dedup_flags.groupBy(*DOCUMENT_KEY, "is_first").count()
    duplicate_keys = stage(
        key_counts.filter(~F.col("is_first") | (F.col("count") > 1)).drop("count")
    )
    repeated_first_keys = duplicate_keys.filter("is_first")
    deduped = join_document_results(docs, duplicate_keys, "left_anti").select("row")
    if not repeated_first_keys.isEmpty():
        deduped = deduped.union(
            join_document_results(docs, repeated_first_keys, "inner")
            .dropDuplicates(DOCUMENT_KEY)
            .select("row")
        )
    return deduped.select("row.*")


def join_with_prefilter(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join large rows to a materialized table that contains only some of their keys.

    If the table is too large to broadcast, a fixed-size bitmap of its keys keeps most unmatched rows out of the shuffle.
    """
    lookup = Lookup(lookup_df)
    if lookup.small:
        return lookup.attach_to(df, on, how)
    bit_index = F.pmod(F.xxhash64(*on), F.lit(64 * BITMAP_CELLS))
    cell = F.shiftright(bit_index, 6).alias("_cell")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bitmap = lookup_df.groupBy(cell).agg(F.bit_or(bit_mask).alias("_flags"))
    with_bitmap = df.select("*", cell).join(F.broadcast(bitmap), "_cell", "left")
    may_match = F.zeroifnull("_flags").bitwiseAND(bit_mask) != 0
    candidates, unmatched = (
        with_bitmap.filter(condition).drop("_cell", "_flags")
        for condition in (may_match, ~may_match)
    )
    joined = lookup.attach_to(candidates, on, how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def most_frequent(counts: DataFrame, count_col: str, limit: int) -> pa.Table:
    """Collect the most frequent rows of a materialized table.

    The minimum count is the smallest power of two that selects at most ``limit`` rows.
    """
    bit_length = F.length(F.bin(count_col))
    histogram = sorted(counts.groupBy(bit_length).count().collect(), reverse=True)
    exceeds_limit = np.cumsum([size for _, size in histogram]) > limit
    return counts.filter(
        bit_length
        > (histogram[exceeds_limit.argmax()][0] if exceeds_limit.any() else 0)
    ).toArrow()

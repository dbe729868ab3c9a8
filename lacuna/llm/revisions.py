"""Estimate fingerprint similarity between revised and original texts, using an unrelated text as a baseline."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    prepare_for_python,
    text_or_empty,
)
from lacuna.llm.fingerprints import fingerprint, estimate_similarity
from lacuna.operators.slicing import slice_groups

DOCUMENTS_PER_SLICE = 1_000


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` and ``next_text`` in id order. The last row wraps around to the first.

    Null ids sort first and ties are broken by text hash, so duplicate rows are adjacent.
    """
    texts = prepare_for_python(docs.select(*document_key(), text_or_empty()))
    first_text = texts.orderBy(*DOCUMENT_KEY).select("text").limit(1).scalar()
    slices = slice_groups(
        texts, [], DOCUMENT_KEY, overlap=1, max_rows=DOCUMENTS_PER_SLICE
    )
    paired = slices.with_window_columns(
        {"next_text": F.lead("text").over(slices.window)}
    )
    return paired.select(
        "doc_id", "text", F.coalesce("next_text", first_text).alias("next_text")
    )


def compare_revisions(
    docs: DataFrame, revise: Callable[[Column, Column], Column]
) -> DataFrame:
    """Compare the fingerprint of each full text with that of its revision, ``revise(text, next_text)``.

    Returns one row per input row: ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints in hex, and the text's
    similarity to its revision (``near_edited``) and to the next text (``near_next``). Null texts are treated as empty,
    and two empty texts count as identical. See :func:`with_next_text` for null ids and duplicate rows. Other columns
    are ignored, and empty input returns no rows.
    """
    texts = with_next_text(docs).withColumn(
        "edited", revise(F.col("text"), F.col("next_text"))
    )
    metadata_cols = F.length("text").cast("long").alias("n_chars"), F.sha2(
        "edited", 256
    ).alias("edited_sha256")
    fingerprint_cols = (
        fingerprint(F.col(name)).alias(name) for name in ("text", "edited", "next_text")
    )
    return texts.select("doc_id", *metadata_cols, *fingerprint_cols).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        F.hex("text").alias("fingerprint"),
        F.hex("edited").alias("edited_fingerprint"),
        estimate_similarity(F.col("text"), F.col("edited")).alias("near_edited"),
        estimate_similarity(F.col("text"), F.col("next_text")).alias("near_next"),
    )

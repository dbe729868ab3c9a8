"""Align two tokenizers over a corpus, for cross-tokenizer distillation or vocabulary transfer.

Token boundaries shared by both tokenizers split a text into *groups*, and every A token is *linked* to every B token
in its group. Texts are tokenized and aligned once, without a shuffle, and stored compactly. Only id pair counts are
shuffled, after map-side aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lacuna.llm.byte_tokenizers import ByteTokenizer, split_on_spaces
from lacuna.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    most_frequent,
    prepare_for_python,
    text_or_empty,
)
from lacuna.llm.ragged import (
    lengths_to_offsets,
    from_bytes,
    from_lists,
    offsets_to_row_indices,
    row_sums,
    find_run_offsets,
    to_bytes,
    to_lists,
)
from lacuna.llm.token_groups import (
    Links,
    Tokens,
    interleave_by_group,
    links,
    find_group_terminals,
)
from lacuna.llm.words import text_chunks
from lacuna.operators.joins import Lookup
from lacuna.sources.tables import stage

ENCODE_BATCH_BYTES = 32 << 20
ALIGN_CHUNK_BYTES = 1 << 17
PAIR_COUNT_BATCH_SIZE = 1 << 22
MAX_BROADCAST_PAIRS = 1 << 21

_KEY_SCHEMA = "doc_id long, text_hash long"
_ALIGNED_SCHEMA = (
    f"{_KEY_SCHEMA}, a_ids binary, a_closes binary, b_ids binary, b_closes binary"
)
_GROUPS_SCHEMA = (
    f"{_KEY_SCHEMA}, groups array<struct<a_ids: array<int>, b_ids: array<int>>>"
)
_SUMMARY_SCHEMA = (
    f"{_KEY_SCHEMA}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string, "
    "rare array<struct<a_id: long, b_id: long, links: long>>"
)

TokenizerPair = tuple[ByteTokenizer, ByteTokenizer]


@dataclass(frozen=True)
class Alignment:
    """A materialized table of a corpus's token ids and group boundaries under two ``tokenizers``, A and B."""

    rows: DataFrame
    tokenizers: TokenizerPair

    @classmethod
    def of(cls, docs: DataFrame, a: ByteTokenizer, b: ByteTokenizer) -> Alignment:
        """Encode each full text, prefixed with a space, with both tokenizers and align the results.

        Special token strings are treated as plain text. A text has no tokens if it is null or empty, or if either
        tokenizer fails to round-trip its bytes. Every row counts as a document, including duplicates and rows with a
        null id. Other columns are ignored, and empty input produces no rows.
        """
        texts = prepare_for_python(docs.select(*document_key(), text_or_empty()))
        return cls(
            stage(texts.mapInArrow(partial(_align, (a, b)), _ALIGNED_SCHEMA)), (a, b)
        )

    def groups(self) -> DataFrame:
        """Return each row's ``doc_id``, ``text_hash`` and ordered ``groups`` of ``a_ids`` and ``b_ids``."""
        return self.rows.mapInArrow(
            partial(_list_groups, self.tokenizers), _GROUPS_SCHEMA
        )

    @cached_property
    def pair_counts(self) -> DataFrame:
        """Count of ``documents`` per linked ``a_id`` and ``b_id``. ``is_best`` flags the top count per ``a_id``."""
        partial_counts = self.rows.mapInArrow(
            partial(_count_pairs, self.tokenizers),
            "a_id long, b_id long, documents long",
        )
        counts = partial_counts.groupBy("a_id", "b_id").agg(
            F.sum("documents").alias("documents")
        )
        # Each window partition is bounded by B's vocabulary size.
        max_count = F.max("documents").over(Window.partitionBy("a_id"))
        return stage(counts.withColumn("is_best", F.col("documents") == max_count))

    def summaries(self, shared_pairs: int = MAX_BROADCAST_PAIRS) -> DataFrame:
        """Return each row's ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and link frequency statistics.

        ``n_best`` counts the links flagged ``is_best`` in :attr:`pair_counts`, and ``count_sum`` sums the document
        counts of all links. ``groups_sha256`` hashes the groups serialized as ``a1,a2|b1;a3|b2,b3``. For a row with no
        tokens, the hash is empty and all counts are 0. At most ``shared_pairs`` of the most frequent pairs are sent to
        every task; rarer pairs are resolved with a join.
        """
        frequent = most_frequent(self.pair_counts, "documents", shared_pairs)
        summary_df = stage(
            self.rows.mapInArrow(
                partial(_summarize, self.tokenizers, frequent), _SUMMARY_SCHEMA
            )
        )
        rare_links = (
            summary_df.where(F.size("rare") > 0)
            .dropDuplicates(DOCUMENT_KEY)
            .select(*DOCUMENT_KEY, F.inline("rare"))
        )
        weights = {
            "n_best": F.col("is_best").cast("long"),
            "count_sum": F.col("documents"),
        }
        sums = (
            F.sum(F.col("links") * weight).alias(f"rare_{name}")
            for name, weight in weights.items()
        )
        rare_totals = (
            Lookup(self.pair_counts)
            .attach_to(rare_links, ["a_id", "b_id"])
            .groupBy(*DOCUMENT_KEY)
            .agg(*sums)
        )
        joined_df = Lookup(stage(rare_totals)).attach_to(
            summary_df.drop("rare"), DOCUMENT_KEY
        )
        totals = joined_df.withColumns(
            {name: F.col(name) + F.zeroifnull(f"rare_{name}") for name in weights}
        )
        return totals.select(summary_df.drop("text_hash", "rare").columns)


def _align(
    tokenizers: TokenizerPair, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoders, lengths = None, [tokenizer.lengths for tokenizer in tokenizers]
    for dictionary, chunks in _dictionary_encode_pieces(batches):
        encoders = encoders or [tokenizer.encoder() for tokenizer in tokenizers]
        encoded = [encode(dictionary) for encode in encoders]
        is_lossy = np.logical_or(
            *(ids.is_null().to_numpy(zero_copy_only=False) for ids in encoded)
        )
        for batch, codes, offsets in chunks:
            is_valid = row_sums(is_lossy[codes], offsets) == 0
            codes, offsets = codes[
                is_valid.repeat(np.diff(offsets))
            ], lengths_to_offsets(np.diff(offsets) * is_valid)
            sides = [from_lists(ids.take(codes)) for ids in encoded]
            labels = find_group_terminals(
                *(length.take(ids) for length, (ids, _) in zip(lengths, sides))
            )
            for name, (ids, piece_offsets), label in zip("ab", sides, labels):
                batch = batch.append_column(
                    f"{name}_ids", to_bytes(ids, piece_offsets[offsets])
                )
                batch = batch.append_column(
                    f"{name}_closes",
                    to_bytes(np.diff(label, append=-1) != 0, piece_offsets[offsets]),
                )
            yield batch


def _dictionary_encode_pieces(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, list[tuple]]]:
    """Yield a piece dictionary shared by several chunks, with each chunk's keys, dictionary codes and text offsets."""

    def encode_buffer() -> tuple[pa.Array, list[tuple]]:
        pieces = pa.concat_arrays(
            [split.flatten() for _, split in buffer]
        ).dictionary_encode()
        chunk_codes = np.split(
            pieces.indices.to_numpy(),
            np.cumsum([len(split.values) for _, split in buffer]),
        )
        return pieces.dictionary, [
            (keys, codes, split.offsets.to_numpy())
            for (keys, split), codes in zip(buffer, chunk_codes)
        ]

    buffer, buffered_bytes = [], 0
    for chunk in text_chunks(batches, limit=ALIGN_CHUNK_BYTES):
        # Copy the keys with take(); a slice would keep the whole source batch in memory.
        buffer.append(
            (
                chunk.select(DOCUMENT_KEY).take(np.arange(len(chunk))),
                split_on_spaces(chunk["text"]),
            )
        )
        if (buffered_bytes := buffered_bytes + chunk.nbytes) >= ENCODE_BATCH_BYTES:
            yield encode_buffer()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield encode_buffer()


def _stored(
    tokenizers: TokenizerPair, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[dict, Tokens, Tokens]]:
    """Decode chunks of the alignment table into key columns and the tokens of both sides."""

    def decode_side(
        chunk: pa.RecordBatch, name: str, tokenizer: ByteTokenizer
    ) -> Tokens:
        is_group_end, offsets = from_bytes(chunk[f"{name}_closes"])
        return Tokens(
            from_bytes(chunk[f"{name}_ids"])[0].view(tokenizer.id_type),
            is_group_end.view(bool),
            offsets,
        )

    for chunk in text_chunks(batches, "a_ids", ALIGN_CHUNK_BYTES):
        yield {name: chunk[name] for name in DOCUMENT_KEY}, *map(
            partial(decode_side, chunk), "ab", tokenizers
        )


def _list_groups(
    tokenizers: TokenizerPair, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for keys, a, b in _stored(tokenizers, batches):
        sides = [
            to_lists(side.ids.astype(np.int32), side.group_bounds) for side in (a, b)
        ]
        groups = pa.StructArray.from_arrays(sides, ["a_ids", "b_ids"])
        yield pa.record_batch(
            keys | {"groups": to_lists(groups, a.groups_before[a.bounds])}
        )


def _count_pairs(
    tokenizers: TokenizerPair, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def aggregate_buffer() -> pa.RecordBatch:
        pairs, doc_counts = np.unique(np.concatenate(buffer), return_counts=True)
        return pa.record_batch(
            {
                "a_id": pairs >> b_bits,
                "b_id": pairs & (1 << b_bits) - 1,
                "documents": doc_counts,
            }
        )

    a_bits, b_bits = (len(tokenizer.spells).bit_length() for tokenizer in tokenizers)
    buffer, buffered_pairs = [], 0
    for _, a, b in _stored(tokenizers, batches):
        token_links = links(a, b)
        packed_keys = np.sort(
            (offsets_to_row_indices(token_links.bounds) << a_bits | token_links.a_ids)
            << b_bits
            | token_links.b_ids
        )
        buffer.append(
            packed_keys.take(find_run_offsets(packed_keys)[:-1])
            & (1 << a_bits + b_bits) - 1
        )
        if (
            buffered_pairs := buffered_pairs + len(buffer[-1])
        ) >= PAIR_COUNT_BATCH_SIZE:
            yield aggregate_buffer()
            buffer, buffered_pairs = [], 0
    if buffer:
        yield aggregate_buffer()


def _summarize(
    tokenizers: TokenizerPair, frequent: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pair_index = pd.Index(
        frequent["a_id"].to_numpy() << 32 | frequent["b_id"].to_numpy()
    )
    is_best, doc_counts = (
        np.append(frequent[name].to_numpy(), 0) for name in ("is_best", "documents")
    )
    formatted_ids = _format_ids(max(len(tokenizer.spells) for tokenizer in tokenizers))
    for keys, a, b in _stored(tokenizers, batches):
        token_links = links(a, b)
        positions = pair_index.get_indexer(token_links.a_ids << 32 | token_links.b_ids)
        weights = {
            "n_links": 1,
            "n_best": is_best.take(positions),
            "count_sum": doc_counts.take(positions),
        }
        yield pa.record_batch(
            keys
            | {
                "n_a": np.diff(a.bounds),
                "n_b": np.diff(b.bounds),
                "n_groups": row_sums(a.closes, a.bounds, np.int64),
            }
            | {
                name: row_sums(
                    token_links.counts * weight, token_links.bounds, np.int64
                )
                for name, weight in weights.items()
            }
            | {
                "groups_sha256": _hash_groups(a, b, formatted_ids),
                "rare": _links_to_lists(token_links, np.flatnonzero(positions < 0)),
            }
        )


def _links_to_lists(token_links: Links, indices: np.ndarray) -> pa.ListArray:
    entries = pa.StructArray.from_arrays(
        [column[indices] for column in token_links[:3]], ["a_id", "b_id", "links"]
    )
    return to_lists(entries, np.searchsorted(indices, token_links.bounds))


def _format_ids(vocab_size: int) -> pa.Array:
    """Format every id with each delimiter: ``,`` within a side, ``|`` after a group's A side, ``;`` after B."""
    return pa.array(
        [f"{token_id}{sep}" for token_id in range(vocab_size) for sep in ",|;"],
        pa.large_binary(),
    )


def _hash_groups(a: Tokens, b: Tokens, formatted_ids: pa.Array) -> pa.Array:
    indices = interleave_by_group(
        a,
        b,
        3 * a.ids.astype(np.int32) + a.closes,
        3 * b.ids.astype(np.int32) + 2 * b.closes,
    )
    data, offsets = from_bytes(formatted_ids.take(indices))
    texts = np.split(data, offsets[a.bounds + b.bounds][1:-1])
    return pa.array(
        [sha256(text[:-1]).hexdigest() if len(text) else "" for text in texts]
    )

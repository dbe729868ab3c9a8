"""Baseline text scoring with a corpus-wide unigram language model and add-one smoothing.

Words are identified by a 64-bit hash. The most frequent words would be hot join keys, so they are resolved with a
size-limited lookup table sent to every task. Only the remaining word occurrences are joined with their counts.
Words that occur once, which make up most of any vocabulary, always go through the join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    most_frequent,
    prepare_for_python,
    text_or_empty,
)
from lacuna.llm.ragged import row_sums, to_lists
from lacuna.llm.words import split_on_whitespace, text_chunks
from lacuna.sources.tables import stage
from lacuna.sources.workspace import scratch_folder

MAX_FREQUENT_WORDS = 1 << 21
CHUNKS_PER_COUNT = 32


def unigram_scores(
    docs: DataFrame, is_training: Column, max_frequent_words: int = MAX_FREQUENT_WORDS
) -> DataFrame:
    """Score every text using the token counts of the rows where ``is_training`` is true.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. Each token adds
    ``log10((c + 1) / (N + V + 1))`` to ``base_score``, where ``c`` is its count, ``N`` the total token count and
    ``V`` the vocabulary size, all measured on the training rows. Returns ``doc_id``, ``text_hash``, ``n_tokens``,
    ``n_known`` (``c > 0``), ``train_tokens`` (``N``) and ``base_score``.

    Null or empty text has only the end token. Duplicate rows all count in training but produce one output row.
    Without training rows, every score is 0. ``max_frequent_words`` affects the query plan but not the result.
    """
    texts = prepare_for_python(
        docs.select(*document_key(), text_or_empty(), is_training.alias("training"))
    )
    training_texts = texts.where("training").select("text")
    with scratch_folder(docs.sparkSession, "unigram") as scratch:
        partial_counts = training_texts.mapInArrow(
            _count_words, "word long, count long"
        )
        counts = stage(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
            within=scratch,
        )
        frequent_counts = most_frequent(
            counts.where(F.col("count") > 1), "count", max_frequent_words
        )
        words = frequent_counts["word"].to_numpy()
        frequencies = frequent_counts["count"].to_numpy()
        schema = "doc_id long, text_hash long, words long, known long, log_sum double, rare array<long>"
        partial_scores = stage(
            texts.mapInArrow(partial(_look_up, words, frequencies), schema),
            within=scratch,
        )

        rare_counts = counts.where(
            F.col("count") < int(frequencies.min(initial=np.iinfo(np.int64).max))
        )
        rare_tokens = partial_scores.select(
            *DOCUMENT_KEY, F.explode("rare").alias("word")
        ).join(rare_counts, "word")
        score_terms = partial_scores.drop("rare").unionByName(
            rare_tokens.select(
                *DOCUMENT_KEY,
                F.lit(1).alias("known"),
                F.log10(F.col("count") + 1).alias("log_sum"),
            ),
            allowMissingColumns=True,
        )

        n_end_tokens = docs.where(is_training).count()
        total_words, vocab_size = counts.agg(F.sum("count"), F.count("*")).first()
        train_tokens = (total_words or 0) + n_end_tokens
        end_in_vocab = int(n_end_tokens > 0)
        n_copies = F.count("words")
        n_tokens = F.max("words") + 1
        log_counts = F.sum("log_sum") / n_copies + math.log10(n_end_tokens + 1)
        return stage(
            score_terms.groupBy(*DOCUMENT_KEY).agg(
                n_tokens.alias("n_tokens"),
                ((F.sum("known") / n_copies).cast("long") + end_in_vocab).alias(
                    "n_known"
                ),
                F.lit(train_tokens).cast("long").alias("train_tokens"),
                (
                    log_counts
                    - n_tokens
                    * math.log10(train_tokens + vocab_size + end_in_vocab + 1)
                ).alias("base_score"),
            )
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for hashes in batched(
        (split_on_whitespace(chunk["text"]).hashes() for chunk in text_chunks(batches)),
        CHUNKS_PER_COUNT,
    ):
        words, counts = np.unique(
            np.concatenate(hashes).view(np.int64), return_counts=True
        )
        yield pa.record_batch({"word": words, "count": counts})


def _look_up(
    words: np.ndarray, counts: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's frequent-word totals and the list of its words missing from the lookup table."""
    index = pd.Index(words)
    log_counts = np.append(np.log10(counts + 1), 0)
    for chunk in text_chunks(batches):
        tokens = split_on_whitespace(chunk["text"])
        hashes = tokens.hashes().view(np.int64)
        lengths = np.diff(tokens.bounds)
        lookup_indices = index.get_indexer(hashes)
        rare_positions = np.flatnonzero(lookup_indices < 0)
        rare_offsets = np.searchsorted(rare_positions, tokens.bounds)
        totals = {
            "words": lengths,
            "known": lengths - np.diff(rare_offsets),
            "log_sum": row_sums(log_counts[lookup_indices], tokens.bounds),
            "rare": to_lists(hashes[rare_positions], rare_offsets),
        }
        yield pa.record_batch({name: chunk[name] for name in DOCUMENT_KEY} | totals)

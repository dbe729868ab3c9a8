"""Train the attention model on a full corpus and use it to score every text.

Training uses local SGD with parameter averaging. The training texts are split into a few rounds of increasing size,
and each round is hash-partitioned across replicas. All replicas start a round from the same weights, train on their
rows in hash order, and are then averaged. Each training token is used once per epoch, a failed task reruns only its
own replica, and the model is independent of the storage layout and the cluster.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.llm.attention import AttentionModel, AttentionSettings
from lacuna.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    prepare_for_python,
    text_or_empty,
)
from lacuna.llm.ragged import from_bytes, to_bytes
from lacuna.llm.tokenizing import Vocabulary, smallest_unsigned_dtype
from lacuna.llm.words import text_chunks
from lacuna.sources.tables import stage
from lacuna.sources.workspace import scratch_folder

SHARES = (1, 3, 12)
REPLICA_TOKENS = 1 << 21
SHUFFLED_BYTES = 4 << 20
AGGREGATION_TASKS = 16
COLLECTED_BYTES = 64 << 20

_UPDATE_SCHEMA = "tokens long, steps long, weighted_state binary"


def attention_scores(
    docs: DataFrame,
    is_training: Column,
    vocabulary: Vocabulary,
    settings: AttentionSettings = AttentionSettings(),
    epochs: int = 1,
    replica_tokens: int = REPLICA_TOKENS,
) -> DataFrame:
    """Train on rows matching ``is_training``, with one replica per ``replica_tokens`` tokens, then score every row.

    Returns ``doc_id``, ``text_hash``, ``n_subwords`` and ``score``, the log10 probability of all the text's subword
    tokens plus an end token. A null or empty text encodes to just the end token, and duplicate rows are each trained
    on and scored. With no training rows, all tokens are equally likely. Empty input returns no rows.
    """
    end_id = vocabulary.size
    id_dtype = smallest_unsigned_dtype(end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, ids, offsets in vocabulary.encode(batches, end_id):
            yield chunk.drop_columns("text").append_column(
                "ids", to_bytes(ids.astype(id_dtype), offsets)
            )

    texts = prepare_for_python(
        docs.select(*document_key(), is_training.alias("training"), text_or_empty())
    )
    with scratch_folder(docs.sparkSession, "attention") as scratch_dir:
        encoded = texts.mapInArrow(
            encode, "doc_id long, text_hash long, training boolean, ids binary"
        )
        encoded = stage(encoded, within=scratch_dir)
        token_counts = _id_counts(encoded.filter("training").select("ids"), end_id)
        model = AttentionModel(token_counts, end_id, settings)
        for _ in range(epochs):
            _train_epoch(
                model, encoded.filter("training"), token_counts.sum() / replica_tokens
            )
        schema = "doc_id long, text_hash long, n_subwords long, score double"
        return stage(encoded.mapInArrow(partial(_score, model), schema))


def _id_counts(encoded: DataFrame, end_id: int) -> np.ndarray:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(end_id + 1, np.int64)
        for _, ids, _ in _id_chunks(batches, end_id):
            counts += np.bincount(ids, minlength=len(counts))
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        encoded.mapInArrow(count_tokens, "id long, count long")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), end_id + 1)


def _train_epoch(
    model: AttentionModel, encoded: DataFrame, total_replicas: float
) -> None:
    """Train for one epoch with one task per replica. Rows and updates are both processed in a deterministic order."""
    bucket = F.pmod(F.xxhash64(*DOCUMENT_KEY), F.lit(sum(SHARES)))
    start_bucket = 0
    hashed = encoded.withColumn("draw", F.xxhash64(F.lit("replica"), *DOCUMENT_KEY))
    # Limit the aggregation tasks: each returns the state in double precision, which is costly for a large vocabulary.
    max_aggregation_tasks = min(
        max(COLLECTED_BYTES // (2 * model.state.nbytes), 1), AGGREGATION_TASKS
    )

    def repartition_and_sort(df: DataFrame, n_partitions: int) -> DataFrame:
        partition_id = F.pmod("draw", F.lit(n_partitions)).cast("int")
        return (
            df.repartitionById(n_partitions, partition_id)
            .sortWithinPartitions("draw")
            .drop("draw")
        )

    for share in SHARES:
        n_replicas = max(math.ceil(total_replicas * share / sum(SHARES)), 1)
        shards = repartition_and_sort(
            hashed.filter(
                bucket.between(start_bucket, start_bucket + share - 1)
            ).select("draw", "ids"),
            n_replicas,
        )
        replica_updates = shards.mapInArrow(
            partial(_train_replica, model), _UPDATE_SCHEMA
        ).withColumn("draw", F.spark_partition_id())
        updates = repartition_and_sort(
            replica_updates, min(n_replicas, max_aggregation_tasks)
        )
        for total in _add_updates(
            updates.mapInArrow(_add_updates, _UPDATE_SCHEMA).toArrow().to_batches()
        ):
            n_tokens, model.steps, weighted_state = total.to_pylist()[0].values()
            model.state = (
                (np.frombuffer(weighted_state) / n_tokens)
                .astype(np.float32)
                .reshape(model.state.shape)
            )
        start_bucket += share


def _train_replica(
    model: AttentionModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model, n_tokens = copy.deepcopy(model), 0
    for ids in _concat_small_arrays(
        ids for _, ids, _ in _id_chunks(batches, model.end_id)
    ):
        model.learn(ids)
        n_tokens += len(ids)
    yield from _serialize_update(
        n_tokens, model.steps, n_tokens * model.state.astype(np.float64)
    )


def _concat_small_arrays(chunks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small arrays so that each training batch samples from many texts."""
    buffer = []
    for chunk in chunks:
        buffer.append(chunk)
        if sum(array.nbytes for array in buffer) >= SHUFFLED_BYTES // 2:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _add_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n_tokens, n_steps, weighted_state = 0, 0, 0
    for update in (
        batch[row : row + 1].to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    ):
        n_tokens = n_tokens + update["tokens"]
        n_steps = max(n_steps, update["steps"])
        weighted_state = weighted_state + np.frombuffer(update["weighted_state"])
    yield from _serialize_update(n_tokens, n_steps, weighted_state)


def _serialize_update(
    n_tokens: int, n_steps: int, weighted_state: np.ndarray
) -> Iterator[pa.RecordBatch]:
    if n_tokens:
        yield pa.record_batch(
            {
                "tokens": [n_tokens],
                "steps": [n_steps],
                "weighted_state": [weighted_state.tobytes()],
            }
        )


def _score(
    model: AttentionModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk, ids, offsets in _id_chunks(batches, model.end_id):
        result = chunk.select(DOCUMENT_KEY).append_column(
            "n_subwords", np.diff(offsets)
        )
        yield result.append_column("score", model.score(ids, offsets))


def _id_chunks(
    batches: Iterator[pa.RecordBatch], end_id: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    id_dtype = smallest_unsigned_dtype(end_id)
    for chunk in text_chunks(batches, "ids", SHUFFLED_BYTES):
        data, byte_offsets = from_bytes(chunk["ids"])
        yield chunk, data.view(id_dtype), byte_offsets // id_dtype.itemsize

"""Toxicity scoring with a convolutional classifier, and filtering with thresholds calibrated per language.

The network is trained on a bounded sample of labelled texts. Scoring takes a single pass and needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.llm.corpus import (
    DOCUMENT_KEY,
    doc_id,
    document_key,
    prepare_for_python,
    text_or_empty,
)
from lacuna.llm.text_cnn import CnnSettings, TextCnn, word_buckets
from lacuna.llm.words import text_chunks
from lacuna.operators.joins import Lookup
from lacuna.sources.tables import stage

MAX_TRAINING_TEXTS = 20_000
MAX_TRAINING_BYTES = 48 << 20
CALIBRATION_FOLDS = 2
PRIOR_ROWS = 200
THRESHOLD_STEPS = 50
DEFAULT_THRESHOLD = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier and a ``threshold`` for each ``lang`` that has labelled data."""

    network: TextCnn
    thresholds: Lookup

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: CnnSettings = CnnSettings(),
        max_texts: int = MAX_TRAINING_TEXTS,
        max_bytes: int = MAX_TRAINING_BYTES,
    ) -> ToxicityModel:
        """Fit the model on documents with a ``lang`` column and labels with ``doc_id`` and ``toxic`` columns.

        The network is trained on a hash-based sample of the distinct labelled texts, capped at ``max_texts``
        untruncated texts and ``max_bytes``. Thresholds are calibrated on out-of-fold scores for all labelled rows:
        each row is scored by a network trained on the sample with that row's fold held out.

        Null ids and null labels are ignored, and conflicting labels resolve to toxic. If there are no labels, no
        rows are rejected.
        """
        valid_labels = labels.select(
            doc_id(), (F.col("toxic").cast("int") != 0).alias("toxic")
        ).dropna()
        label_lookup = Lookup(
            stage(valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
        )
        texts = docs.select(*document_key(), text_or_empty(), _language())
        sample = _training_sample(texts, label_lookup, max_texts, max_bytes)

        def score_out_of_fold(fold: int) -> DataFrame:
            train_indices = np.flatnonzero(
                sample.text_hashes % CALIBRATION_FOLDS != fold
            )
            holdout = texts.filter(
                F.pmod("text_hash", F.lit(CALIBRATION_FOLDS)) == fold
            )
            score = _score(
                TextCnn.fit(sample.texts, sample.toxic, settings, train_indices)
            )
            return stage(
                label_lookup.attach_to(holdout, ["doc_id"], "inner").select(
                    "lang", "toxic", score
                )
            )

        scored = reduce(
            DataFrame.unionByName, map(score_out_of_fold, range(CALIBRATION_FOLDS))
        )
        return cls(
            TextCnn.fit(sample.texts, sample.toxic, settings),
            Lookup(stage(calibrate_thresholds(scored))),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang``, ``score`` (0 to 1), ``threshold`` and a ``rejected`` flag for each row.

        The score depends only on the full text. Null text is scored as empty, and duplicate rows get the same score.
        A score at or above the threshold is rejected. Null languages and those without labels use a threshold of 0.5.
        """
        return self._judged(docs, doc_id())

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Return the rows that :meth:`score` does not reject, preserving all input columns."""
        return (
            self._judged(docs, F.struct("*").alias("row"))
            .filter(~F.col("rejected"))
            .select("row.*")
        )

    def _judged(self, docs: DataFrame, kept: Column) -> DataFrame:
        df = self.thresholds.attach_to(
            prepare_for_python(docs.select(kept, _language(), text_or_empty())),
            ["lang"],
        )
        scored = (
            df.select("*", _score(self.network))
            .drop("text")
            .fillna({"threshold": DEFAULT_THRESHOLD})
        )
        return scored.withColumn("rejected", F.col("score") >= F.col("threshold"))


def calibrate_thresholds(
    scored: DataFrame, prior_rows: float = PRIOR_ROWS
) -> DataFrame:
    """Return the ``threshold`` that minimizes errors per language, given rows of ``lang``, ``toxic`` and ``score``.

    Each language is smoothed with ``prior_rows`` pseudo-observations at the global error rate, which shrinks
    languages with few labels towards the global threshold. Ties go to the threshold closest to 0.5.
    """
    counts = scored.groupBy(
        "lang", "toxic", F.floor(F.col("score") * THRESHOLD_STEPS).alias("bin")
    ).count()
    candidates = counts.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(THRESHOLD_STEPS - 1)))
    )
    errors = F.sum(
        F.col("count") * ((F.col("bin") >= F.col("step")) != F.col("toxic")).cast("int")
    )
    prior_errors = candidates.groupBy("step").agg(
        (prior_rows * errors / F.sum("count")).alias("prior_errors")
    )
    lang_errors = (
        candidates.dropna(subset="lang")
        .groupBy("lang", "step")
        .agg(errors.alias("errors"))
    )
    threshold = F.col("step") / THRESHOLD_STEPS
    sort_key = F.struct(
        F.col("errors") + F.col("prior_errors"),
        F.abs(threshold - DEFAULT_THRESHOLD),
        "step",
    )
    return (
        lang_errors.join(F.broadcast(prior_errors), "step")
        .groupBy("lang")
        .agg(F.min_by(threshold, sort_key).alias("threshold"))
    )


class _TrainingSample(NamedTuple):
    texts: pa.ChunkedArray
    toxic: np.ndarray
    text_hashes: np.ndarray


def _training_sample(
    texts: DataFrame, verdicts: Lookup, max_texts: int, max_bytes: int
) -> _TrainingSample:
    """Collect a training sample, selecting by hash and size so that only the sampled texts are shuffled."""
    text_sizes = texts.select(
        *DOCUMENT_KEY, F.octet_length("text").alias("size")
    ).filter(F.col("size") <= max_bytes)
    grouped = verdicts.attach_to(text_sizes, ["doc_id"], "inner").groupBy(
        "text_hash", "size"
    )
    candidates = grouped.agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )
    limited = candidates.orderBy("text_hash").limit(max_texts).toArrow()
    sample_keys = texts.sparkSession.createDataFrame(
        limited.filter(np.cumsum(limited["size"].to_numpy()) <= max_bytes)
    )
    sample = (
        texts.join(F.broadcast(sample_keys), DOCUMENT_KEY)
        .select("text_hash", "toxic", "text")
        .distinct()
    )
    table = sample.orderBy("text_hash").toArrow()
    return _TrainingSample(
        table["text"], table["toxic"].to_numpy(), table["text_hash"].to_numpy()
    )


def _score(network: TextCnn) -> Column:
    def predict_probabilities(texts: pa.Array) -> pa.Array:
        chunks = text_chunks([pa.record_batch({"text": texts})])
        scores = [
            network.probabilities(*word_buckets(chunk["text"])) for chunk in chunks
        ]
        return pa.array(np.concatenate([[], *scores]))

    return F.arrow_udf(predict_probabilities, "double")("text").alias("score")


def _language() -> Column:
    return F.col("lang").cast("string").alias("lang")

"""A convolutional text classifier in NumPy (Kim, 2014): embeddings, filters of several widths, max pooling."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched, chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lacuna.llm.ragged import (
    lengths_to_offsets,
    offsets_to_row_indices,
    pad_rows,
    concat_ranges,
)
from lacuna.llm.words import split_alphanumeric

BUCKET_BITS = 22
STEM_BYTES = (4, 6)
POOLING_SHARPNESS = (1, 8)
ROW_INERTIA = 1e-3
POSITIONS_PER_BATCH = 2048

_CLEAN_LOGIT = -3.0
_NEGLIGIBLE_LOGIT = -30


@dataclass(frozen=True)
class CnnSettings:
    """Model and training hyperparameters. ``soft_share`` is the initial fraction of steps that use soft pooling."""

    dimensions: int = 16
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    epochs: int = 3
    min_steps: int = 300
    batch_texts: int = 32
    learning_rate: float = 0.05
    soft_share: float = 0.4
    seed: int = 0


class _PoolingResult(NamedTuple):
    """Pooled ``values`` per text and filter, with the state needed for backpropagation.

    ``places`` holds the contributing positions, ``owners`` their text indices, and ``shares`` their weight per filter.
    """

    values: np.ndarray
    places: np.ndarray
    owners: np.ndarray
    shares: np.ndarray


def word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each word and its stems, plus text offsets. Stems generalize to unseen word forms."""
    words = split_alphanumeric(texts)
    hashes = np.column_stack(
        [
            words.hashes(),
            *(~words.hashes(size) * (words.lengths > size) for size in STEM_BYTES),
        ]
    )
    return (hashes >> (64 - BUCKET_BITS)).astype(np.int32), words.bounds


@dataclass
class TextCnn:
    """Model weights. ``buckets[i]`` maps to row ``i + 1`` of ``embeddings``; other buckets map to all-zero row 0."""

    buckets: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: pa.ChunkedArray,
        labels: np.ndarray,
        settings: CnnSettings = CnnSettings(),
        only: np.ndarray | None = None,
    ) -> TextCnn:
        """Train with Adagrad from random weights, on all texts or just the indices in ``only``.

        With no training data, the model scores every text as clean.

        Max pooling backpropagates to one position per filter, so it would overfit long texts before finding their few
        informative words. Pooling is therefore annealed from soft pooling, close to the mean, to max pooling.
        """
        rng = np.random.default_rng(settings.seed)
        train_indices = np.arange(len(texts)) if only is None else only
        model = cls._initial(
            _recurring_buckets(texts, train_indices, settings.batch_texts),
            settings,
            rng,
        )
        params = [model.filters, model.filter_bias, model.output, model.output_bias]
        accumulators = [np.ones_like(param) for param in params]
        row_accumulators = np.full(len(model.embeddings), ROW_INERTIA, np.float32)
        filter_mask = model.filters != 0
        steps = (
            max(
                settings.epochs * len(train_indices) // settings.batch_texts,
                settings.min_steps,
            )
            if len(train_indices)
            else 0
        )
        schedule = chain(
            np.geomspace(*POOLING_SHARPNESS, int(settings.soft_share * steps)).tolist(),
            repeat(math.inf),
        )
        for batch, sharpness in zip(
            np.resize(rng.permutation(train_indices), (steps, settings.batch_texts)),
            schedule,
        ):
            inputs = pa.array([texts[index] for index in batch])
            gradients, rows, row_gradients = model.gradients(
                *word_buckets(inputs), labels[batch], sharpness
            )
            gradients[0] *= filter_mask
            for param, gradient, accumulator in zip(params, gradients, accumulators):
                accumulator += gradient**2
                param -= settings.learning_rate * gradient / np.sqrt(accumulator)
            row_accumulators[rows] += np.square(row_gradients).mean(axis=1)
            model.embeddings[rows] -= (
                settings.learning_rate
                * row_gradients
                / np.sqrt(row_accumulators[rows, None])
            )
            model.embeddings[0] = 0
        return model

    def probabilities(self, buckets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        return self._judged(self._max_pooled(*self._laid_out(buckets, offsets)).values)[
            0
        ]

    def gradients(
        self,
        buckets: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        sharpness: float = math.inf,
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Compute the gradients of the summed log loss.

        Return the dense weight gradients in field order, the embedding rows used, and the gradients of those rows.
        """
        rows, starts, stops = self._laid_out(buckets, offsets)
        pool = (
            self._max_pooled
            if math.isinf(sharpness)
            else partial(self._soft_pooled, sharpness)
        )
        pooled, positions, text_indices, pool_weights = pool(rows, starts, stops)
        probabilities, activations = self._judged(pooled)
        error = (probabilities - labels).astype(np.float32)
        grad_pooled = error[:, None] * self.output * (activations > 0)

        grad_conv = grad_pooled[text_indices] * pool_weights
        taps = np.arange(len(self.filters))
        input_mask = np.zeros(len(rows), bool)
        input_mask[positions + taps[:, None]] = True
        input_rows = rows[input_mask]
        tap_indices = input_mask.cumsum()[positions] - 1 + taps[:, None]
        vectors = self._embedded(input_rows)
        grad_filters = np.stack(
            [grad_conv.T @ vectors.take(idx, axis=0) for idx in tap_indices]
        )
        grad_words = np.zeros_like(vectors)
        for idx, weights in zip(tap_indices, self.filters):
            grad_words[idx] = grad_words.take(idx, axis=0) + grad_conv @ weights
        unique_rows, inverse = np.unique(input_rows.T, return_inverse=True)
        grad_buckets = np.tile(np.ascontiguousarray(grad_words.T), input_rows.shape[1])
        grad_rows = np.array(
            [np.bincount(inverse.ravel(), dimension) for dimension in grad_buckets],
            np.float32,
        ).T
        return (
            [
                grad_filters,
                grad_pooled.sum(axis=0),
                error @ activations,
                error.sum(keepdims=True),
            ],
            unique_rows,
            grad_rows,
        )

    def _laid_out(
        self, buckets: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return padded embedding row indices and each text's start and stop. An empty text gets one position."""
        rows, starts = pad_rows(self._row_of[buckets], offsets, len(self.filters))
        return rows, starts, starts + np.maximum(np.diff(offsets), 1)

    def _judged(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = np.maximum(pooled + self.filter_bias, 0)
        logits = activations.astype(np.float64) @ self.output + self.output_bias
        return np.exp(-np.logaddexp(0, -logits)), activations

    def _soft_pooled(
        self, sharpness: float, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> _PoolingResult:
        """Apply log-mean-exp pooling, which interpolates between mean and max pooling."""
        positions = concat_ranges(starts, stops - starts)
        offsets = lengths_to_offsets(stops - starts)
        responses = self._responses(rows).take(positions, axis=1)
        maxima = np.maximum.reduceat(responses, offsets[:-1], axis=1)
        weights = np.exp(
            np.maximum(
                sharpness * (responses - maxima.repeat(stops - starts, axis=1)),
                _NEGLIGIBLE_LOGIT,
            )
        )
        totals = np.add.reduceat(weights, offsets[:-1], axis=1)
        pooled = (maxima + np.log(totals / (stops - starts)) / sharpness).astype(
            np.float32
        )
        return _PoolingResult(
            pooled.T,
            positions,
            offsets_to_row_indices(offsets),
            (weights / totals.repeat(stops - starts, axis=1)).T,
        )

    def _max_pooled(
        self, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> _PoolingResult:
        """Apply max pooling, convolving in fixed-size batches to bound memory use on very long texts."""
        maxima = np.full((len(starts), len(self.output)), -np.inf, np.float32)
        max_positions = np.zeros(maxima.shape, np.int64)
        filter_indices = np.arange(len(self.output))
        for offset in range(0, stops[-1], POSITIONS_PER_BATCH):
            responses = self._responses(
                rows[offset : offset + POSITIONS_PER_BATCH + len(self.filters) - 1]
            )
            for text_idx in range(
                np.searchsorted(stops, offset, "right"),
                np.searchsorted(starts, offset + POSITIONS_PER_BATCH),
            ):
                start = max(starts[text_idx] - offset, 0)
                argmax = start + responses[:, start : stops[text_idx] - offset].argmax(
                    axis=1
                )
                values = responses[filter_indices, argmax]
                np.copyto(
                    max_positions[text_idx],
                    offset + argmax,
                    where=values > maxima[text_idx],
                )
                np.maximum(maxima[text_idx], values, out=maxima[text_idx])
        positions, inverse = np.unique(max_positions, return_inverse=True)
        pool_weights = np.zeros((len(positions), len(filter_indices)), np.float32)
        pool_weights[inverse, filter_indices] = 1
        return _PoolingResult(
            maxima, positions, np.searchsorted(stops, positions, "right"), pool_weights
        )

    def _responses(self, rows: np.ndarray) -> np.ndarray:
        """Compute every filter's response at each position where the widest filter fits."""
        vectors = self._embedded(rows)
        n_positions = len(rows) - len(self.filters) + 1
        responses = self.filters[0] @ vectors[:n_positions].T
        for tap in range(1, len(self.filters)):
            responses += self.filters[tap] @ vectors[tap : tap + n_positions].T
        return responses

    def _embedded(self, rows: np.ndarray) -> np.ndarray:
        return self.embeddings.take(np.moveaxis(rows, -1, 0), axis=0).sum(axis=0)

    @cached_property
    def _row_of(self) -> np.ndarray:
        rows = np.zeros(1 << BUCKET_BITS, np.int32)
        rows[self.buckets] = np.arange(1, len(self.buckets) + 1)
        return rows

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_row_of"}

    @classmethod
    def _initial(
        cls, buckets: np.ndarray, settings: CnnSettings, rng: np.random.Generator
    ) -> TextCnn:
        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            values = rng.standard_normal(shape, np.float32)
            return np.multiply(values, scale, out=values)

        widths = np.repeat(sorted(settings.widths), settings.filters_per_width)
        embeddings = sample_normal(0.01, len(buckets) + 1, settings.dimensions)
        embeddings[0] = 0
        filters = sample_normal(0.3, widths.max(), len(widths), settings.dimensions)
        filters[np.arange(widths.max())[:, None] >= widths] = 0
        output = np.abs(sample_normal(0.3, len(widths)))
        return cls(
            buckets,
            embeddings,
            filters,
            np.full_like(output, 0.1),
            output,
            np.float32([_CLEAN_LOGIT]),
        )


def _recurring_buckets(
    texts: pa.ChunkedArray, train_indices: np.ndarray, batch_size: int
) -> np.ndarray:
    """Return the buckets that occur in at least two texts. Embeddings for the rest would only overfit one text."""
    counts = np.zeros(1 << BUCKET_BITS, np.int32)
    for batch in batched(train_indices, batch_size):
        buckets, offsets = word_buckets(pa.array([texts[index] for index in batch]))
        for text_buckets in np.split(buckets, offsets[1:-1]):
            counts[text_buckets] += 1
    return np.flatnonzero(counts > 1)

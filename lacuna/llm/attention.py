"""A small causal self-attention language model in NumPy.

A single attention head with a learned relative position bias attends over a window's embeddings. A two-level
hierarchical softmax (Goodman, 2001) then predicts the next symbol's frequency class and its index within the class,
at about the square root of the cost of a full softmax. Both levels use corpus frequencies as priors, so an untrained
model equals the unigram model. Activations and weights are bounded, so no exponential can overflow.
"""

from __future__ import annotations

import math
import platform
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from lacuna.llm.ragged import lengths_to_offsets, concat_ranges, row_sums

MAX_LOGIT = 40
MIN_BATCH_TOKENS = 512
MAX_BATCH_TOKENS = 16_384
BATCH_GROWTH = 16
SCORING_BATCH_SIZE = 16_384
CACHED_CELLS = 96_000

_HAS_VECTOR_EXP = platform.machine() in ("x86_64", "AMD64")
_FRACTION_BITS = np.finfo(np.float32).nmant
_LOG2_E = math.log2(math.e)
# A least-squares fit of 2**f by (a + b f + f**2) / (a - b f + f**2), for f from -1/2 to 1/2.
_POWER_A, _POWER_B = 25.038984, 8.6777966


@dataclass(frozen=True)
class AttentionSettings:
    """Model hyperparameters.

    A window holds ``context`` tokens and scores the last ``stride``. Every token id seen in training gets its own
    symbol, with no limit. Unseen ids fill the table up to ``symbols``, and any remaining ids share the last symbol.
    """

    dimensions: int = 16
    context: int = 16
    stride: int = 8
    symbols: int = 4096
    classes: int = 16
    learning_rate: float = 0.2
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.stride <= self.context
            or not 0 < self.classes <= 256
            or self.dimensions % 2
        ):
            raise ValueError(
                "stride must lie within the context, classes between 1 and 256, and dimensions be even."
            )


class Weights(NamedTuple):
    """Named views into the flat parameter vector used for updates and averaging."""

    embeddings: np.ndarray
    query: np.ndarray
    value: np.ndarray
    distance_bias: np.ndarray
    class_output: np.ndarray
    symbol_output: np.ndarray


class AttentionModel:
    """A language model over a vocabulary with the given training ``counts``, where ``end_id`` terminates every text.

    ``state`` holds the flat weights in its first row and Adagrad's accumulated squared gradients in its second.
    """

    def __init__(
        self,
        counts: np.ndarray,
        end_id: int,
        settings: AttentionSettings = AttentionSettings(),
    ) -> None:
        self.settings = settings
        self.end_id = end_id
        self.steps = 0
        smoothed = counts + 1 / math.sqrt(len(counts))
        overflow_symbol = max(np.count_nonzero(counts), settings.symbols - 1)
        self.symbol_of = np.minimum(
            np.argsort(np.argsort(-counts, kind="stable")), overflow_symbol
        )
        mass = np.bincount(self.symbol_of, smoothed)
        self.log_share = np.log(smoothed / mass[self.symbol_of]).astype(np.float32)
        sqrt_mass = np.sqrt(mass)
        bins = (
            settings.classes * (np.cumsum(sqrt_mass) - sqrt_mass) / sqrt_mass.sum()
        ).astype(int)
        self.class_of = np.unique(bins, return_inverse=True)[1].astype(np.uint8)
        self.class_bounds = lengths_to_offsets(np.bincount(self.class_of))
        class_mass = np.bincount(self.class_of, mass)
        self.class_prior = (class_mass / mass.sum()).astype(np.float32)
        self.symbol_prior = (mass / class_mass[self.class_of]).astype(np.float32)

        dim = settings.dimensions
        embed_shape = (len(mass), dim)
        proj_shape = (dim, dim)
        self.shapes = [
            embed_shape,
            proj_shape,
            proj_shape,
            (settings.context,),
            (len(class_mass), dim),
            embed_shape,
        ]
        self.state = np.zeros((2, sum(map(math.prod, self.shapes))), np.float32)
        self.state[1] = 1
        weights = self.weights(self.state[0])
        rng = np.random.default_rng(settings.seed)
        for array in (weights.embeddings, weights.query, weights.value):
            array += rng.normal(0, 1 / math.sqrt(dim), array.shape)
        weights.distance_bias[:] = -np.log1p(np.arange(settings.context))

    def weights(self, flat: np.ndarray) -> Weights:
        """Split a flat vector into named parameter views."""
        parts = np.split(
            flat, np.cumsum([math.prod(shape) for shape in self.shapes])[:-1]
        )
        return Weights(
            *(part.reshape(shape) for part, shape in zip(parts, self.shapes))
        )

    def score(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text.

        Sliding windows advance by ``stride`` and score only new tokens, so each token is scored once, with at least
        ``context - stride`` tokens of context from the same text. Texts are left-padded with ``end_id``.
        """
        context = self.settings.context
        stride = self.settings.stride
        lengths = np.diff(offsets)
        counts = -(-lengths // stride)
        starts = offsets[:-1] + context * np.arange(1, len(offsets))
        stream = np.full(
            len(ids) + context * len(offsets), self.symbol_of[self.end_id], np.int32
        )
        stream[concat_ranges(starts, lengths)] = self.symbol_of.take(ids)
        shifts = stride * concat_ranges(0, counts)
        input_starts = np.repeat(starts, counts) + shifts + stride - context - 1
        remaining = np.repeat(lengths, counts) - shifts
        windows = np.lib.stride_tricks.sliding_window_view(stream, context + 1)
        weights = self.weights(self.state[0])
        sums = np.zeros(len(shifts))
        for batch_start in range(0, len(shifts), SCORING_BATCH_SIZE // stride):
            batch = slice(batch_start, batch_start + SCORING_BATCH_SIZE // stride)
            symbols = windows[input_starts[batch]].astype(np.intp)
            hidden = np.concatenate(
                [
                    tile.hidden
                    for tile in _attention_forward(weights, symbols[:, :-1], stride)
                ]
            )
            log_probs = self._predict(weights, hidden, symbols[:, -stride:].ravel())[
                0
            ].reshape(-1, stride)
            sums[batch] = np.einsum(
                "ws,ws->w",
                log_probs,
                np.arange(stride) < remaining[batch, None],
                dtype=np.float32,
            )
        return (
            row_sums(sums, lengths_to_offsets(counts))
            + row_sums(self.log_share.take(ids), offsets)
        ) / math.log(10)

    def learn(self, ids: np.ndarray) -> None:
        """Run one Adagrad epoch over concatenated texts, increasing the batch size with the step count."""
        context = self.settings.context
        num_windows = -(-len(ids) // context)
        # Fill the last window by wrapping around; the first text then follows an end token like any other.
        stream = np.resize(np.roll(ids, 1), num_windows * context + 1)
        windows = np.lib.stride_tricks.sliding_window_view(stream, context + 1)[
            ::context
        ]
        order = np.random.default_rng([self.settings.seed, self.steps]).permutation(
            num_windows
        )
        while len(order):
            batch_tokens = min(
                MIN_BATCH_TOKENS + BATCH_GROWTH * self.steps, MAX_BATCH_TOKENS
            )
            batch, order = np.split(order, [max(batch_tokens // context, 1)])
            self._descend(self.gradient(self.symbol_of.take(windows[batch]))[1])
            self.steps += 1

    def _descend(self, gradient: np.ndarray) -> None:
        """Apply one Adagrad step in place, in tiles that fit the CPU cache. Overwrites ``gradient``."""
        limit = MAX_LOGIT / self.settings.dimensions
        for tile in _tile_slices(len(gradient), len(self.state)):
            (params, sum_squares), update = self.state[:, tile], gradient[tile]
            scale = update * update
            sum_squares += scale
            update *= self.settings.learning_rate
            update /= np.sqrt(sum_squares, out=scale)
            params -= update
            np.clip(params, -limit, limit, out=params)

    def gradient(self, symbols: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the log loss of predicting all but the first symbol of each row, and its flat gradient."""
        flat_grad = np.zeros_like(self.state[0])
        weights = self.weights(self.state[0])
        grads = self.weights(flat_grad)
        inputs = np.ascontiguousarray(symbols[:, :-1])
        tiles = list(_attention_forward(weights, inputs, inputs.shape[1]))
        hidden = np.concatenate([tile.hidden for tile in tiles])
        log_probs, upstream = self._predict(
            weights, hidden, symbols[:, 1:].ravel(), grads
        )
        for tile, start in zip(tiles, range(0, len(hidden), len(tiles[0].hidden))):
            _attention_backward(
                weights, grads, tile, upstream[start : start + len(tile.hidden)]
            )
        # View as complex numbers to scatter-add two dimensions at a time.
        for sums, terms in zip(
            grads.embeddings.view(np.complex64).T, upstream.view(np.complex64).T
        ):
            np.add.at(sums, inputs.ravel(), terms)
        return -float(log_probs.sum(dtype=np.float64)), flat_grad

    def _predict(
        self,
        weights: Weights,
        hidden: np.ndarray,
        targets: np.ndarray,
        grads: Weights | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each target's log probability and, if ``grads`` is given, the hidden state gradients.

        Output layer gradients are accumulated into ``grads``.
        """
        classes = self.class_of.take(targets)
        order = np.argsort(classes, kind="stable")
        hidden, targets, classes = (
            array.take(order, axis=0) for array in (hidden, targets, classes)
        )
        d_hidden = grads and np.zeros_like(hidden)
        log_probs = _softmax(
            hidden,
            classes,
            weights.class_output,
            self.class_prior,
            grads and (d_hidden, grads.class_output),
        )
        row_offsets = np.searchsorted(
            classes, np.arange(len(self.class_bounds))
        ).tolist()
        class_offsets = self.class_bounds.tolist()
        for rows, members in zip(
            map(slice, row_offsets, row_offsets[1:]),
            map(slice, class_offsets, class_offsets[1:]),
        ):
            grad_buffers = grads and (d_hidden[rows], grads.symbol_output[members])
            output = weights.symbol_output[members]
            prior = self.symbol_prior[members]
            log_probs[rows] += _softmax(
                hidden[rows], targets[rows] - members.start, output, prior, grad_buffers
            )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return log_probs[inverse_order], grads and d_hidden.take(inverse_order, axis=0)


class _AttentionActivations(NamedTuple):
    """Hidden states for a tile of windows, plus the activations saved for the backward pass."""

    hidden: np.ndarray
    vectors: np.ndarray
    keys: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    mixed: np.ndarray


def _attention_forward(
    weights: Weights, inputs: np.ndarray, query_len: int
) -> Iterator[_AttentionActivations]:
    """Compute causal attention for each window's last ``query_len`` positions, in tiles that fit the CPU cache."""
    context = inputs.shape[1]
    dim = weights.embeddings.shape[1]
    distance = np.subtract.outer(
        np.arange(context - query_len, context), np.arange(context)
    )
    mask = np.exp(weights.distance_bias)[distance] * (distance >= 0)
    ones = np.ones(context, np.float32)
    # A query depends only on its symbol, so compute it once per distinct symbol.
    symbols = np.flatnonzero(np.bincount(inputs[:, -query_len:].ravel()))
    query_table = np.empty_like(weights.embeddings)
    query_table[symbols] = np.tanh(
        weights.embeddings.take(symbols, axis=0) @ weights.query
    )
    for windows in _tile_slices(len(inputs), context * dim):
        vectors = weights.embeddings.take(inputs[windows], axis=0)
        residual = vectors[:, -query_len:].reshape(-1, dim)
        keys = vectors.transpose(0, 2, 1)
        queries = query_table.take(inputs[windows, -query_len:].ravel(), axis=0)
        attention = fast_exp2((_LOG2_E * queries).reshape(-1, query_len, dim) @ keys)
        attention *= mask
        attention *= 1 / (attention.reshape(-1, context) @ ones).reshape(
            -1, query_len, 1
        )
        attended = (attention @ vectors).reshape(-1, dim)
        hidden = attended @ weights.value
        hidden += residual
        yield _AttentionActivations(
            np.tanh(hidden, out=hidden), vectors, keys, queries, attention, attended
        )


def _attention_backward(
    weights: Weights, grads: Weights, tile: _AttentionActivations, upstream: np.ndarray
) -> None:
    """Accumulate attention parameter gradients, and backpropagate ``upstream`` to the embeddings in place."""
    hidden, vectors, keys, queries, attention, attended = tile
    upstream *= 1 - hidden * hidden
    grads.value[:] += attended.T @ upstream
    d_attended = upstream @ weights.value.T.copy()
    d_logits = d_attended.reshape(vectors.shape) @ keys
    d_logits -= ((d_attended * attended) @ np.ones_like(attended[0])).reshape(
        len(vectors), -1, 1
    )
    d_logits *= attention
    distance = np.subtract.outer(*[np.arange(vectors.shape[1])] * 2)
    grads.distance_bias[:] += np.bincount(
        np.abs(distance).ravel(), d_logits.sum(axis=0).ravel()
    )
    d_queries = (d_logits @ vectors).reshape(hidden.shape)
    d_queries *= 1 - queries * queries
    grads.query[:] += vectors.reshape(hidden.shape).T @ d_queries
    upstream += (
        attention.transpose(0, 2, 1) @ d_attended.reshape(vectors.shape)
    ).reshape(hidden.shape)
    upstream += (d_logits.transpose(0, 2, 1) @ queries.reshape(vectors.shape)).reshape(
        hidden.shape
    )
    upstream += d_queries @ weights.query.T.copy()


def _softmax(
    hidden: np.ndarray,
    targets: np.ndarray,
    output: np.ndarray,
    prior: np.ndarray,
    grads: tuple[np.ndarray, np.ndarray] | None,
) -> np.ndarray:
    """Return target log probabilities, adding the loss gradients for ``hidden`` and ``output`` to any ``grads``."""
    scaled_output = np.multiply(output.T, _LOG2_E, order="C")
    target_priors = prior.take(targets)
    weighted_output = grads and prior[:, None] * output
    target_exps, normalizers = np.empty((2, len(hidden)), np.float32)
    for rows in _tile_slices(len(hidden), len(prior)):
        exp_logits = fast_exp2(hidden[rows] @ scaled_output)
        target_idx = np.arange(0, exp_logits.size, len(prior)) + targets[rows]
        target_exps[rows], normalizers[rows] = (
            exp_logits.take(target_idx),
            exp_logits @ prior,
        )
        if grads:
            d_hidden, d_output = grads
            exp_logits.ravel()[target_idx] = (
                target_exps[rows] - normalizers[rows] / target_priors[rows]
            )
            exp_logits *= (1 / normalizers[rows])[:, None]
            d_hidden[rows] += exp_logits @ weighted_output
            d_output += prior[:, None] * (exp_logits.T @ hidden[rows])
    return np.log(target_exps * target_priors) - np.log(normalizers)


def fast_exp2(values: np.ndarray) -> np.ndarray:
    """Compute ``2 ** values`` in place for float32 values between -120 and 120, to at least five significant digits.

    Exponentials are the model's largest cost, and NumPy only vectorizes them on x86. Elsewhere, each value is split
    into an integer part, which is added to the float's exponent, and a fraction, which uses a rational approximation.
    """
    if _HAS_VECTOR_EXP:
        values *= math.log(2)
        return np.exp(values, out=values)
    scratch = np.rint(values)
    exponents = scratch.astype(np.int32)
    exponents *= 1 << _FRACTION_BITS
    values -= scratch
    np.square(values, out=scratch)
    scratch += _POWER_A
    values *= _POWER_B
    denominators = scratch - values
    values += scratch
    values /= denominators
    bits = values.view(np.int32)
    bits += exponents
    return values


def _tile_slices(num_rows: int, cells_per_row: int) -> Iterator[slice]:
    step = max(CACHED_CELLS // cells_per_row, 1)
    return (slice(start, start + step) for start in range(0, num_rows, step))

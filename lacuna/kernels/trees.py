"""Histogram-based gradient boosting kernels, run by each task on its block of rows.

Each block aggregates its rows into a sparse histogram. Histograms are additive, and the next splits depend
only on their sum, so an ensemble's training rows can be partitioned into any number of blocks.

Growing one tree level per pass would take ``trees * depth`` passes. Instead, ``depth`` trees are pipelined,
each one level behind the previous, and every pass completes one. Upper splits therefore use gradients that are
stale by a few trees, while leaf values always use current ones, and training takes ``trees + depth - 1`` passes.

Nodes use binary heap indexing: the root is 1 and the children of ``i`` are ``2i`` and ``2i + 1``. The in-progress
trees are all at different levels, so they share one index space.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

MAX_BINS = 255
SCORING_BATCH_ROWS = 256
WORD_NODES = 64
JOINT_DEPTH = 6
ROWS_PER_SUM = 2

# Sparse format: the observed bin keys, a bitmap of the (node, key) cells with nonzero sums, and those sums.
Histogram = tuple[np.ndarray, np.ndarray, np.ndarray]


class BoostingSettings(NamedTuple):
    """Gradient boosting hyperparameters. ``depth`` must be between 2 and 7."""

    trees: int = 150
    learning_rate: float = 0.05
    depth: int = 5
    min_leaf_rows: int = 20
    l2_penalty: float = 1.0
    seed: int = 42

    @property
    def passes(self) -> int:
        return self.trees + self.depth - 1


class Binning(NamedTuple):
    """Maps a feature to bin indices: numeric features by upper ``edges``, categorical ones with a bin per category.

    Categorical features have an extra final bin for unknown categories, which have a negative code.
    """

    edges: Sequence[float] | None = None
    categories: int = 0

    @property
    def width(self) -> int:
        return 1 + (self.categories if self.edges is None else len(self.edges))

    def apply(self, values: np.ndarray) -> np.ndarray:
        bins = (
            values % self.width
            if self.edges is None
            else np.searchsorted(self.edges, values)
        )
        return bins.astype(np.min_scalar_type(self.width - 1))


class Columns(NamedTuple):
    """A block's ``bins`` by column and row, each column's observed bins (``occurring``), and indices into those.

    The indices are stored in ``places``, which is None for columns with few enough bins to aggregate directly.
    """

    bins: np.ndarray
    occurring: Sequence[np.ndarray]
    places: Sequence[np.ndarray | None]

    @classmethod
    def of(cls, bins: np.ndarray) -> Columns:
        observed_bins = [np.flatnonzero(np.bincount(column)) for column in bins]
        dense_indices = [
            (
                np.searchsorted(observed, column).astype(bins.dtype)
                if observed[-1] > MAX_BINS
                else None
            )
            for observed, column in zip(observed_bins, bins)
        ]
        return cls(bins, observed_bins, dense_indices)

    def bundles(self) -> Iterator[tuple[dict[int, int], np.ndarray]]:
        """Bundle low-cardinality columns, yielding the bin count per column and each row's combined bin index."""
        sizes = [
            int(seen[-1]) + 1 if idx is None else len(seen)
            for seen, idx in zip(self.occurring, self.places)
        ]
        shape, bundle_bins = {}, 0
        for size, col_idx in sorted(zip(sizes, range(len(sizes)))):
            if shape and size * math.prod(shape.values()) > MAX_BINS:
                yield shape, bundle_bins
                shape = {}
            column_bins = (
                self.bins[col_idx]
                if self.places[col_idx] is None
                else self.places[col_idx]
            )
            bundle_bins = bundle_bins * size + column_bins if shape else column_bins
            shape[col_idx] = size
        yield shape, bundle_bins


class SplitStep(NamedTuple):
    """The splits from one pass. Each node has a split ``column`` and a per-bin bitmap at its offset in ``to_right``."""

    column: np.ndarray
    offsets: np.ndarray
    to_right: np.ndarray
    leaf_values: np.ndarray

    @classmethod
    def stacked(cls, steps: Sequence[tuple]) -> SplitStep:
        """Stack the steps of all passes, with one row per pass and the bitmaps concatenated."""
        columns, offsets, to_right, leaf_values = zip(*steps)
        starts = np.cumsum([0, *map(len, to_right)])[:-1, None]
        return cls(
            np.stack(columns),
            np.stack(offsets) + starts,
            np.concatenate(to_right),
            np.stack(leaf_values),
        )


class TrainingState(NamedTuple):
    """A block's per-row training state: the current ``nodes`` by level, and the raw scores."""

    nodes: np.ndarray
    scores: np.ndarray

    @classmethod
    def start(cls, rows: int, base_score: float, depth: int) -> TrainingState:
        return cls(
            np.repeat(1 << np.arange(depth, dtype=np.uint8)[:, None], rows, axis=1),
            np.full(rows, base_score),
        )

    def advance(self, bins: np.ndarray, step: SplitStep) -> TrainingState:
        """Move every row down one level in each in-progress tree, and add the completed tree's output to its score."""
        children = 2 * self.nodes + _split_directions_by_level(bins, self.nodes, step)
        scores = self.scores + step.leaf_values.take(
            children[-1] - len(step.leaf_values)
        )
        return TrainingState(np.vstack([self.nodes[0], children[:-1]]), scores)

    def slopes(self, targets: np.ndarray, resolution: float) -> np.ndarray:
        """Return gradients (real part) and Hessians (imaginary part): logistic loss for booleans, else squared loss.

        Values are quantized to multiples of ``resolution``, a power of two, so their sums are exact in any order.
        """
        grad_hess = np.empty(len(targets), dtype=complex)
        if targets.dtype == bool:
            probs = 1 / (1 + np.exp(-self.scores))
            gradients, grad_hess.imag = (
                probs - targets,
                np.ceil(probs * (1 - probs) / resolution) * resolution,
            )
        else:
            gradients, grad_hess.imag = self.scores - targets, 1
        gradients /= resolution
        np.multiply(np.rint(gradients, out=gradients), resolution, out=grad_hess.real)
        return grad_hess

    def paths(self, max_paths: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each group of levels, yield a path id encoding each row's nodes, and the nodes for each path id.

        Aggregating by path id and then marginalizing over levels reduces the work per row. Successive trees are
        similar, so few paths occur. Levels form one group if that gives at most ``max_paths``, and pairs otherwise.
        """
        depth = len(self.nodes)
        if 3 < depth <= JOINT_DEPTH and max_paths >= 1 << depth:
            paths = self._numbered(range(1, depth))
            seen = np.bincount(paths) > 0
            if seen.sum() <= max_paths:
                yield (seen.cumsum() - 1).take(paths, mode="clip"), _decode_paths(
                    np.flatnonzero(seen), range(1, depth)
                )
                return
        for upper_level in range(1, depth // 2 + 1):
            levels = sorted({upper_level, depth - upper_level})
            yield self._numbered(levels), _decode_paths(
                np.arange(1 << sum(levels)), levels
            )

    def _numbered(self, levels: Sequence[int]) -> np.ndarray:
        paths = np.zeros(len(self.scores), np.uint16)
        for level in levels:
            paths *= 1 << level
            paths += self.nodes[level] - (1 << level)
        return paths.astype(np.intp)

    def histogram(
        self,
        columns: Columns,
        grad_hess: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
    ) -> Histogram:
        """Sum the weighted gradients and Hessians by node and observed bin.

        Each column's bin keys start at its entry in ``offsets``. An extra final key holds each node's weighted row count.
        """
        keys = np.concatenate([*map(np.add, columns.occurring, offsets), offsets[-1:]])
        bundles = list(columns.bundles())
        starts = np.cumsum([0, *(math.prod(shape.values()) for shape, _ in bundles)])
        width = starts[-1] + 1
        grad_hess = grad_hess * weights
        sums = np.zeros((1 << len(self.nodes), width), dtype=complex)
        cell_indices = np.empty(len(grad_hess), np.intp)
        for paths, nodes in self.paths(
            len(grad_hess) * len(bundles) // (ROWS_PER_SUM * width)
        ):
            path_sums = np.zeros(nodes.shape[1] * width, dtype=complex)
            path_sums[width - 1 :: width] = np.bincount(paths, weights, nodes.shape[1])
            paths *= width
            for start, (_, bundle_bins) in zip(starts, bundles):
                np.add.at(
                    path_sums[start:],
                    np.add(paths, bundle_bins, out=cell_indices),
                    grad_hess,
                )
            for row, path_nodes in zip(path_sums.reshape(-1, width), nodes.T.tolist()):
                for node in path_nodes:
                    sums[node] += row
        sums[1] = sums[2] + sums[3]
        by_column = {}
        for start, stop, (shape, _) in zip(starts, starts[1:], bundles):
            grid = sums[:, start:stop]
            for col_idx, size in shape.items():
                grid = grid.reshape(len(sums), size, -1)
                by_column[col_idx], grid = (
                    grid.sum(axis=2) if grid.shape[2] > 1 else grid[:, :, 0]
                ), grid.sum(axis=1)
                if size > len(columns.occurring[col_idx]):
                    by_column[col_idx] = by_column[col_idx].take(
                        columns.occurring[col_idx], axis=1
                    )
        return _to_sparse(
            keys, np.hstack([*map(by_column.get, range(len(by_column))), sums[:, -1:]])
        )


def add_histograms(one: Histogram, other: Histogram) -> Histogram:
    """Add two blocks' histograms, which may have different bins."""
    (keys, sums), (other_keys, other_sums) = _to_dense(one), _to_dense(other)
    if np.array_equal(keys, other_keys):
        return _to_sparse(keys, sums + other_sums)
    merged_keys = np.union1d(keys, other_keys)
    totals = np.zeros((len(merged_keys), len(sums)), dtype=complex)
    totals[np.searchsorted(merged_keys, keys)] = sums.T
    totals[np.searchsorted(merged_keys, other_keys)] += other_sums.T
    return _to_sparse(merged_keys, totals.T)


def merge_histograms(
    acc: dict[int, Histogram], histograms: Iterable[tuple[int, Histogram]]
) -> dict[int, Histogram]:
    """Sum histograms by key into ``acc``, in place."""
    for key, histogram in histograms:
        acc[key] = add_histograms(acc[key], histogram) if key in acc else histogram
    return acc


def get_bin_offsets(binnings: Sequence[Binning]) -> np.ndarray:
    """Return the key of each column's first bin, followed by the total number of bins."""
    return np.cumsum([0, *(binning.width for binning in binnings)])


def find_best_splits(
    histogram: Histogram,
    binnings: Sequence[Binning],
    settings: BoostingSettings,
    passes_done: int,
) -> SplitStep:
    """Find the split with the highest second-order gain for every node, and compute the new leaf values.

    Each node sorts categories by gradient-to-Hessian ratio, which makes the optimal subset a prefix. Unknown categories
    and those below the minimum leaf size take the node's own ratio, so they stay on the same side of the split.
    """
    (keys, sums), bin_offsets = _to_dense(histogram), get_bin_offsets(binnings)
    starts = np.searchsorted(keys, bin_offsets)
    nodes = np.arange(len(sums))
    left = np.empty_like(sums[:, :-1])
    total = sums[:, : starts[1]].sum(axis=1)
    # A child's fraction of the Hessian approximates its fraction of the rows; for regression this is exact.
    min_hessian = (
        total.imag * (settings.min_leaf_rows - 0.5) / np.maximum(sums[:, -1].real, 1)
    )[:, None]

    def grad_ratio(grad_hess: np.ndarray) -> np.ndarray:
        return grad_hess.real / (grad_hess.imag + settings.l2_penalty)

    def leaf_gain(grad_hess: np.ndarray) -> np.ndarray:
        return grad_hess.real * grad_ratio(grad_hess)

    node_ratio = grad_ratio(total)
    category_stats = {}
    can_split = np.ones(left.shape, bool)
    for col_idx, (binning, start, stop) in enumerate(zip(binnings, starts, starts[1:])):
        hist = sums[:, start:stop]
        if binning.edges is None:
            codes = keys[start:stop] - bin_offsets[col_idx]
            ratios = np.where(
                (hist.imag > min_hessian) & (codes < binning.categories),
                grad_ratio(hist),
                node_ratio[:, None],
            )
            order = nodes[:, None], ratios.argsort(axis=1)
            hist, can_split[:, start : stop - 1] = (
                hist[order],
                np.diff(ratios[order]) > 0,
            )
            category_stats[col_idx] = codes, ratios, ratios[order]
        hist.cumsum(axis=1, out=left[:, start:stop])
    right = total[:, None] - left

    gains = (leaf_gain(left) + leaf_gain(right)) * (
        can_split & (np.minimum(left.imag, right.imag) > min_hessian)
    )
    best_idx = gains.argmax(axis=1)
    has_split = gains[nodes, best_idx] > leaf_gain(total)
    best_left = np.where(has_split, left[nodes, best_idx], total)
    leaf_sums = np.column_stack([best_left, total - best_left])[
        len(sums) // 2 :
    ].ravel()
    column = np.where(
        has_split,
        np.searchsorted(starts, best_idx, side="right") - 1,
        np.diff(bin_offsets).argmin(),
    )

    bitmap_sizes = (np.diff(bin_offsets)[column] + 7) // 8
    offsets = bitmap_sizes.cumsum() - bitmap_sizes
    to_right = np.zeros(8 * bitmap_sizes.sum(), bool)
    for node, col_idx, split_idx, offset in np.column_stack(
        [nodes, column, best_idx, offsets]
    )[has_split].tolist():
        directions = to_right[8 * offset :][: binnings[col_idx].width]
        if col_idx in category_stats:
            codes, ratios, sorted_ratios = category_stats[col_idx]
            directions[:] = node_ratio[node] > (
                threshold := sorted_ratios[node, split_idx - starts[col_idx]]
            )
            directions[codes] = ratios[node] > threshold
        else:
            directions[keys[split_idx] - bin_offsets[col_idx] + 1 :] = True
    learning_rate = settings.learning_rate if passes_done >= settings.depth - 1 else 0.0
    return SplitStep(
        column,
        offsets,
        np.packbits(to_right, bitorder="little"),
        -learning_rate * grad_ratio(leaf_sums),
    )


def predict_ensemble(steps: SplitStep, bins: np.ndarray) -> np.ndarray:
    """Sum each row's leaf values over the stacked steps. Level ``d`` of tree ``t`` comes from pass ``t + d``."""
    num_passes, num_leaves = steps.leaf_values.shape
    depth, totals = num_leaves.bit_length() - 1, []
    tree_offsets = num_leaves * np.arange(num_passes - depth + 1)[:, None]
    for batch in np.array_split(bins, bins.shape[1] // SCORING_BATCH_ROWS + 1, axis=1):
        batch, nodes = np.ascontiguousarray(batch), 1
        for level in range(depth):
            nodes = 2 * nodes + _split_directions(
                batch, tree_offsets + num_leaves * level + nodes, steps
            )
        # Summing in tree order gives identical rows bit-identical totals, regardless of their batch.
        running_totals = steps.leaf_values.take(
            tree_offsets + num_leaves * (depth - 2) + nodes
        ).cumsum(axis=0)
        # Copy the last row, since a view would keep the whole cumulative array in memory.
        totals.append(running_totals[-1].copy())
    return np.concatenate(totals)


def _decode_paths(paths: np.ndarray, levels: Sequence[int]) -> np.ndarray:
    """Decode the path ids built in :meth:`TrainingState.paths` into nodes, indexed by level and path."""
    sizes = [1 << level for level in levels]
    return np.array(np.unravel_index(paths, sizes)) + np.array(sizes)[:, None]


def _split_directions(
    bins: np.ndarray, nodes: np.ndarray, step: SplitStep
) -> np.ndarray:
    """Return 1 where a row goes to the right child. ``nodes`` holds indices into the flattened step."""
    num_rows = bins.shape[1]
    bin_ids = bins.take((num_rows * step.column).take(nodes) + np.arange(num_rows))
    return (
        step.to_right.take(step.offsets.take(nodes) + (bin_ids >> 3))
        >> (bin_ids.astype(np.uint8, copy=False) & 7)
        & 1
    )


def _split_directions_by_level(
    bins: np.ndarray, nodes: np.ndarray, step: SplitStep
) -> np.ndarray:
    """Return 1 where a row goes to the right child of its node, for each level.

    Each bin maps to a bitmask of the nodes that route it right, so one lookup per column covers all levels.
    """
    directions = np.empty_like(nodes)
    for start in range(0, len(step.column), WORD_NODES):
        columns = step.column[start : start + WORD_NODES]
        bitmasks = np.zeros(bins.shape[1], np.min_scalar_type((1 << len(columns)) - 1))
        for col_idx in set(columns.tolist()):
            col_nodes = np.flatnonzero(columns == col_idx)
            packed = step.to_right[
                step.offsets[start + col_nodes, None]
                + np.arange(bins[col_idx].max() // 8 + 1)
            ]
            flags = (
                np.unpackbits(packed, axis=1, bitorder="little")
                << col_nodes.astype(bitmasks.dtype)[:, None]
            )
            bitmasks |= np.bitwise_or.reduce(flags).take(bins[col_idx], mode="clip")
        for level in range(len(nodes)):
            if start <= 1 << level < start + WORD_NODES:
                directions[level] = bitmasks >> nodes[level] - start
    return directions & 1


def _to_sparse(keys: np.ndarray, sums: np.ndarray) -> Histogram:
    nonzero = sums != 0
    return keys, np.packbits(nonzero, axis=1), sums.take(np.flatnonzero(nonzero))


def _to_dense(histogram: Histogram) -> tuple[np.ndarray, np.ndarray]:
    keys, bitmap, values = histogram
    sums = np.zeros((len(bitmap), len(keys)), dtype=complex)
    sums.ravel()[
        np.flatnonzero(np.unpackbits(bitmap, axis=1, count=len(keys)).view(bool))
    ] = values
    return keys, sums

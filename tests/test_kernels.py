"""Tests for the per-task NumPy kernels, run without Spark."""

import pickle
import tracemalloc
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import settings

from lacuna.kernels import trees


def fit_greedy_tree(x, categories, targets, depth, min_rows):
    """Return the fitted values of a regression tree that tries every threshold and category subset at each node."""
    category_splits = [
        np.isin(categories, subset)
        for size in (1, 2)
        for subset in combinations(range(5), size)
    ]
    splits = [x <= threshold for threshold in np.unique(x)] + category_splits
    splits = [left for left in splits if min_rows <= left.sum() <= len(left) - min_rows]

    def score_node(values):
        return values.sum() ** 2 / (len(values) + 1)

    best_split = max(
        splits,
        key=lambda left: score_node(targets[left]) + score_node(targets[~left]),
        default=None,
    )
    fitted = np.full(len(targets), targets.sum() / (len(targets) + 1))
    if (
        depth
        and best_split is not None
        and score_node(targets[best_split]) + score_node(targets[~best_split])
        > score_node(targets)
    ):
        for mask in (best_split, ~best_split):
            fitted[mask] = fit_greedy_tree(
                x[mask], categories[mask], targets[mask], depth - 1, min_rows
            )
    return fitted


@pytest.mark.parametrize("categories", [0, 1, 63, 64, 5_000])
def test_binning_assigns_separate_bins_to_each_category_and_unknowns(categories):
    binning = trees.Binning(categories=categories)
    assert binning.apply(np.arange(-1, categories)).tolist() == [
        categories,
        *range(categories),
    ]
    assert binning.width == categories + 1


@pytest.mark.parametrize("depth", [2, 3, 5, 6, 7])
def test_advance_routes_rows_to_child_nodes_with_bounded_memory(depth):
    rng = np.random.default_rng(depth)
    num_rows = 50_000
    num_nodes = 1 << depth
    bins = rng.integers(0, 304, (3, num_rows)).astype(np.uint16)
    split_bits = rng.random((num_nodes, 304)) < 0.5
    packed = np.packbits(split_bits, bitorder="little")
    step = trees.SplitStep(
        rng.integers(0, 3, num_nodes),
        38 * np.arange(num_nodes),
        packed,
        rng.normal(size=num_nodes),
    )
    nodes = np.array(
        [rng.integers(1 << level, 2 << level, num_rows) for level in range(depth)],
        np.uint8,
    )
    children = (
        2 * nodes + split_bits[nodes, bins[step.column[nodes], np.arange(num_rows)]]
    )
    state = trees.TrainingState(nodes, np.zeros(num_rows))
    tracemalloc.start()
    next_state = state.advance(bins, step)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (next_state.nodes[1:] == children[:-1]).all() and (
        next_state.scores == step.leaf_values[children[-1] - num_nodes]
    ).all()
    assert peak_bytes < 45 * num_rows


def test_feature_bundling_preserves_per_column_histograms():
    rng = np.random.default_rng(0)
    widths = [7, 300, 2, 1, 3, 40]
    bins = np.array([rng.permutation(3_000) % width for width in widths], np.uint16)
    nodes = np.array(
        [rng.integers(1 << level, 2 << level, 3_000) for level in range(4)], np.uint8
    )
    columns = trees.Columns.of(bins)
    gradients = rng.integers(-9, 9, 3_000) + 1j
    bin_offsets = np.cumsum([0, *widths])
    expected = np.zeros((16, bin_offsets[-1]), complex)
    np.add.at(
        expected,
        (nodes[:, None], bins + bin_offsets[:-1, None]),
        np.tile(gradients, (4, 6, 1)),
    )
    histogram = trees.TrainingState(nodes, np.zeros(3_000)).histogram(
        columns, gradients, np.ones(3_000), bin_offsets
    )
    assert len(list(columns.bundles())) == 3
    assert (trees._to_dense(histogram)[1][:, :-1] == expected).all()


@pytest.mark.parametrize("depth", [4, 5, 6])
def test_batching_levels_of_similar_trees_preserves_histograms(depth):
    rng = np.random.default_rng(depth)
    num_rows = 20_000
    bins = rng.integers(0, 30, (2, num_rows)).astype(np.uint8)
    positions = rng.random(num_rows)
    nodes = np.array(
        [(1 + positions ** (1 + level / 9)) * (1 << level) for level in range(depth)]
    ).astype(np.uint8)
    state = trees.TrainingState(nodes, np.zeros(num_rows))
    gradients = rng.integers(-9, 9, num_rows) + 1j
    bin_offsets = 30 * np.arange(3)
    expected = np.zeros((1 << depth, 60), complex)
    np.add.at(
        expected,
        (nodes[:, None], bins + bin_offsets[:-1, None]),
        np.tile(gradients, (depth, 2, 1)),
    )
    histogram = state.histogram(
        trees.Columns.of(bins), gradients, np.ones(num_rows), bin_offsets
    )
    assert (len(list(state.paths(100))), len(list(state.paths(1)))) == (1, depth // 2)
    assert (trees._to_dense(histogram)[1][:, :-1] == expected).all()


def test_block_uses_one_byte_per_bin_index_and_histogram_omits_empty_bins():
    bins = np.random.default_rng(0).choice([0, 3, 200], (6, 10_000)).astype(np.uint8)
    columns = trees.Columns.of(bins)
    ones = np.ones(10_000)
    histogram = trees.TrainingState.start(10_000, 0.0, 2).histogram(
        columns, ones + 1j, ones, 256 * np.arange(7)
    )
    keys, sums = trees._to_dense(histogram)
    assert len(pickle.dumps(tuple(columns))) < 1.1 * bins.size
    assert list(keys[:4]) == [0, 3, 200, 256] and list(sums[1, :3].real) == list(
        np.bincount(bins[0])[[0, 3, 200]]
    )

"""Test optimised random forest sampling, tree traversal and histograms against naive implementations."""

import numpy as np
import pytest

from matchcast.ml import forests, trees
from matchcast.ml.growth import TreeBatchBuilder, TreeParams, ShardSample
from matchcast.ml.passes import Shard


def random_shard(num_rows):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, num_rows, np.int8)
    bins = rng.integers(0, trees.NUM_BINS, (4, num_rows), np.uint8)
    return Shard(np.arange(num_rows) - 7, labels, np.zeros(num_rows, int), bins)


def test_bootstrap_rarely_needs_full_precision_draws(monkeypatch):
    shard = random_shard(300_000)
    tree = forests.RandomForestFit([0], [3], TreeParams(4, 2, bagged=True), 1)
    call_sizes = []
    monkeypatch.setattr(
        forests,
        "uniform",
        lambda keys, ids: call_sizes.append(len(ids)) or trees.uniform(keys, ids),
    )
    sample = tree.bootstrap(shard)
    draws = trees.uniform(trees.splitmix64(tree.keys, -1), shard.game_ids)
    counts = (draws > forests._POISSON_CDF[:, None]).sum(axis=0)
    assert np.array_equal(sample.rows, np.flatnonzero(counts)) and np.array_equal(
        sample.hess, counts[counts > 0]
    )
    assert 0 < call_sizes[0] < 100


def test_bitset_traversal_matches_row_wise_traversal():
    shard = random_shard(1003)
    tree = forests.RandomForestFit(
        [0], [0], TreeParams(4, 2, bagged=True, min_leaf=9), 1
    )
    state = {}
    while tree.wanted:
        tree.advance(tree.decide(tree.sums(shard, state)))
    rows = np.arange(0, 1003, 2)
    bitsets = trees.compute_split_bitsets(shard.values)
    for depth in range(9):
        expected = trees.RoutingTable(tree.nodes, shard.values).descend(
            np.zeros_like(rows), rows, depth
        )
        assert np.array_equal(
            trees.traverse_with_bitsets(tree.nodes, bitsets, rows, depth), expected
        )


@pytest.mark.parametrize("rows, times", [(2**17 - 1, 2), (2**17, 1), (2**16, 4)])
def test_histograms_are_exact_around_bit_packing_limits(rows, times):
    bins = np.zeros((3, rows), np.uint8)
    weights = np.full(rows, float(times))
    builder = TreeBatchBuilder(np.zeros(1, np.uint64), TreeParams(3, 3, bagged=True))
    for sign in (-1, 1):
        actual = builder.histograms(
            bins,
            ShardSample(
                np.zeros(rows, int), np.arange(rows), sign * weights / 2, weights
            ),
        )
        assert (
            actual[:, 0, :, 0].T.tolist()
            == [[rows, sign * rows * times / 2, rows * times]] * 3
        )

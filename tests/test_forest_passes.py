"""Test that random forest passes keep sampling and payloads small while matching single-task training."""

import pickle

import numpy as np
import pytest

from matchcast.ml import forests
from matchcast.ml.growth import TreeParams
from matchcast.ml.passes import Shard
from matchcast.ml.trees import NUM_BINS

TREE_RULES = TreeParams(9, 3, bagged=True, max_depth=9)


@pytest.fixture
def shard():
    rng = np.random.default_rng(0)
    ids = np.arange(9000)
    return Shard(
        ids,
        rng.integers(0, 2, len(ids), np.int8),
        ids % 3,
        rng.integers(0, NUM_BINS, (9, 9000), np.uint8),
    )


def test_folds_share_bootstrap_sampling_within_a_tree(shard, monkeypatch):
    original_uniform, calls = forests.uniform, []
    monkeypatch.setattr(
        forests, "uniform", lambda *args: calls.append(args) or original_uniform(*args)
    )
    samples = [
        forests.RandomForestFit([fold], [0], TREE_RULES, 1).bootstrap(shard)
        for fold in range(3)
    ]
    assert len(calls) == 1 and [
        set(shard.folds[sample.rows]) for sample in samples
    ] == [{0}, {1}, {2}]


def test_histograms_track_row_counts_separately_from_bootstrap_weights(shard):
    tree = forests.RandomForestFit([0, 1], [0], TreeParams(9, 9, bagged=True), 1)
    sample = tree.bootstrap(shard)
    weights = (None, sample.grad, sample.hess)
    bins = shard.values[:, sample.rows]
    assert np.array_equal(
        tree.sums(shard, {})[:, 0],
        [[np.bincount(feature, w) for feature in bins] for w in weights],
    )


def test_compact_task_payloads_preserve_histograms(shard):
    tree = forests.RandomForestFit([0, 1], [0], TREE_RULES, 1)
    state = {}
    while tree.wanted:
        task_fit = tree.for_one_pass()
        expected = tree.sums(shard, state)
        size_ratio = len(pickle.dumps(task_fit)) / len(pickle.dumps(tree))
        payload = task_fit.compact(task_fit.sums(shard, {}))
        assert (
            np.array_equal(payload, expected) and payload.nbytes == expected.nbytes / 2
        )
        tree.advance(task_fit.decide(expected))
    assert size_ratio < 1 / 3 and tree.nodes["depth"].max() == 9
    assert tree.compact(np.full((3, 1), 2.0**24 + 1)).tolist() == [[2**24 + 1]] * 3

"""Test that row subsampling is computed once per boosting round and shared across folds."""

import numpy as np

from matchcast.ml import boosting, trees
from matchcast.ml.forecasters import GradientBoostedModel
from matchcast.ml.growth import TreeParams
from matchcast.ml.passes import Shard


def test_folds_share_row_subsampling_within_a_round(monkeypatch):
    game_ids, calls = np.arange(40_000), []
    shard = Shard(
        game_ids,
        np.ones(len(game_ids), np.int8),
        game_ids % 3,
        np.zeros((1, len(game_ids)), np.uint8),
    )
    initial_model = GradientBoostedModel(
        np.zeros((1, trees.NUM_BINS - 1)),
        np.zeros(0, trees.NODE_DTYPE),
        np.zeros((0, 1)),
        0.0,
    )
    monkeypatch.setattr(
        boosting,
        "draws_by_game",
        lambda *args: calls.append(args) or trees.draws_by_game(*args),
    )
    for fold in range(3):
        fit = boosting.GradientBoostingFit(
            {(fold,): initial_model}, 1, TreeParams(1, 1), 0.8, 42
        )
        state = {}
        fit.sums(shard, state)
        is_sampled = trees.uniform(trees.splitmix64(fit._key, -1), game_ids) < 0.8
        assert np.array_equal(
            state["sample"].rows, np.flatnonzero(is_sampled & (shard.folds == fold))
        )
    assert len(calls) == 1

"""Test that all folds of a random forest tree are scheduled together, so their rows are sampled only once."""

import numpy as np

from matchcast.ml import passes
from matchcast.ml.forests import RandomForestFit
from matchcast.ml.growth import TreeParams


def test_folds_of_a_tree_are_contiguous_in_one_fit_group(spark):
    shards = passes.ShardTable(spark.range(1), 2)
    params = TreeParams(4, 2, bagged=True)
    fits = [
        RandomForestFit([fold], [tree], params, 1)
        for fold in range(3)
        for tree in range(7)
    ]
    fit_groups = passes._assign_fit_groups(
        {fit_id: (shards, fit) for fit_id, fit in enumerate(fits)}
    )
    tree_ids = [fit_id % 7 for group in fit_groups for fit_id in group.fits]
    assert (
        sorted(tree_ids[::3]) == list(range(7))
        and tree_ids[::3] == tree_ids[1::3] == tree_ids[2::3]
    )


def test_full_shard_cache_still_reuses_latest_array(monkeypatch):
    monkeypatch.setattr(passes, "SHARED_ARRAYS", 2)
    shard = passes.Shard(*[np.zeros(1)] * 4)
    cache_misses = []
    for key in "abaccadd":
        shard.once(key, lambda: cache_misses.append(key) or np.zeros(1))
    assert cache_misses == list("abcd")

"""Tests that candidate models truncated from a larger model match independently fitted ones."""

import numpy as np
import pandas as pd
import pytest

from matchcast.ml import fitting
from matchcast.ml.fitting import fit_all
from matchcast.ml.learners import Learner
from matchcast.ml.training_set import TrainingSet
from matchcast.ml.trees import prune_to_depth
from matchcast.ml.validation import cross_validate
from tests import brute_force

FEATURES = ["lead", "pace", "noise", "rest"]
GRIDS = {
    "forest": {"trees": [1, 3, 7], "max_depth": [1, 3, 7, None], "min_leaf": [1, 6]},
    "boosted_leafy": {"rounds": [1, 2, 4], "max_depth": [2, 3]},
}


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(11)
    games = pd.DataFrame(rng.normal(size=(450, 4)), columns=FEATURES)
    wins = rng.random(len(games)) < brute_force.sigmoid(games.lead * (1.5 + games.pace))
    return games.assign(game_id=games.index, label=wins.astype("int32"))


@pytest.fixture(scope="module")
def train(spark, table):
    return TrainingSet.build(
        spark.createDataFrame(table), FEATURES, folds=3, standardize=False
    )


def test_pruned_forest_matches_forest_trained_at_that_depth(train):
    models = fit_all(
        train,
        {
            depth: Learner("forest", trees=5, max_depth=depth)
            for depth in (1, 4, 7, None)
        },
    )
    assert models[None].nodes["depth"].max() > 7
    for depth in (1, 4, 7):
        assert (
            prune_to_depth(models[None].nodes, depth).tolist()
            == models[depth].nodes.tolist()
        )

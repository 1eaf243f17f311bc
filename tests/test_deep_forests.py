"""Test that deep forests trained on sharded data are stored in a table and match single-task training."""

import pickle

import numpy as np
import pandas as pd
import pytest

from matchcast.ml import branches, stored_trees
from matchcast.ml.bundle import Bundle, ModelSet
from matchcast.ml.fitting import fit
from matchcast.ml.forecasters import Average, CalibratedModel, Isotonic, score
from matchcast.ml.learners import Learner
from matchcast.ml.training_set import SHARD_ROWS_SETTING, TrainingSet
from matchcast.runtime import default_settings
from tests import brute_force

FEATURES = ["lead", "pace", "noise", "rest"]
DEEP_FOREST = Learner("forest", trees=4, max_depth=11, min_leaf=1)


@pytest.fixture(scope="module")
def sets(spark):
    rng = np.random.default_rng(3)
    games = pd.DataFrame(rng.normal(size=(900, 4)), columns=FEATURES)
    wins = rng.random(len(games)) < brute_force.sigmoid(games.lead * (1.5 + games.pace))
    examples_df = spark.createDataFrame(
        games.assign(game_id=games.index, label=wins.astype("int32"))
    )
    unsharded = TrainingSet.build(examples_df, FEATURES, folds=2, standardize=False)
    with default_settings(spark, {SHARD_ROWS_SETTING: "200"}):
        sharded = TrainingSet.build(examples_df, FEATURES, folds=2, standardize=False)
    sharded.store.thresholds = unsharded.store.thresholds
    return unsharded, sharded


def chances(train, model):
    return dict(score(train.rows, {"pred": model}).select("game_id", "pred").collect())


def test_deep_forest_stays_distributed_and_survives_save_and_load(
    spark, sets, monkeypatch, tmp_path
):
    monkeypatch.setattr(branches, "WAVE_ENTRIES", 3 * 900)
    monkeypatch.setattr(stored_trees, "WALKING_ROWS", 200)
    in_memory, distributed = (fit(train, DEEP_FOREST) for train in sets)
    assert (
        distributed.nodes.count == len(in_memory.nodes)
        and len(pickle.dumps(distributed)) < in_memory.nodes.nbytes / 4
    )
    assert distributed.gains == pytest.approx(in_memory.gains, abs=1e-9)

    ensemble = Average(
        {"only": CalibratedModel(distributed, Isotonic([0.0, 1.0], [0.0, 1.0]))}
    )
    Bundle({"all": ModelSet(sets[1].scaler, {"pred": ensemble})}).save(
        spark, str(tmp_path / "models")
    )
    loaded = Bundle.load(spark, str(tmp_path / "models")).segments["all"].models["pred"]
    assert chances(sets[1], loaded) == chances(sets[0], in_memory)
    assert score(sets[1].rows.where("label > 1"), {"pred": distributed}).collect() == []


def test_keeps_trees_that_finish_within_the_top_levels(sets):
    in_memory, distributed = (
        fit(train, DEEP_FOREST.using(min_leaf=200)) for train in sets
    )
    assert len(distributed) == 4 and chances(sets[1], distributed) == chances(
        sets[0], in_memory
    )

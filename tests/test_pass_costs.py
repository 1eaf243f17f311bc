"""Tests that multi-shard training passes avoid redundant work without changing the fitted models."""

import numpy as np
import pytest

from matchcast.ml import passes
from matchcast.ml.boosting import GradientBoostingFit, booster_rules
from matchcast.ml.fitting import fit, fit_all
from matchcast.ml.forecasters import GradientBoostedModel
from matchcast.ml.growth import TreeBatchBuilder, TreeParams, ShardSample
from matchcast.ml.learners import Learner
from matchcast.ml.training_set import SHARD_ROWS_SETTING, TrainingSet
from matchcast.ml.trees import NUM_BINS, NODE_DTYPE
from matchcast.runtime import default_settings

BOOSTER = Learner("boosted", rounds=2, max_depth=3)


@pytest.fixture(scope="module")
def sharded(spark):
    feature_exprs = ["sin(id) AS lead", "cos(3 * id) AS pace"]
    games = spark.range(400).selectExpr(
        "id AS game_id", *feature_exprs, "int(sin(id) > cos(7 * id)) AS label"
    )
    with default_settings(spark, {SHARD_ROWS_SETTING: "150"}):
        train = TrainingSet.build(games, ["lead", "pace"], folds=1, standardize=False)
    assert train.store.bins.count == 3
    return train


def test_boosting_runs_one_job_per_additional_tree_level(sharded, count_jobs):
    short_jobs, long_jobs = (
        count_jobs(lambda: fit(sharded, BOOSTER.using(rounds=rounds)))[0]
        for rounds in (1, 2)
    )
    assert long_jobs - short_jobs == 3


def test_shuffle_aggregation_and_checkpointing_do_not_change_models(
    sharded, monkeypatch
):
    learners = {"boosted": BOOSTER, "forest": Learner("forest", trees=2, max_depth=3)}
    expected = fit_all(sharded, learners)
    for name, value in {
        "FETCHED_SUMS": 0,
        "STORE_EVERY": 2,
        "CHECKPOINT_EVERY": 2,
    }.items():
        monkeypatch.setattr(passes, name, value)
    for name, model in fit_all(sharded, learners).items():
        assert np.array_equal(model.nodes, expected[name].nodes)


def test_task_without_cached_state_builds_histogram_for_smaller_sibling_only():
    rng, num_rows = np.random.default_rng(0), 500
    bins = rng.integers(0, NUM_BINS, (3, num_rows), np.uint8)
    shard = passes.Shard(
        np.arange(num_rows),
        (bins[0] > 9).astype(np.int8),
        np.zeros(num_rows, int),
        bins,
    )
    initial_model = GradientBoostedModel(
        np.zeros((3, NUM_BINS - 1)), np.zeros(0, NODE_DTYPE), np.zeros((0, 3)), 0.0
    )
    boosting_fit = GradientBoostingFit(
        {(0,): initial_model}, 1, booster_rules(BOOSTER.settings, 3), 1.0, 0
    )
    boosting_fit.advance(boosting_fit.decide(boosting_fit.sums(shard, {})))
    assert boosting_fit.sums(shard, {})[0, :, 0].sum(axis=1).tolist() == [
        np.count_nonzero(bins[0] <= 9)
    ]


def test_jointly_aggregated_features_get_separate_histograms():
    rng, num_rows = np.random.default_rng(1), 5000
    bins, (grad, hess) = (
        rng.integers(0, NUM_BINS, (5, num_rows), np.uint8),
        rng.integers(-9, 9, (2, num_rows)) / 8,
    )
    builder = TreeBatchBuilder(np.zeros(1, np.uint64), TreeParams(5, 5))
    actual = builder.histograms(
        bins, ShardSample(np.zeros(num_rows, int), np.arange(num_rows), grad, hess)
    )
    assert np.array_equal(
        actual[:, 0],
        [[np.bincount(col, weights) for col in bins] for weights in (None, grad, hess)],
    )


def test_neural_network_trains_on_row_major_float32_shards(sharded, monkeypatch):
    original_run, captured_fits = passes.run, []
    monkeypatch.setattr(
        passes, "run", lambda fits: captured_fits.extend(fits) or original_run(fits)
    )
    fit(sharded, Learner("neural", hidden_layers=(2,), passes=1))
    ((shards, _),) = captured_fits
    actual, source = (
        passes.Shard.unpack(s.table.first().shard).values
        for s in (shards, sharded.store.values)
    )
    assert (
        actual.dtype == np.float32
        and actual.T.flags.c_contiguous
        and np.array_equal(actual, source.astype(np.float32))
    )

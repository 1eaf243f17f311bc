"""Test that deep boosted trees on sharded data need few Spark jobs per tree and match level-wise training."""

import numpy as np
import pytest

from matchcast.ml import fitting, growth, passes
from matchcast.ml.fitting import fit
from matchcast.ml.growth import TreeBatchBuilder, TreeParams, ShardSample
from matchcast.ml.learners import Learner
from matchcast.ml.training_set import SHARD_ROWS_SETTING, TrainingSet
from matchcast.ml.trees import NUM_BINS, quantise
from matchcast.ml.validation import fit_folds
from matchcast.runtime import default_settings

LEAFWISE_BOOSTER = Learner("boosted_leafy", rounds=3, rate=0.5, min_leaf=3, l1=0.0)


@pytest.fixture(scope="module")
def sets(spark):
    features = {
        "lead": "sin(id)",
        "pace": "cos(3 * id)",
        "rest": "sin(id * id)",
        "home": "id % 2",
    }
    columns = [f"{expr} AS {name}" for name, expr in features.items()]
    games_df = spark.range(900).selectExpr(
        "id AS game_id", *columns, "int(sin(id) > 2 * cos(7 * id)) AS label"
    )
    unsharded = TrainingSet.build(games_df, list(features), folds=3, standardize=False)
    with default_settings(spark, {SHARD_ROWS_SETTING: "500"}):
        sharded = TrainingSet.build(
            games_df, list(features), folds=3, standardize=False
        )
    sharded.store.thresholds = unsharded.store.thresholds
    return unsharded, sharded


def assert_same_trees(actual, expected):
    assert actual.nodes.tolist() == expected.nodes.tolist() and np.array_equal(
        actual.gains, expected.gains
    )


def test_deep_tree_needs_fewer_jobs_than_levels(sets, count_jobs):
    num_jobs, model = count_jobs(lambda: fit(sets[1], LEAFWISE_BOOSTER))
    assert_same_trees(model, fit(sets[0], LEAFWISE_BOOSTER))
    assert (
        model.nodes["depth"].max() >= 8
        and num_jobs <= 5 * LEAFWISE_BOOSTER.settings["rounds"]
    )


@pytest.mark.parametrize("few_orders", [0, 4])
def test_sharded_matches_unsharded_with_folds_and_depth_limits(
    sets, monkeypatch, few_orders
):
    monkeypatch.setattr(fitting, "FEW_ORDERS_PER_CORE", few_orders)
    monkeypatch.setattr(passes, "STORE_EVERY", 3)
    learners = {
        "leafy": LEAFWISE_BOOSTER,
        "deep": Learner("boosted_sampled", rounds=2, max_depth=8),
    }
    expected, actual = (
        fit_folds({name: (learner, train) for name, learner in learners.items()})
        for train in sets
    )
    for name, models in expected.items():
        for fold, model in models.items():
            assert_same_trees(actual[name][fold], model)


def test_shuffled_rows_are_bounded_per_job_and_per_subtree(sets, monkeypatch):
    original_branches = passes._branches
    row_counts = []
    monkeypatch.setattr(passes, "SHUFFLED_ROWS", 600)
    monkeypatch.setattr(
        passes,
        "_branches",
        lambda *args: row_counts.append(args[2].values()) or original_branches(*args),
    )
    assert_same_trees(*(fit(train, LEAFWISE_BOOSTER) for train in sets))
    assert (
        row_counts
        and max(map(sum, row_counts)) <= 600
        and max(map(max, row_counts)) <= 500
    )


@pytest.mark.parametrize("max_cells", [growth.MAX_CELLS, 4 * NUM_BINS])
def test_histogram_passes_finish_incomplete_subtrees(monkeypatch, max_cells):
    monkeypatch.setattr(growth, "MAX_CELLS", max_cells)
    rng = np.random.default_rng(0)
    rows = np.arange(2000)
    bins = rng.integers(0, NUM_BINS, (2, 2000), np.uint8)
    grad = quantise(rng.normal(size=2000))
    hess = np.ones(2000)
    baseline, merged = (
        TreeBatchBuilder(
            np.zeros(1, np.uint64), TreeParams(2, 2, leaves=20, min_leaf=5)
        )
        for _ in range(2)
    )

    def run_pass(builder):
        builder.grow_from(
            builder.histograms(
                bins, ShardSample(np.zeros(2000, np.intp), rows, grad, hess)
            )
        )

    run_pass(merged)
    is_right = bins[merged.nodes["feature"][0]] > merged.nodes["cut"][0]
    masks = {1: ~is_right, 2: is_right}
    subtrees = {
        node: merged.branch(node, bins[:, mask].copy(), grad[mask], hess[mask])
        for node, mask in masks.items()
    }
    for subtree in subtrees.values():
        subtree["step"][subtree["depth"] > 0] = 0
    merged.graft(subtrees)
    assert merged.wanted and merged.passes > 2
    for builder in (baseline, merged):
        while builder.wanted:
            run_pass(builder)
    assert merged.harvest().tolist() == baseline.harvest().tolist()

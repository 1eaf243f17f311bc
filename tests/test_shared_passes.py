"""Tests that tree, logistic and neural models match brute force and are independent of sharding and scheduling."""

import numpy as np
import pandas as pd
import pytest

from matchcast.ml import boosting, fitting, growth, logistic, network, passes
from matchcast.ml.fitting import fit, fit_all, run_fit_requests
from matchcast.ml.forecasters import ACTIVATIONS, ScoringBatch, score
from matchcast.ml.learners import Learner, FitRequest
from matchcast.ml.training_set import SHARD_ROWS_SETTING, TrainingSet
from matchcast.ml.trees import binned, find_root_indices, compute_bin_thresholds
from matchcast.ml.validation import fit_folds
from tests import brute_force
from tests.tables import to_pandas

FEATURES = ["lead", "pace", "noise", "is_men"]
LEAFY = Learner(
    "boosted_leafy",
    rounds=3,
    rate=0.5,
    leaves=9,
    min_leaf=8,
    row_share=1.0,
    feature_share=1.0,
)


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(5)
    games = pd.DataFrame(rng.normal(size=(600, 3)), columns=FEATURES[:3])
    wins = rng.random(len(games)) < brute_force.sigmoid(games.lead * (1.5 + games.pace))
    return games.assign(
        is_men=games.index % 2, game_id=games.index, label=wins.astype("int32")
    )


@pytest.fixture(scope="module")
def examples(spark, table):
    return spark.createDataFrame(table)


@pytest.fixture(scope="module")
def train(examples):
    return TrainingSet.build(examples, FEATURES, folds=3, standardize=False)


def test_binning_is_exact_for_low_cardinality_and_equal_frequency_for_high():
    discrete = np.array([0.0] * 997 + [1, 2, 5])
    uniform = np.arange(3200.0)
    assert set(compute_bin_thresholds(discrete)) == {0.5, 1.5, 3.5} and set(
        compute_bin_thresholds(np.ones(9))
    ) == {1}
    assert set(
        np.bincount(binned([uniform], [compute_bin_thresholds(uniform)])[0])
    ) == {100}


def test_split_matches_hand_computed_values(spark):
    # At p = 0.5, six losses and two wins sum to gradient 2 and Hessian 2; the other child is symmetric.
    games = spark.range(16).selectExpr(
        "id AS game_id", "id DIV 8 AS home", "int(id BETWEEN 6 AND 13) AS label"
    )
    train = TrainingSet.build(games, ["home"], folds=1, standardize=False)
    stump = LEAFY.using(rounds=1, rate=0.1, l1=0.5, l2=1.0)
    limits = {"min_gain": 1.6, "min_leaf": 9, "min_leaf_weight": 2.1, "leaves": 1}
    models = fit_all(
        train,
        {
            "free": stump,
            **{name: stump.using(**{name: value}) for name, value in limits.items()},
        },
    )
    nodes = to_pandas(
        boosting.compute_node_stats(
            models["free"], train, boosting.booster_rules(stump.settings, 1)
        ),
        "path",
    )
    assert (nodes.feature["T"], nodes.threshold["T"], nodes.gain["T"]) == (
        "home",
        0.5,
        2 * 1.5**2 / 3,
    )
    assert list(nodes.value) == pytest.approx([0, -0.1 * 1.5 / 3, 0.1 * 1.5 / 3])
    assert [len(models[name].nodes) for name in limits] == [1] * 4


def test_leafwise_trees_match_best_first_reference(train, table):
    model = fit(train, LEAFY)
    log_odds = np.full(
        len(table), np.log(table.label.mean() / (1 - table.label.mean()))
    )
    nodes = to_pandas(
        boosting.compute_node_stats(
            model, train, boosting.booster_rules(LEAFY.settings, 4)
        ),
        "tree_no",
        "path",
    )
    for tree_no in (1, 2, 3):
        probs = brute_force.sigmoid(log_odds)
        actual = nodes.loc[tree_no]
        grad = probs - table.label.to_numpy()
        hess = probs * (1 - probs)
        expected = brute_force.best_first_tree(
            table[FEATURES].to_numpy(), model.thresholds, grad, hess, 9, 8, 1, 1
        )
        assert set(actual.index) == set(expected)
        for path, (row_mask, gain) in expected.items():
            sums = row_mask.sum(), grad[row_mask].sum(), hess[row_mask].sum()
            assert tuple(
                actual.loc[path, ["node_rows", "grad", "hess"]]
            ) == pytest.approx(sums, abs=1e-7)
            assert actual.gain.fillna(0)[path] == pytest.approx(gain or 0, abs=1e-7)
            if gain is None:
                log_odds[row_mask] -= (
                    0.5 * np.sign(sums[1]) * max(abs(sums[1]) - 1, 0) / (sums[2] + 1)
                )
    scored_pdf = to_pandas(score(train.rows, {"pred": model}), "game_id")
    assert scored_pdf.pred.to_numpy() == pytest.approx(
        brute_force.sigmoid(log_odds), abs=1e-9
    )


def test_unconstrained_forest_overfits_training_data(train, table):
    forest = Learner("forest", trees=60, max_depth=None, min_leaf=1)
    models = fit_all(train, {"deep": forest, "flat": forest.using(max_depth=3)})
    probs = models["deep"].chances(ScoringBatch(table[FEATURES].to_numpy().T))
    assert (
        (probs > 0.5) == table.label
    ).mean() > 0.99 and 0 <= probs.min() < probs.max() <= 1
    # About 37% of rows are out-of-bag for each bootstrap sample, so the trees often disagree.
    assert 0.08 < np.abs(probs - table.label).mean() < 0.37 / 2
    assert (
        models["flat"].nodes["depth"].max() == 3 < models["deep"].nodes["depth"].max()
    )
    importances = models["flat"].weights(FEATURES)
    assert importances["lead"] > 3 * importances["noise"] and sum(
        importances.values()
    ) == pytest.approx(1)


def test_compiled_tree_scoring_matches_recursive_traversal(train):
    model = fit(train, Learner("forest", trees=9, max_depth=8, min_leaf=5))

    def traverse(node, row):
        value, offset, feature, _, split_bin = model.nodes[node].item()
        return (
            traverse(
                node + offset + (row[feature] > model.thresholds[feature, split_bin]),
                row,
            )
            if offset
            else value
        )

    # Cover random rows as well as boundary cases exactly on the split thresholds.
    rows = np.vstack(
        [np.random.default_rng(0).normal(size=(300, 4)) * 2, model.thresholds.T]
    )
    expected = [
        0.5 + sum(traverse(root, row) for root in find_root_indices(model.nodes)) / 9
        for row in rows
    ]
    assert (
        list(model.chances(ScoringBatch(rows.T))) == expected
        and model.chances(ScoringBatch(rows[:1].T)) == expected[:1]
    )


def test_multi_shard_training_matches_single_shard(
    examples, train, configure, monkeypatch
):
    learners = {
        "leafy": LEAFY.using(leaves=5, row_share=0.8, feature_share=0.75),
        "forest": Learner("forest", trees=3, max_depth=4),
        "logistic": Learner("logistic", penalty="mixed"),
        "neural": Learner("neural", hidden_layers=(4,), passes=6),
    }
    expected = fit_folds({name: (learner, train) for name, learner in learners.items()})
    configure({SHARD_ROWS_SETTING: "130"})
    for module, name, value in [
        (passes, "STORE_EVERY", 5),
        (passes, "FAN_IN", 2),
        (growth, "MAX_CELLS", 1024),
    ]:
        monkeypatch.setattr(module, name, value)
    monkeypatch.setattr(passes, "TASKS_PER_CORE", 0.25)
    monkeypatch.setattr(passes, "task_count", lambda spark: 36)
    monkeypatch.setattr(fitting, "FEW_ORDERS_PER_CORE", 0)
    sharded = TrainingSet.build(examples, FEATURES, folds=3, standardize=False)
    assert sharded.store.count == 5
    assert np.abs(sharded.store.thresholds - train.store.thresholds).mean() < 0.1
    sharded.store.thresholds = train.store.thresholds
    actual = fit_folds({name: (learner, sharded) for name, learner in learners.items()})
    for fold in train.folds:
        for name in ("leafy", "forest"):
            assert np.array_equal(actual[name][fold].nodes, expected[name][fold].nodes)
        assert actual["logistic"][fold].coefficients == pytest.approx(
            expected["logistic"][fold].coefficients, abs=1e-9
        )
        np.testing.assert_allclose(
            actual["neural"][fold].layers[0],
            expected["neural"][fold].layers[0],
            atol=1e-5,
        )


def test_warm_started_booster_matches_uninterrupted_fit(train):
    booster = Learner("boosted_sampled", rounds=7, max_depth=3)
    warm_start = fit(train, booster.using(rounds=3))
    models = run_fit_requests(
        {
            "resumed": FitRequest(booster, train, warm_start),
            "whole": FitRequest(booster, train),
        }
    )
    assert len(models["resumed"]) == 7 and np.array_equal(
        models["resumed"].nodes, models["whole"].nodes
    )


def test_logistic_fit_raises_when_not_converged(train, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_PASSES", 2)
    with pytest.raises(ArithmeticError, match="not converged"):
        fit(train, Learner("logistic"))


@pytest.mark.parametrize("activation", ACTIVATIONS)
def test_network_gradients_match_finite_differences(activation):
    rng = np.random.default_rng(2)
    layers = [rng.normal(size=shape) for shape in [(4, 5), (6, 2), (3, 1)]]
    loss_args = activation, rng.normal(size=(30, 3)), rng.integers(0, 2, 30)
    for layer, gradient in zip(
        layers, network.compute_loss_and_gradients(layers, *loss_args)[1]
    ):
        for index in np.ndindex(layer.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                layer[index] += delta
                losses.append(network.compute_loss_and_gradients(layers, *loss_args)[0])
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-5
            )


def test_network_hyperparameters_take_effect(train, table):
    base = Learner(
        "neural", hidden_layers=(6,), activation="tanh", alpha=1.0, optimiser="sgd"
    )
    overrides = {
        "base": {},
        "free": {"alpha": 0},
        "adaptive": {"schedule": "adaptive"},
        "adam": {"optimiser": "adam"},
    }
    variants = {name: base.using(**params) for name, params in overrides.items()}
    models = fit_all(train, variants | {"short": base.using(passes=7)})
    penalties = {
        name: network.compute_weight_penalty(model.layers, 1.0, train.size)
        for name, model in models.items()
    }
    assert penalties["base"] < penalties["free"] / 2
    assert (
        models["short"].passes
        == 7
        < models["base"].passes
        < models["adaptive"].passes
        < 1000
    )
    for name in variants:
        assert (
            brute_force.auc(
                table.assign(
                    pred=models[name].chances(
                        ScoringBatch(table[FEATURES].to_numpy().T)
                    )
                )
            )
            > 0.78
        )

"""Fit forecasters from model specs. All models requested in one call share the same passes over the data."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Hashable, Iterator, Mapping, Sequence
from dataclasses import replace
from typing import Any, TypeVar

import numpy as np

from matchcast.functions.probability import DEFAULT_PROBABILITY
from matchcast.ml import passes
from matchcast.ml.boosting import (
    BRANCH_LEVELS,
    GradientBoostingFit,
    init_booster,
    booster_rules,
    max_remaining_levels,
)
from matchcast.ml.branches import (
    MAX_IN_MEMORY_NODES,
    SHALLOW_DEPTH,
    grow_subtrees,
    grow_full_trees,
)
from matchcast.ml.calibration import calibrate_all
from matchcast.ml.forecasters import (
    GradientBoostedModel,
    ConstantModel,
    Forecaster,
    RandomForestModel,
    LogisticModel,
    NeuralNetworkModel,
)
from matchcast.ml.forests import RandomForestFit, build_forest_params
from matchcast.ml.learners import FitRequest, ModelSpec
from matchcast.ml.logistic import LogisticPath
from matchcast.ml.network import NeuralNetworkFit
from matchcast.ml.training_set import TrainingSet
from matchcast.runtime import map_concurrently

Key = TypeVar("Key", bound=Hashable)

# A logistic fit whose final gradient norm exceeds this tolerance raises an error.
MAX_GRADIENT_NORM = 1e-6

# Trees on small shards are batched, up to this many (tree, row) pairs, to amortize the overhead of array operations.
MAX_TREE_BATCH_ENTRIES = 1 << 16
# At or below this many fit requests per core, a booster's folds are not batched, as that would leave cores idle.
FEW_ORDERS_PER_CORE = 4

# The input shards, the fit, and the request keys served by each of the fit's models.
_PlannedFit = tuple[passes.ShardTable, passes.Fit, list[list[Hashable]]]


def fit(train: TrainingSet, spec: ModelSpec) -> Forecaster:
    """Fit one model spec on the full training set."""
    return fit_all(train, {"model": spec})["model"]


def fit_all(
    train: TrainingSet, specs: Mapping[Key, ModelSpec]
) -> dict[Key, Forecaster]:
    """Fit every model spec on the full training set."""
    return fit_each({key: (spec, train) for key, spec in specs.items()})


def fit_each(
    pairs: Mapping[Key, tuple[ModelSpec, TrainingSet]],
) -> dict[Key, Forecaster]:
    """Fit each model spec on its own training set, such as a segment or a subset of its folds."""
    if not pairs:
        return {}
    requests_by_key = {key: spec.orders(train) for key, (spec, train) in pairs.items()}
    fitted = run_fit_requests(
        {
            (key, name): request
            for key, requests in requests_by_key.items()
            for name, request in requests.items()
        }
    )

    def combine_models(key: Key) -> Forecaster:
        spec, train = pairs[key]
        return spec.combine(
            train, {name: fitted[key, name] for name in requests_by_key[key]}
        )

    _, first_train = next(iter(pairs.values()))
    return dict(zip(pairs, map_concurrently(first_train.spark, combine_models, pairs)))


def run_fit_requests(orders: Mapping[Key, FitRequest]) -> dict[Key, Forecaster]:
    """Fit one or more models. Raises ``ArithmeticError`` rather than return a logistic one that has not converged."""
    spark = next(iter(orders.values())).train.spark
    request_groups = defaultdict(dict)
    has_few_requests = (
        len(orders) <= FEW_ORDERS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    for key, request in orders.items():
        if _is_trainable(request):
            request_groups[
                request.train.store, _get_planning_key(request, has_few_requests)
            ][key] = request
    stores_to_bin = {
        store
        for store, (planner, *_) in request_groups
        if planner in (_plan_forests, _plan_boosters)
    }
    map_concurrently(spark, lambda store: store.thresholds, stores_to_bin)
    plans = [
        plan
        for (_, (planner, *_)), requests in request_groups.items()
        for plan in planner(requests)
    ]

    partial_results = defaultdict(list)
    for (_, completed_fit, request_keys), fit_results in zip(
        plans, passes.run([plan[:2] for plan in plans])
    ):
        for keys, result in zip(request_keys, fit_results, strict=True):
            for key in keys:
                partial_results[key].append(
                    completed_fit if _needs_subtree_growth(orders[key]) else result
                )
    models = {
        key: _assemble_model(request, partial_results[key])
        for key, request in orders.items()
    }
    holdout_sets = {
        key: request.calibrate_on
        for key, request in orders.items()
        if request.calibrate_on is not None
    }
    return models | calibrate_all(
        {
            key: (models[key], holdout)
            for key, holdout in holdout_sets.items()
            if holdout.size
        }
    )


def _is_trainable(order: FitRequest) -> bool:
    """Return whether a fit is needed. Single-class data yields a constant model, unless there is no intercept."""
    return order.train.has_both_labels or (
        order.train.size > 0 and order.learner.settings.get("intercept") is False
    )


def _get_planning_key(order: FitRequest, has_few_requests: bool) -> tuple:
    """Return a request's grouping key: its planner, plus the values that requests planned together must share."""
    learner = order.learner
    folds = tuple(order.train.folds)
    if learner.family == "logistic":
        return (
            _plan_logistic,
            folds,
            learner.settings["balanced"],
            learner.settings["intercept"],
        )
    if "rounds" in learner.settings:
        completed_rounds = 0 if order.start is None else len(order.start)
        return (
            _plan_boosters,
            repr(learner.using(rounds=1)),
            completed_rounds,
            folds if has_few_requests else None,
        )
    return (_plan_forests if learner.family == "forest" else _plan_networks,)


def _plan_logistic(orders: Mapping[Hashable, FitRequest]) -> Iterator[_PlannedFit]:
    """Plan one regularization path for all penalties. ``c`` weights the summed loss; the path uses the mean loss."""
    first_request = next(iter(orders.values()))
    train = first_request.train
    shared_settings = first_request.learner.settings

    def compute_penalties(settings: Mapping[str, Any]) -> tuple[float, float]:
        strength = (
            0.0 if settings["penalty"] == "none" else 1 / (settings["c"] * train.size)
        )
        l1_ratio = {"l1": 1.0, "mixed": settings["l1_share"]}.get(
            settings["penalty"], 0.0
        )
        return strength * l1_ratio, strength * (1 - l1_ratio)

    class_counts = [train.size - train.positives, train.positives]
    class_weights = [
        1 / (2 * max(count, 1) if shared_settings["balanced"] else train.size)
        for count in class_counts
    ]
    penalties = [
        compute_penalties(request.learner.settings) for request in orders.values()
    ]
    path = LogisticPath(
        train.folds, train.width, class_weights, penalties, shared_settings["intercept"]
    )
    yield _build_sized_plan(train, train.store.values, path, [[key] for key in orders])


def _plan_networks(orders: Mapping[Hashable, FitRequest]) -> Iterator[_PlannedFit]:
    for key, request in orders.items():
        train = request.train
        network_fit = NeuralNetworkFit(
            train.folds, train.size, train.width, **request.learner.settings
        )
        # On a subset of folds, splitting a shard would shift the boundaries of the blocks summed in single precision.
        network_fit.divisible = train.size == train.store.size
        yield _build_sized_plan(train, train.store.singles, network_fit, [[key]])


def _plan_forests(orders: Mapping[Hashable, FitRequest]) -> Iterator[_PlannedFit]:
    """Plan random forest fits. Single-shard forests grown directly into a DataFrame need no passes and are skipped."""
    for key, request in orders.items():
        if _needs_subtree_growth(request) or not _needs_distributed_storage(request):
            yield from (
                _build_sized_plan(
                    request.train, request.train.store.bins, forest_fit, [[key]]
                )
                for forest_fit in _build_forest_fits(request)
            )


def _build_forest_fits(order: FitRequest) -> list[RandomForestFit]:
    train = order.train
    settings = order.learner.settings
    tree_params = build_forest_params(settings, train.width)
    tree_ids = range(settings["trees"])
    max_subtree_rows = train.store.shard_rows if _needs_subtree_growth(order) else 0
    tree_batches = (
        [[tree_id] for tree_id in tree_ids]
        if max_subtree_rows
        else _batch_trees(tree_ids, train)
    )
    return [
        RandomForestFit(
            train.folds, batch, tree_params, settings["seed"], max_subtree_rows
        )
        for batch in tree_batches
    ]


def _needs_distributed_storage(order: FitRequest) -> bool:
    """Return whether the model is a forest whose depth and row count could make it too large for the driver."""
    learner, train = order.learner, order.train
    is_deep = (
        learner.family == "forest"
        and (learner.settings["max_depth"] or math.inf) > SHALLOW_DEPTH
    )
    return is_deep and (
        train.store.count > 1 or learner.most_nodes(train.size) > MAX_IN_MEMORY_NODES
    )


def _needs_subtree_growth(order: FitRequest) -> bool:
    """Return whether the shared passes grow only the upper tree levels, leaving subtrees to be grown separately."""
    return _needs_distributed_storage(order) and order.train.store.count > 1


def _plan_boosters(orders: Mapping[Hashable, FitRequest]) -> Iterator[_PlannedFit]:
    """Plan boosters that differ only in folds and rounds. On the same folds, shorter ones truncate the longest."""
    keys_by_folds = defaultdict(list)
    for key, request in orders.items():
        keys_by_folds[tuple(request.train.folds)].append(key)
    longest_request = max(
        orders.values(), key=lambda order: order.learner.settings["rounds"]
    )
    train = longest_request.train
    settings = longest_request.learner.settings
    if len(_start(longest_request)) >= settings["rounds"]:
        return
    tree_params = booster_rules(settings, train.width)
    for batch in _batch_trees(list(keys_by_folds), train):
        initial_models = {
            folds: _start(orders[keys_by_folds[folds][0]]) for folds in batch
        }
        boosting_fit = GradientBoostingFit(
            initial_models,
            settings["rounds"],
            tree_params,
            settings["row_share"],
            settings["seed"],
        )
        boosting_fit.bud_rows = (
            train.store.task_rows
            if max_remaining_levels(tree_params, 1) >= BRANCH_LEVELS
            else 0
        )
        yield _build_sized_plan(
            train,
            train.store.bins,
            boosting_fit,
            [keys_by_folds[folds] for folds in batch],
        )


def _build_sized_plan(
    train: TrainingSet,
    shards: passes.ShardTable,
    model_fit: passes.Fit,
    request_keys: list[list[Hashable]],
) -> _PlannedFit:
    model_fit.effort *= train.size / shards.count
    return shards, model_fit, request_keys


def _batch_trees(trees: Sequence, train: TrainingSet) -> list[Sequence]:
    batch_size = max(1, MAX_TREE_BATCH_ENTRIES // train.store.shard_rows)
    return [
        trees[start : start + batch_size] for start in range(0, len(trees), batch_size)
    ]


def _start(order: FitRequest) -> GradientBoostedModel:
    return init_booster(order.train) if order.start is None else order.start


def _assemble_model(order: FitRequest, pieces: Sequence) -> Forecaster:
    learner, train = order.learner, order.train
    if not _is_trainable(order):
        return ConstantModel(
            train.positives / train.size if train.size else DEFAULT_PROBABILITY
        )
    if learner.family == "logistic":
        model = LogisticModel(*pieces[0])
        if not model.gradient_norm <= MAX_GRADIENT_NORM:
            raise ArithmeticError(
                f"{learner} has not converged: its gradient norm is {model.gradient_norm:.3g}"
            )
        return model
    if learner.family == "neural":
        return NeuralNetworkModel(*pieces[0])
    if _needs_subtree_growth(order):
        return RandomForestModel(train.store.thresholds, *grow_subtrees(train, pieces))
    if _needs_distributed_storage(order):
        return RandomForestModel(
            train.store.thresholds, *grow_full_trees(train, _build_forest_fits(order))
        )
    if learner.family == "forest":
        return RandomForestModel(
            train.store.thresholds, *map(np.concatenate, zip(*pieces))
        )
    initial_model = _start(order)
    nodes, gains = map(
        np.concatenate, zip((initial_model.nodes, initial_model.gains), *pieces)
    )
    return replace(initial_model, nodes=nodes, gains=gains).after_rounds(
        learner.settings["rounds"]
    )

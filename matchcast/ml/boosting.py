"""Gradient boosting with log loss and second-order, regularised leaf values.

Each row's accumulated log odds are checkpointed with its shard every few passes. Between checkpoints, tasks apply
only the newer trees, so the cost per pass is constant across rounds and an executor failure affects only its shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from copy import copy
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchcast.ml.forecasters import GradientBoostedModel, to_feature_matrix, sigmoid
from matchcast.ml.growth import (
    TreeBatchBuilder,
    TreeParams,
    ShardSample,
    select_best_first_splits,
)
from matchcast.ml.passes import SubtreeFit, ShardState, Shard
from matchcast.ml.training_set import TrainingSet
from matchcast.ml.trees import (
    NODE_DTYPE,
    RoutingTable,
    binned,
    draws_by_game,
    leaf_sums,
    find_leaves,
    quantise,
    find_root_indices,
    splitmix64,
)
from matchcast.runtime import create_small_df

# Shuffling rows by subtree root costs about two or three passes, so enough levels must remain to offset that.
BRANCH_LEVELS = 5

_RULE_SETTINGS = (
    "max_depth",
    "leaves",
    "min_leaf",
    "min_leaf_weight",
    "min_gain",
    "l1",
    "l2",
    "rate",
)
NODE_TABLE_SCHEMA = (
    "tree_no int, path string, split_no int, feature string, threshold double, "
    "node_rows bigint, grad double, hess double, gain double, value double"
)


def booster_rules(settings: Mapping[str, Any], width: int) -> TreeParams:
    """Build the tree parameters from a booster's settings."""
    max_features = min(width, max(1, round(settings["feature_share"] * width)))
    return TreeParams(
        width, max_features, **{name: settings[name] for name in _RULE_SETTINGS}
    )


def max_remaining_levels(params: TreeParams, depth: int) -> float:
    """Return the maximum number of passes needed to finish a tree from an open node at ``depth``."""
    return min(params.max_depth or math.inf, params.leaves or math.inf) - depth


def init_booster(train: TrainingSet) -> GradientBoostedModel:
    """Create a model with no trees that predicts the mean label. Both classes must be present."""
    base_log_odds = math.log(train.positives / (train.size - train.positives))
    return GradientBoostedModel(
        train.store.thresholds,
        np.zeros(0, NODE_DTYPE),
        np.zeros((0, train.width)),
        base_log_odds,
    )


class GradientBoostingFit(SubtreeFit):
    """Trains boosters with the same tree count and settings up to ``rounds`` rounds, each on its own folds.

    Row and feature sampling is derived from a hash of the seed and round number, so a resumed fit
    gives the same result as an uninterrupted one.
    """

    def __init__(
        self,
        init_models: Mapping[tuple[int, ...], GradientBoostedModel],
        rounds: int,
        params: TreeParams,
        row_share: float,
        seed: int,
    ):
        self.folds = list(init_models)
        self.starts = list(init_models.values())
        self.round = len(self.starts[0])
        self.rounds = rounds
        self.rules = params
        self.row_share, self.seed = row_share, seed
        self.unstored: list[np.ndarray] = []
        self.grown: list[tuple[np.ndarray, np.ndarray]] = []
        self.grove = self._plant()
        self.single_pass = False
        self.kept_columns = len(init_models)
        self.effort = (
            len(init_models)
            * (rounds - self.round)
            * params.drawn
            * (1 + min(params.max_depth or 9, 9) / 2)
        )

    def for_one_pass(self) -> GradientBoostingFit:
        """Return a lightweight copy for tasks, which need only the trees added since the last checkpoint."""
        task_fit = copy(self)
        task_fit.grown, task_fit.grove, task_fit.single_pass = (
            [],
            self.grove.for_counting(),
            True,
        )
        return task_fit

    @property
    def wanted(self) -> int:
        return self.grove.wanted if self.round < self.rounds else 0

    def sums(self, shard: Shard, state: ShardState) -> np.ndarray:
        if state.get("round") != self.round:
            state.update(
                round=self.round, sample=self._sample(shard, state, self.grove.counted)
            )
        return self.grove.histograms(shard.values, state["sample"])

    def advance(self, decision: np.ndarray) -> None:
        self.grove.grow_from(decision)
        self._end_round()

    def buds(self) -> dict[int, int]:
        open_nodes = self.grove.nodes[self.grove.waiting]
        row_counts = open_nodes["sums"][:, 0].astype(int)
        depth = int(open_nodes["depth"].min())
        should_shuffle = (
            depth
            and row_counts.max() <= self.bud_rows
            and max_remaining_levels(self.rules, depth) >= BRANCH_LEVELS
        )
        return (
            dict(zip(self.grove.waiting.tolist(), row_counts.tolist()))
            if should_shuffle
            else {}
        )

    def rows_by_bud(
        self, shard: Shard, state: ShardState
    ) -> Iterator[tuple[int, tuple]]:
        subtree_roots = self.grove.waiting
        sample = self._sample(shard, state, subtree_roots)
        bins = shard.values[self.grove.drawn_features(subtree_roots[0])]
        for root in subtree_roots.tolist():
            if len(idx := np.flatnonzero(sample.at == root)):
                yield root, (
                    bins.take(sample.rows[idx], axis=1, mode="wrap"),
                    sample.grad[idx],
                    sample.hess[idx],
                )

    def branch(self, bud: int, parts: Sequence[tuple]) -> np.ndarray:
        return self.grove.branch(bud, *map(np.hstack, zip(*parts)))

    def graft(self, branches: Mapping[int, np.ndarray]) -> None:
        self.grove.graft(branches)
        self._end_round()

    def outcome(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the new nodes and gains for each booster."""
        nodes, gains = (np.concatenate(parts) for parts in zip(*self.grown))
        num_models = len(self.folds)
        model_idx = (np.cumsum(nodes["depth"] == 0) - 1) % num_models
        return [
            (nodes[model_idx == model], gains[model::num_models])
            for model in range(num_models)
        ]

    def keep(self, shard: Shard, state: ShardState) -> ShardState:
        self._catch_up(shard, state)
        return {"log_odds": state["log_odds"]}

    def stored(self) -> None:
        self.starts, self.unstored = [], []

    @property
    def _key(self) -> np.ndarray:
        return splitmix64(splitmix64(self.seed, 0), self.round)

    def _plant(self) -> TreeBatchBuilder:
        return TreeBatchBuilder(self._key.repeat(len(self.folds)), self.rules)

    def _end_round(self) -> None:
        """If this round's trees are complete, record them and start the next round."""
        if not self.grove.wanted:
            self.unstored.append(self.grove.harvest())
            self.grown.append((self.unstored[-1], self.grove.gains()))
            self.round += 1
            self.grove = self._plant()

    def _catch_up(self, shard: Shard, state: ShardState) -> None:
        """Update ``log_odds`` in the shard state, indexed by model and row, to include all completed trees."""
        if "log_odds" not in state:
            init_log_odds = [
                quantise(model.base) + leaf_sums(model.nodes, shard.values)
                for model in self.starts
            ]
            state["log_odds"] = np.array(init_log_odds)
        for nodes in self.unstored[state.get("added", 0) :]:
            state["log_odds"] += nodes["value"].take(
                find_leaves(nodes, shard.values), mode="wrap"
            )
        state["added"] = len(self.unstored)

    def _sample(
        self, shard: Shard, state: ShardState, nodes: np.ndarray
    ) -> ShardSample:
        """Return this round's row sample, restricted to rows in ``nodes`` in single-pass mode."""
        self._catch_up(shard, state)
        is_selected = np.array([shard.is_in(folds) for folds in self.folds])
        leaf_idx = find_leaves(self.grove.nodes, shard.values)
        if self.single_pass and self.grove.passes:
            is_active_node = np.zeros(len(self.grove.nodes), bool)
            is_active_node[nodes] = True
            is_selected &= is_active_node.take(leaf_idx, mode="wrap")
        if self.row_share < 1:
            is_selected &= shard.once(
                ("drawn", self.seed, self.round, self.row_share),
                lambda: self._is_drawn(shard),
            )
        flat_idx = np.flatnonzero(is_selected)
        row_idx = flat_idx % len(shard.labels) if len(self.folds) > 1 else flat_idx
        grad_hess = _compute_grad_hess(
            state["log_odds"].take(flat_idx, mode="wrap"),
            shard.labels.take(row_idx, mode="wrap"),
        )
        return ShardSample(
            leaf_idx.take(flat_idx, mode="wrap").astype(np.intp, copy=False),
            row_idx,
            *grad_hess,
            self.grove.passes,
        )

    def _is_drawn(self, shard: Shard) -> np.ndarray:
        """Return this round's row sampling mask, which is shared by all folds."""
        threshold = np.uint64(max(0, math.ceil(self.row_share * 2**53)) << 11)
        return draws_by_game(
            splitmix64(self._key, -1), shard.game_ids, lambda draws: draws < threshold
        )


def compute_node_stats(
    model: GradientBoostedModel, train: TrainingSet, params: TreeParams
) -> DataFrame:
    """Return each node of a booster with its row count and its gradient and Hessian sums before its tree was added.

    The sums come from an extra pass over all of ``train``, so they match the fit if it used no row subsampling.
    ``path`` is ``T`` followed by ``L`` or ``R`` per level. ``split_no`` ranks a tree's splits in best-first order.
    """
    partial_stats_df = train.rows.select("label", "features").mapInArrow(
        partial(_aggregate_node_stats, model),
        "node long, node_rows double, grad double, hess double",
    )
    totals = (
        partial_stats_df.groupBy("node")
        .sum("node_rows", "grad", "hess")
        .toArrow()
        .sort_by("node")
    )
    row_counts, grad, hess = (column.to_numpy() for column in totals.columns[1:])
    scores = params.worth(grad, hess).tolist()
    child_offsets = model.nodes["step"].tolist()
    gains = [
        scores[i + offset] + scores[i + offset + 1] - scores[i] if offset else None
        for i, offset in enumerate(child_offsets)
    ]
    # A split chosen on a subsample may have no gain on the full data, but it must still be ranked.
    priorities = [0.0 if gain is None else max(gain, math.ulp(0)) for gain in gains]

    def describe_tree(tree_no: int, root: int) -> Iterator[tuple]:
        split_nos, paths = {}, {root: "T"}
        for split_no, node in enumerate(
            select_best_first_splits(root, priorities, child_offsets), start=1
        ):
            split_nos[node] = split_no
            paths |= {
                node + child_offsets[node] + side: paths[node] + letter
                for side, letter in enumerate("LR")
            }
        for node, path in paths.items():
            value, _, feature, _, split_bin = model.nodes[node].item()
            split = (
                (train.scaler.features[feature], model.thresholds[feature, split_bin])
                if child_offsets[node]
                else (None, None)
            )
            yield tree_no, path, split_nos.get(node), *split, int(
                row_counts[node]
            ), grad[node], hess[node], gains[node], value

    records = (
        row
        for tree in enumerate(find_root_indices(model.nodes).tolist(), start=1)
        for row in describe_tree(*tree)
    )
    return create_small_df(train.spark, records, NODE_TABLE_SCHEMA)


def _compute_grad_hess(
    log_odds: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    probs = sigmoid(log_odds)
    return quantise(probs - labels), quantise(probs * (1 - probs))


def _aggregate_node_stats(
    model: GradientBoostedModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    nodes = model.nodes
    totals = np.zeros((3, len(nodes)))
    tree_offsets = [*find_root_indices(nodes), len(nodes)]
    for batch in batches:
        routing_table = RoutingTable(
            nodes, binned(to_feature_matrix(batch["features"]), model.thresholds)
        )
        row_idx = np.arange(len(batch))
        log_odds = np.full(len(batch), quantise(model.base))
        for root, end in zip(tree_offsets, tree_offsets[1:]):
            leaf_idx = routing_table.descend(
                np.full(len(row_idx), root), row_idx, nodes["depth"][root:end].max()
            )
            for total, weights in zip(
                totals, (None, *_compute_grad_hess(log_odds, batch["label"].to_numpy()))
            ):
                total[root:end] += np.bincount(leaf_idx - root, weights, end - root)
            log_odds += nodes["value"][leaf_idx]
    for depth in reversed(range(nodes["depth"].max())):
        split_idx = np.flatnonzero((nodes["depth"] == depth) & (nodes["step"] > 0))
        left_idx = split_idx + nodes["step"][split_idx]
        totals[:, split_idx] = totals[:, left_idx] + totals[:, left_idx + 1]
    yield pa.record_batch(
        [np.arange(len(nodes)), *totals], ["node", "node_rows", "grad", "hess"]
    )

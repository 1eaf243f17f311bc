"""Random forest training. The trees are independent, so they are all grown in the same passes over the data."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from copy import copy
from typing import Any

import numpy as np

from matchcast.ml.growth import TreeBatchBuilder, TreeParams, ShardSample
from matchcast.ml.passes import Fit, ShardState, Shard
from matchcast.ml.trees import (
    traverse_with_bitsets,
    draws_by_game,
    compute_split_bitsets,
    splitmix64,
    uniform,
)

# The number of features sampled per node, as a function of the total feature count.
FEATURE_SUBSETS = {
    "sqrt": math.isqrt,
    "log2": lambda width: max(1, int(math.log2(width))),
    "all": int,
}

# The probability that a row appears at most 0, 1, 2, ... times in a bootstrap sample.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])
_AMBIGUOUS_COUNT = 255
# Bitset traversal is fastest for this many levels at the top of a tree.
_MAX_BITSET_LEVELS = 7


def build_forest_params(settings: Mapping[str, Any], width: int) -> TreeParams:
    """Build the tree parameters from a forest's settings."""
    subset_size = FEATURE_SUBSETS[settings["feature_subset"]](width)
    return TreeParams(
        width,
        subset_size,
        bagged=True,
        max_depth=settings["max_depth"],
        min_leaf=settings["min_leaf"],
    )


class RandomForestFit(Fit):
    """Fits the forest's trees listed in ``tree_ids``, each on its own bootstrap sample of the given folds.

    A row sampled ``n`` times has gradient ``n * (1/2 - label)`` and Hessian ``n``.
    The gain of a split is then half its reduction in Gini impurity.

    With ``max_subtree_rows``, only the top of a single tree is grown, and :mod:`.branches` builds the subtrees.
    """

    def __init__(
        self,
        folds: Sequence[int],
        tree_ids: Sequence[int],
        params: TreeParams,
        seed: int,
        max_subtree_rows: int = 0,
    ):
        self.folds = folds
        self.keys = splitmix64(splitmix64(seed, 0), np.array(tree_ids))
        self.rules, self.grove = params, TreeBatchBuilder(
            self.keys, params, max_subtree_rows
        )
        # These replace the much larger builder once it finishes. ``buds`` maps deferred subtree roots to random keys.
        self.nodes = self.gains = self.buds = None
        self.kin = self.keys.tobytes()
        self.effort = (
            len(tree_ids) * (params.drawn + 2) * min(params.max_depth or 20, 20)
        )

    @property
    def wanted(self) -> int:
        return self.grove.wanted if self.grove else 0

    def for_one_pass(self) -> RandomForestFit:
        fit_copy = copy(self)
        fit_copy.grove = self.grove.for_counting()
        return fit_copy

    def sums(self, shard: Shard, state: ShardState) -> np.ndarray:
        if "sample" not in state:
            state["sample"] = sample = self.bootstrap(shard)
            if len(self.keys) == 1 and (depth := int(self.grove.nodes["depth"].max())):
                bitsets = shard.once(
                    "tests", lambda: compute_split_bitsets(shard.values)
                )
                levels = min(depth, _MAX_BITSET_LEVELS)
                sample.at = traverse_with_bitsets(
                    self.grove.nodes, bitsets, sample.rows, levels
                )
                sample.passes = self.grove.passes - (depth - levels)
        return self.grove.histograms(shard.values, state["sample"])

    def compact(self, sums: np.ndarray) -> np.ndarray:
        """Downcast to float32 when lossless. All sums are multiples of 0.5 and bounded by the Hessian sums."""
        return sums.astype(np.float32) if sums[2].max() < 2**23 else sums

    def decide(self, totals: np.ndarray) -> np.ndarray:
        return self.grove.best_splits(totals)

    def advance(self, decision: np.ndarray) -> None:
        self.grove.grow(decision)
        if not self.grove.wanted:
            self.buds = {
                node: int(self.grove.nodes["key"][node]) for node in self.grove.buds
            }
            self.nodes, self.gains, self.grove = (
                self.grove.harvest(),
                self.grove.gains(),
                None,
            )

    def outcome(self) -> list[tuple[np.ndarray, np.ndarray]]:
        return [(self.nodes, self.gains)]

    def bootstrap(self, shard: Shard) -> ShardSample:
        """Draw the bootstrap sample by hashing tree and game, so it is deterministic across passes and retries."""
        counts = shard.once(self.kin, lambda: self._times_drawn(shard.game_ids))
        sampled = np.flatnonzero((counts > 0) & shard.is_in(self.folds))
        trees, rows = (
            np.divmod(sampled, len(shard.labels))
            if len(self.keys) > 1
            else (np.zeros_like(sampled), sampled)
        )
        counts = counts.take(sampled, mode="wrap").astype(float)
        grad = shard.once("slopes", lambda: 0.5 - shard.labels).take(rows, mode="wrap")
        grad *= counts
        return ShardSample(trees, rows, grad, counts)

    def _times_drawn(self, game_ids: np.ndarray) -> np.ndarray:
        """Return bootstrap counts by tree and game. The forests of all folds share these counts."""
        keys = splitmix64(self.keys, -1)
        lookup = _build_poisson_lookup()
        counts = draws_by_game(
            keys,
            game_ids,
            lambda hashes: lookup.take((hashes >> 48).view(np.int64), mode="wrap"),
        )
        trees, games = np.divmod(
            np.flatnonzero(counts == _AMBIGUOUS_COUNT), len(game_ids)
        )
        counts[trees, games] = np.searchsorted(
            _POISSON_CDF, uniform(keys[trees], game_ids[games])
        )
        return counts


def _build_poisson_lookup() -> np.ndarray:
    """Map the top 16 bits of a hash to a Poisson count. The few prefixes that need more bits are marked ambiguous."""
    boundaries = (_POISSON_CDF * 2**16).astype(np.intp)
    lookup = np.arange(len(boundaries) + 1, dtype=np.uint8).repeat(
        np.diff(boundaries, prepend=0, append=2**16)
    )
    lookup[np.minimum(boundaries, 2**16 - 1)] = _AMBIGUOUS_COUNT
    return lookup

"""Histogram-based tree growth, one level per pass.

A histogram holds the row count, gradient sum and Hessian sum for each open node, feature and bin.
Histograms are summed across shards, and only the total is needed to choose splits. With ``G`` a node's gradient
sum soft-thresholded by the L1 penalty and ``H`` its Hessian sum plus the L2 penalty, its value is ``-rate * G / H``,
and the split gain is the children's total ``G**2 / H`` minus the parent's (Chen and Guestrin, 2016).

A leaf limit makes growth best-first. Splitting one leaf per pass would take as many passes as there are
leaves, so every leaf that could still be among the best is expanded at once, and unselected splits are pruned.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence
from copy import copy
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np

from matchcast.ml.trees import (
    NUM_BINS,
    LEAF_THRESHOLD,
    NODE_DTYPE,
    QUANTISATION_STEP,
    RoutingTable,
    quantise,
    splitmix64,
)

# Maximum histogram cells per tree batch in one pass. Remaining nodes stay queued for the next pass.
MAX_CELLS = 1 << 19

# Smaller gains are treated as rounding error.
_GAIN_TOLERANCE = 1e-10
_CELLS_IN_CACHE = 1 << 14
# Forest statistics are integers. Below these bounds, row count, weight and negative-class weight fit in a double's 53 bits.
_PACKED_ROWS, _PACKED_DRAWS = 2.0**17, 2.0**18

# A node's sums are its row count, gradient and Hessian. Its best split is recorded before it is applied.
_SPLIT_FIELDS = [
    ("sums", "f8", 3),
    ("left_sums", "f8", 3),
    ("gain", "f8"),
    ("best_feature", "i8"),
    ("best_cut", "i8"),
]
_POSITION_FIELDS = [
    ("key", "u8"),
    *[(name, "i8") for name in ("tree", "parent", "step", "feature", "depth", "cut")],
]


@dataclass(frozen=True)
class TreeParams:
    """Parameters for growing trees on ``width`` features, of which ``drawn`` are sampled per tree.

    ``bagged`` (random forest) trees sample features per node instead, and stop splitting at pure nodes.
    """

    width: int
    drawn: int
    bagged: bool = False
    max_depth: int | None = None
    leaves: int | None = None
    min_leaf: int = 1
    min_leaf_weight: float = 0.0
    min_gain: float = 0.0
    l1: float = 0.0
    l2: float = 0.0
    rate: float = 1.0

    def value(self, grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
        """Return the leaf value for the given gradient and Hessian sums."""
        return (
            -self.rate
            * self._shrunk(grad)
            / np.maximum(hess + self.l2, QUANTISATION_STEP)
        )

    def worth(self, grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
        """Return the structure score for these sums: twice the loss reduction at the optimal leaf value."""
        return np.square(self._shrunk(grad)) / np.maximum(
            hess + self.l2, QUANTISATION_STEP
        )

    def _shrunk(self, grad: np.ndarray) -> np.ndarray:
        return grad - np.clip(grad, -self.l1, self.l1) if self.l1 else grad


@dataclass
class ShardSample:
    """One shard's training rows for a tree batch, with one entry per tree and row. ``at`` is its current node."""

    at: np.ndarray
    rows: np.ndarray
    grad: np.ndarray
    hess: np.ndarray
    passes: int = 0


class TreeBatchBuilder:
    """Grows a batch of trees, one per random key. Batching does not affect how each tree grows.

    New nodes with at most ``max_subtree_rows`` rows are not expanded, but listed in ``buds`` as deferred subtree roots.
    """

    def __init__(self, keys: np.ndarray, params: TreeParams, max_subtree_rows: int = 0):
        self.bud_rows, self.buds = max_subtree_rows, []
        self.rules = params
        self.size = len(keys)
        self.passes = 0
        self.nodes = _create_nodes(key=keys, tree=np.arange(len(keys)))
        self.waiting = np.arange(len(keys))
        self._shared_features = (
            self._draw(keys[:1]) if self._share_features(keys) else None
        )
        # For histogram subtraction, when available: the parent histograms and which active nodes are the smaller siblings.
        self._above = self._smaller = None

    @property
    def asked(self) -> np.ndarray:
        """The active nodes, whose histograms the next pass computes. Siblings stay in the same pass."""
        return self.waiting[
            : 2 * max(1, MAX_CELLS // (2 * self.rules.drawn * NUM_BINS))
        ]

    @property
    def counted(self) -> np.ndarray:
        """The active nodes whose histograms are built from rows. The rest are derived by subtraction from the parent's."""
        return self.asked if self._smaller is None else self.asked[self._smaller]

    @property
    def wanted(self) -> int:
        """The number of histogram values to aggregate in the next pass."""
        return 3 * len(self.counted) * self.rules.drawn * NUM_BINS

    def for_counting(self) -> TreeBatchBuilder:
        """Return a lightweight copy with only the state that :meth:`histograms` and :meth:`best_splits` need."""
        builder_copy = copy(self)
        builder_copy._above, builder_copy.nodes = None, self.nodes[
            list(_ROUTING_NODE_DTYPE.names)
        ].astype(_ROUTING_NODE_DTYPE)
        return builder_copy

    def histograms(self, bins: np.ndarray, sample: ShardSample) -> np.ndarray:
        """Compute one shard's row counts, gradient sums and Hessian sums by counted node, sampled feature and bin."""
        if levels := min(self.passes - sample.passes, int(self.nodes["depth"].max())):
            sample.at, sample.passes = (
                RoutingTable(self.nodes, bins).descend(sample.at, sample.rows, levels),
                self.passes,
            )
        return self._count(bins, sample, self.counted)

    def grow_from(self, histograms: np.ndarray) -> None:
        """Run :meth:`grow` from the aggregated histograms, caching them so that only smaller siblings need counting."""
        previous_active = self.asked
        all_histograms = histograms
        if self._smaller is not None:
            all_histograms = np.empty(
                (3, len(previous_active), self.rules.drawn, NUM_BINS)
            )
            all_histograms[:, self._smaller], all_histograms[:, self._smaller ^ 1] = (
                histograms,
                self._above - histograms,
            )
        self.grow(self.best_splits(all_histograms))
        active, self._above, self._smaller = self.asked, None, None
        parents = self.nodes["parent"][active[::2]]
        counts = self.nodes["sums"][active, 0]
        positions = np.searchsorted(previous_active, parents)
        if (
            self.nodes["depth"][active].all()
            and (previous_active.take(positions, mode="clip") == parents).all()
        ):
            self._above, self._smaller = all_histograms[:, positions], np.arange(
                0, len(active), 2
            ) + (counts[1::2] < counts[::2])

    def best_splits(self, histograms: np.ndarray) -> np.ndarray:
        """Find each active node's best split from the aggregated histograms. Ties go to the first candidate."""
        splits = np.zeros(histograms.shape[1], _SPLIT_FIELDS)
        chunk_size = 1 + _CELLS_IN_CACHE // (self.rules.drawn * NUM_BINS)
        for start in range(0, len(splits), chunk_size):
            _find_splits(
                histograms[:, start : start + chunk_size],
                self.rules,
                splits[start : start + chunk_size],
            )
        features = np.broadcast_to(
            self._features(self.asked), (len(splits), self.rules.drawn)
        )
        splits["best_feature"] = features[
            np.arange(len(splits)), splits["best_feature"]
        ]
        return splits

    def grow(self, splits: np.ndarray) -> None:
        """Record the active nodes' :meth:`best_splits`, apply the selected splits, and enqueue their children."""
        active = self.asked
        nodes = self.nodes
        params = self.rules
        for name in splits.dtype.names:
            nodes[name][active] = splits[name]
        selected = self._chosen()
        parents = selected[nodes["step"][selected] == 0]
        nodes["step"][parents] = len(nodes) + 2 * np.arange(len(parents)) - parents
        nodes["feature"][parents], nodes["cut"][parents] = (
            nodes["best_feature"][parents],
            nodes["best_cut"][parents],
        )

        parent_per_child = parents.repeat(2)
        left_sums = nodes["left_sums"][parents]
        keys = nodes["key"][parent_per_child]
        children = _create_nodes(
            key=(
                splitmix64(keys, params.width + np.arange(len(parent_per_child)) % 2)
                if params.bagged
                else keys
            ),
            tree=nodes["tree"][parent_per_child],
            parent=parent_per_child,
            depth=nodes["depth"][parent_per_child] + 1,
            sums=np.hstack([left_sums, nodes["sums"][parents] - left_sums]).reshape(
                -1, 3
            ),
        )
        can_expand = self._opens(children)
        is_small = children["sums"][:, 0] <= self.bud_rows
        self.buds += (len(nodes) + np.flatnonzero(can_expand & is_small)).tolist()
        self.waiting = np.append(
            self.waiting[len(active) :],
            len(nodes) + np.flatnonzero(can_expand & ~is_small),
        )
        self.nodes = np.concatenate(
            [nodes.view(np.uint8), children.view(np.uint8)]
        ).view(nodes.dtype)
        self.passes += 1

    def drawn_features(self, node: int) -> np.ndarray:
        """Return the features that a node may be split on."""
        return self._features(np.array([node]))[0]

    def branch(
        self, node: int, bins: np.ndarray, grad: np.ndarray, hess: np.ndarray
    ) -> np.ndarray:
        """Build a booster's subtree at a queued node, with best splits, from the sampled-feature ``bins`` of all its rows.

        The subtree does not share the leaf budget with other subtrees, so it extends at least as far as the final tree.
        """
        params = self.rules
        depth = int(self.nodes["depth"][node])
        max_depth, leaves = (
            limit and max(1, limit - depth)
            for limit in (params.max_depth, params.leaves)
        )
        builder = TreeBatchBuilder(
            self.nodes["key"][[node]],
            replace(params, width=params.drawn, max_depth=max_depth, leaves=leaves),
        )
        sample = ShardSample(
            np.zeros(len(grad), np.intp), np.arange(len(grad)), grad, hess
        )
        while builder.wanted:
            builder.grow_from(builder.histograms(bins, sample))
        builder.nodes["best_feature"] = self.drawn_features(node)[
            builder.nodes["best_feature"]
        ]
        return builder.nodes

    def graft(self, branches: Mapping[int, np.ndarray]) -> None:
        """Run :meth:`grow` level by level for as long as the precomputed subtrees cover every active node."""
        subtree_nodes = np.concatenate(
            [subtree.view(np.uint8) for subtree in branches.values()]
        ).view(_TRAINING_NODE_DTYPE)
        positions, steps = (
            dict(zip(branches, accumulate(map(len, branches.values()), initial=0))),
            subtree_nodes["step"].tolist(),
        )
        self._above = self._smaller = None
        while (active := self.asked.tolist()) and all(
            node in positions for node in active
        ):
            self.grow(
                subtree_nodes[[positions[node] for node in active]][
                    [name for name, *_ in _SPLIT_FIELDS]
                ]
            )
            for node, step in zip(active, self.nodes["step"][active].tolist()):
                if step and steps[position := positions[node]]:
                    positions |= {
                        node + step + side: position + steps[position] + side
                        for side in (0, 1)
                    }

    def harvest(self) -> np.ndarray:
        """Return the finished trees concatenated into one ``NODE_DTYPE`` array."""
        nodes = self.nodes
        is_split = np.zeros(len(nodes), bool)
        is_split[self._chosen()] = True
        reachable = np.flatnonzero(is_split[nodes["parent"]] | (nodes["depth"] == 0))
        reachable = reachable[np.argsort(nodes["tree"][reachable], kind="stable")]
        new_index = np.zeros(len(nodes), np.intp)
        new_index[reachable] = np.arange(len(reachable))

        result = np.zeros(len(reachable), NODE_DTYPE)
        result["value"] = quantise(self.rules.value(*nodes["sums"][reachable, 1:].T))
        result["step"] = np.where(
            is_split[reachable],
            new_index[reachable + nodes["step"][reachable]] - new_index[reachable],
            0,
        )
        result["cut"] = np.where(
            is_split[reachable], nodes["cut"][reachable], LEAF_THRESHOLD
        )
        result["feature"], result["depth"] = (
            nodes["feature"][reachable] * is_split[reachable],
            nodes["depth"][reachable],
        )
        return result

    def gains(self) -> np.ndarray:
        """Return the total split gain by tree and feature."""
        selected = self._chosen()
        num_features = self.rules.width
        cells = (
            self.nodes["tree"][selected] * num_features
            + self.nodes["feature"][selected]
        )
        return np.bincount(
            cells, self.nodes["gain"][selected], self.size * num_features
        ).reshape(self.size, num_features)

    def _chosen(self) -> np.ndarray:
        """Return the nodes selected for splitting, based on the gains computed so far."""
        candidates = np.flatnonzero(self.nodes["gain"])
        leaves = self.rules.leaves
        if (
            leaves is None
            or np.bincount(self.nodes["tree"][candidates], minlength=1).max() < leaves
        ):
            return candidates
        gains = self.nodes["gain"].tolist()
        steps = self.nodes["step"].tolist()
        return np.array(
            [
                node
                for root in range(self.size)
                for node in select_best_first_splits(root, gains, steps, leaves)
            ],
            np.intp,
        )

    def _opens(self, children: np.ndarray) -> np.ndarray:
        """Return a mask of splittable new nodes. Boosted trees also include their siblings, for histogram subtraction."""
        params, (counts, grad, hess) = self.rules, children["sums"].T
        can_split = (counts >= 2 * params.min_leaf) & (
            hess >= 2 * params.min_leaf_weight
        )
        if params.max_depth is not None:
            can_split &= children["depth"] < params.max_depth
        return (
            can_split & (2 * np.abs(grad) < hess)
            if params.bagged
            else (can_split[::2] | can_split[1::2]).repeat(2)
        )

    def _share_features(self, keys: np.ndarray) -> bool:
        return self.rules.drawn == self.rules.width or (
            not self.rules.bagged and (keys == keys[0]).all()
        )

    def _features(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's sampled features, or a single row if all nodes share them."""
        return (
            self._draw(self.nodes["key"][nodes])
            if self._shared_features is None
            else self._shared_features
        )

    def _draw(self, keys: np.ndarray) -> np.ndarray:
        all_features = np.arange(self.rules.width)
        if self.rules.drawn == self.rules.width:
            return all_features[None]
        return np.argsort(splitmix64(keys[:, None], all_features), axis=1)[
            :, : self.rules.drawn
        ]

    def _count(
        self, bins: np.ndarray, sample: ShardSample, nodes: np.ndarray
    ) -> np.ndarray:
        slots = np.full(len(self.nodes), -1)
        slots[nodes] = np.arange(len(nodes))
        slots, rows, grad, hess = (
            slots.take(sample.at, mode="wrap"),
            sample.rows,
            sample.grad,
            sample.hess,
        )
        if len(selected := np.flatnonzero(slots >= 0)) < len(rows):
            slots, rows, grad, hess = (
                column.take(selected, mode="wrap")
                for column in (slots, rows, grad, hess)
            )
        is_packed = (
            self.rules.bagged
            and len(rows) < _PACKED_ROWS
            and hess.sum() < _PACKED_DRAWS
        )
        stats = (_pack_forest_stats if is_packed else _pack_grad_hess)(grad, hess)
        flat_bins = bins.ravel()
        sampled_features = self._features(nodes).T

        def gather_bins(position: int) -> np.ndarray:
            if len(features := sampled_features[position]) == 1:
                return bins[features[0]].take(rows, mode="wrap")
            indices = (features * bins.shape[1]).take(slots, mode="wrap")
            indices += rows
            return flat_bins.take(indices, mode="wrap")

        def aggregate_stats(
            bin_codes: np.ndarray, num_cells: int
        ) -> tuple[np.ndarray, ...]:
            cells = bin_codes.astype(np.intp)
            if len(nodes) > 1:
                cells += offsets
            if is_packed:
                return (np.bincount(cells, stats, num_cells),)
            grad_hess_sums = np.zeros(num_cells, complex)
            np.add.at(grad_hess_sums, cells, stats)
            return (
                np.bincount(cells, minlength=num_cells),
                grad_hess_sums.real,
                grad_hess_sums.imag,
            )

        histograms = np.empty(
            (1 if is_packed else 3, len(nodes), len(sampled_features), NUM_BINS)
        )
        # When rows outnumber cells, build a joint histogram per feature pair and take its marginals.
        num_paired = (
            len(sampled_features) // 2 * 2
            if len(rows) >= (0.5 if is_packed else 2) * len(nodes) * NUM_BINS**2
            else 0
        )
        offsets = slots * NUM_BINS
        for position in range(num_paired, len(sampled_features)):
            for stat, total in enumerate(
                aggregate_stats(gather_bins(position), len(nodes) * NUM_BINS)
            ):
                histograms[stat, :, position] = total.reshape(-1, NUM_BINS)
        offsets *= NUM_BINS
        for position in range(0, num_paired, 2):
            bin_codes = gather_bins(position) * np.uint16(NUM_BINS) + gather_bins(
                position + 1
            )
            for stat, total in enumerate(
                aggregate_stats(bin_codes, len(nodes) * NUM_BINS**2)
            ):
                joint = np.ascontiguousarray(total, float).reshape(
                    -1, NUM_BINS, NUM_BINS
                )
                histograms[stat, :, position], histograms[stat, :, position + 1] = (
                    joint @ _BIN_SUM_VECTOR,
                    _BIN_SUM_VECTOR @ joint,
                )
        return _unpack_forest_stats(histograms[0]) if is_packed else histograms


def select_best_first_splits(
    root: int, gains: Sequence[float], steps: Sequence[int], leaves: float = np.inf
) -> list[int]:
    """Return the nodes to split in best-first (highest gain) order, for a tree with at most ``leaves`` leaves."""
    split_order, heap = [], [(-gains[root], root)]
    while heap and heap[0][0] < 0 and len(split_order) + 1 < leaves:
        _, node = heapq.heappop(heap)
        split_order.append(node)
        if steps[node]:
            for child in (node + steps[node], node + steps[node] + 1):
                heapq.heappush(heap, (-gains[child], child))
    return split_order


_TRAINING_NODE_DTYPE = np.dtype(_POSITION_FIELDS + _SPLIT_FIELDS)
_ROUTING_NODE_DTYPE = np.dtype([("key", "u8"), *NODE_DTYPE.descr[1:]])
_BIN_SUM_VECTOR = np.ones(NUM_BINS)
_BIN_CUMSUM_MATRIX = np.triu(np.ones((NUM_BINS, NUM_BINS)))


def _create_nodes(**fields: np.ndarray) -> np.ndarray:
    nodes = np.zeros(len(fields["key"]), _TRAINING_NODE_DTYPE)
    for name, values in {"cut": LEAF_THRESHOLD, **fields}.items():
        nodes[name] = values
    return nodes


def _pack_grad_hess(grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
    """Pack gradient and Hessian into one complex number so that both are summed in a single operation."""
    packed = np.empty(len(grad), complex)
    packed.real, packed.imag = grad, hess
    return packed


def _pack_forest_stats(grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
    """Pack row count, bootstrap weight and negative-class weight (``grad + hess / 2``) into one double."""
    packed = hess * (_PACKED_DRAWS + 0.5)
    packed += grad
    packed += _PACKED_DRAWS**2
    return packed


def _unpack_forest_stats(totals: np.ndarray) -> np.ndarray:
    counts, grad, hess = unpacked = np.empty((3, *totals.shape))
    np.floor(totals * _PACKED_DRAWS**-2, out=counts)
    totals -= counts * _PACKED_DRAWS**2
    np.floor(totals * _PACKED_DRAWS**-1, out=hess)
    np.subtract(totals, hess * (_PACKED_DRAWS + 0.5), out=grad)
    return unpacked


def _find_splits(
    histograms: np.ndarray, params: TreeParams, splits: np.ndarray
) -> None:
    """Fill ``splits`` in place, indexing features within the sampled subset. Only splits after non-empty bins are scored."""
    node_indices = np.arange(len(splits))
    left = (histograms.reshape(3, -1, NUM_BINS) @ _BIN_CUMSUM_MATRIX).reshape(
        3, len(splits), -1
    )
    totals = left[:, :, NUM_BINS - 1]
    min_rows = max(params.min_leaf, 1)
    is_valid = (
        (histograms[0].reshape(left[0].shape) > 0)
        & (left[0] >= min_rows)
        & (left[0] <= totals[0, :, None] - min_rows)
    )
    if params.min_leaf_weight:
        is_valid &= (left[2] >= params.min_leaf_weight) & (
            left[2] <= totals[2, :, None] - params.min_leaf_weight
        )
    candidates = np.flatnonzero(is_valid)
    candidates_per_node = np.diff(
        np.searchsorted(candidates, np.arange(len(splits) + 1) * is_valid.shape[1])
    )
    grad = left[1].take(candidates, mode="wrap")
    hess = left[2].take(candidates, mode="wrap")
    right = (
        totals[1].repeat(candidates_per_node) - grad,
        totals[2].repeat(candidates_per_node) - hess,
    )
    scores = np.zeros(is_valid.shape)
    scores.ravel()[candidates] = params.worth(grad, hess) + params.worth(*right)

    best = scores.argmax(axis=1)
    gain = scores[node_indices, best] - params.worth(totals[1], totals[2])
    splits["gain"] = np.where(gain > max(params.min_gain, _GAIN_TOLERANCE), gain, 0.0)
    splits["sums"], splits["left_sums"] = totals.T, left[:, node_indices, best].T
    splits["best_feature"], splits["best_cut"] = np.divmod(best, NUM_BINS)

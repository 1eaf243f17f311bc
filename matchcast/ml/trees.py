"""Flat-array representation of fitted trees, and the feature binning they split on.

Each feature is discretised into ``NUM_BINS`` roughly equal-frequency bins. A row goes to a node's left child if
its bin is at most the node's ``cut``, i.e. if its value is at most the threshold at that index.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import iand

import numpy as np

NUM_BINS = 32
# Sentinel cut for leaves. No bin exceeds it and a leaf is its own left child, so rows stay at the leaf.
LEAF_THRESHOLD = 255

# Each tree is stored root first (depth 0). A node's left child is at offset ``step``, followed by its right child.
NODE_DTYPE = np.dtype(
    [("value", "f8"), ("step", "i4"), ("feature", "u2"), ("depth", "u2"), ("cut", "u1")]
)

# Gradients and leaf values are multiples of this step, so sums up to 2**17 are exact regardless of summation order.
QUANTISATION_STEP = 2.0**-36

# Number of (tree, row) pairs per traversal batch, small enough to fit in the CPU cache.
_TRAVERSAL_BATCH_SIZE = 1 << 14


def quantise(values: np.ndarray) -> np.ndarray:
    """Round values to the nearest multiple of ``QUANTISATION_STEP``."""
    return np.rint(values * (1 / QUANTISATION_STEP)) * QUANTISATION_STEP


def compute_bin_thresholds(values: np.ndarray) -> np.ndarray:
    """Return ``NUM_BINS - 1`` ascending thresholds, each midway between two distinct values.

    Low-cardinality features get one bin per value.
    """
    distinct, counts = np.unique(values, return_counts=True)
    cum_counts = np.cumsum(
        counts if len(distinct) > NUM_BINS else np.ones(len(distinct))
    )
    last_idx = len(distinct) - 1
    lower_idx = np.minimum(
        np.searchsorted(cum_counts, np.arange(1, NUM_BINS) / NUM_BINS * cum_counts[-1]),
        max(last_idx - 1, 0),
    )
    return (distinct[lower_idx] + distinct[np.minimum(lower_idx + 1, last_idx)]) / 2


def binned(values: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Convert a matrix with one row per feature to bin indices."""
    return np.array(
        [
            np.searchsorted(edges, row)
            for edges, row in zip(thresholds, values, strict=True)
        ],
        np.uint8,
    )


def find_root_indices(nodes: np.ndarray) -> np.ndarray:
    """Return the index of each tree's root node."""
    return np.flatnonzero(nodes["depth"] == 0)


def prune_to_depth(nodes: np.ndarray, max_depth: float) -> np.ndarray:
    """Return the trees with nodes at ``max_depth`` converted to leaves and deeper nodes removed."""
    if (keep_mask := nodes["depth"] <= max_depth).all():
        return nodes
    keep_idx = np.flatnonzero(keep_mask)
    new_idx = np.cumsum(keep_mask) - 1
    pruned = nodes.take(keep_idx)
    pruned["step"] = new_idx[keep_idx + pruned["step"]] - new_idx[keep_idx]
    for field, value in {"step": 0, "feature": 0, "cut": LEAF_THRESHOLD}.items():
        pruned[field][pruned["depth"] == max_depth] = value
    return pruned


class RoutingTable:
    """Nodes compiled into two lookup tables for vectorised, branchless tree traversal."""

    def __init__(self, nodes: np.ndarray, bins: np.ndarray):
        self._bins = bins.ravel()
        self._feature_starts = nodes["feature"].astype(np.intp) * bins.shape[1]
        # Adding a bin greater than the cut carries out of the low byte, selecting the right child instead of the left.
        self._children = ((np.arange(len(nodes)) + nodes["step"]) << 8) + (
            LEAF_THRESHOLD - nodes["cut"]
        )

    def descend(
        self, node_idx: np.ndarray, row_idx: np.ndarray, num_levels: int
    ) -> np.ndarray:
        """Return the node index each row reaches after descending ``num_levels`` from ``node_idx``."""
        for _ in range(num_levels):
            bins = self._bins.take(
                self._feature_starts.take(node_idx, mode="wrap") + row_idx, mode="wrap"
            )
            node_idx = self._children.take(node_idx, mode="wrap") + bins
            node_idx >>= 8
        return node_idx


def find_leaves(nodes: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return the leaf index for each tree and row."""
    roots = find_root_indices(nodes)
    splits = np.flatnonzero(nodes["step"])
    num_rows = bins.shape[1]
    if len(roots) > 1 or len(nodes) > np.iinfo(np.uint8).max:
        return RoutingTable(nodes, bins).descend(
            roots[:, None].repeat(num_rows, axis=1),
            np.arange(num_rows),
            nodes["depth"].max(),
        )
    # For a small tree, evaluating every split on all rows (one byte per row) is faster than per-row node lookups.
    node_idx = np.zeros((1, num_rows), np.uint8)
    for split_idx, (step, feature, cut) in zip(
        splits.tolist(), nodes[["step", "feature", "cut"]][splits].tolist()
    ):
        node_idx += (node_idx == split_idx).view(np.uint8) * (
            (bins[feature] > cut).view(np.uint8) + np.uint8(step)
        )
    return node_idx


def compute_split_bitsets(bins: np.ndarray) -> np.ndarray:
    """Return a bitset of the rows that go right for each (feature, cut). Reusable by all trees scoring these rows."""
    num_words = -(-bins.shape[1] // 64)
    bitsets = np.zeros((len(bins), NUM_BINS, num_words), np.uint64)
    bit_plane = np.zeros(num_words, np.uint64)
    for feature_bitsets, feature_bins in zip(bitsets, bins):
        # Extend the comparison results one bit of the bin index at a time, starting from the least significant.
        for bit in (1 << shift for shift in range(NUM_BINS.bit_length() - 1)):
            bit_plane.view(np.uint8)[: -(-len(feature_bins) // 8)] = np.packbits(
                feature_bins & bit
            )
            np.bitwise_and(
                feature_bitsets[:bit], bit_plane, out=feature_bitsets[bit : 2 * bit]
            )
            feature_bitsets[:bit] |= bit_plane
    return bitsets


def traverse_with_bitsets(
    nodes: np.ndarray, bitsets: np.ndarray, row_idx: np.ndarray, num_levels: int
) -> np.ndarray:
    """Return each row's node index after ``num_levels`` (at most 8) of a single tree, processing 64 rows per word."""
    node_idx = np.zeros(1, np.intp)
    paths = np.zeros(64 * bitsets.shape[2], np.uint8)
    row_masks = np.empty((1 << num_levels, bitsets.shape[2]), np.uint64)
    row_masks[0] = np.iinfo(np.uint64).max
    for level in range(num_levels):
        splits = nodes[node_idx]
        left = row_masks[: len(node_idx)]
        right = row_masks[len(node_idx) : 2 * len(node_idx)]
        np.bitwise_and(
            left,
            bitsets[splits["feature"], np.minimum(splits["cut"], NUM_BINS - 1)],
            out=right,
        )
        if level + 1 < num_levels:
            left ^= right
        paths += np.unpackbits(np.bitwise_or.reduce(right).view(np.uint8)) * np.uint8(
            len(node_idx)
        )
        node_idx = np.concatenate(
            [
                node_idx + splits["step"],
                node_idx + splits["step"] + (splits["step"] > 0),
            ]
        )
    return node_idx.take(paths.take(row_idx, mode="wrap"), mode="wrap")


class QuickScorer:
    """The top five levels of all trees compiled into bitmasks, based on QuickScorer (Lucchese et al., 2015).

    Each tree has 32 exit nodes (``exits``) from these levels, one per bit. A split that sends a row right rules out
    the exits in its left subtree, whether or not the row visits it. One lookup per feature clears those bits, and
    the lowest remaining bit identifies the row's exit.
    """

    LEVELS = 5

    def __init__(self, nodes: np.ndarray, width: int):
        self.exits = find_root_indices(nodes)[:, None]
        tree_idx = np.arange(len(self.exits))[:, None]
        full_mask = np.iinfo(np.uint32).max
        masks = np.full((width, NUM_BINS + 1, len(tree_idx)), full_mask, np.uint32)
        for level in range(self.LEVELS):
            splits = nodes[self.exits]
            exits_per_node = 1 << (self.LEVELS - level)
            left_masks = (
                2 ** (exits_per_node // 2) - 1 << exits_per_node * np.arange(2**level)
            ).astype(np.uint32)
            first_right_bin = np.minimum(splits["cut"], NUM_BINS - 1) + 1
            np.bitwise_and.at(
                masks,
                (splits["feature"], first_right_bin, tree_idx),
                np.tile(~left_masks, (len(tree_idx), 1)),
            )
            left_idx = self.exits + splits["step"]
            self.exits = np.dstack([left_idx, left_idx + (splits["step"] > 0)]).reshape(
                len(tree_idx), 2 << level
            )
        self._masks = np.bitwise_and.accumulate(masks, axis=1)

    def taken(self, bins: np.ndarray) -> np.ndarray:
        """Return the exit index for each tree and row."""
        exit_idx = np.empty((len(self.exits), bins.shape[1]), np.uint8)
        batch_size = 1 + 4 * _TRAVERSAL_BATCH_SIZE // max(len(self.exits), 1)
        for start in range(0, bins.shape[1], batch_size):
            batch = slice(start, start + batch_size)
            remaining = reduce(
                iand,
                (
                    masks.take(bin_idx, axis=0)
                    for masks, bin_idx in zip(self._masks, bins[:, batch])
                ),
            )
            exit_idx[:, batch] = np.bitwise_count(
                ~remaining & (remaining - np.uint32(1))
            ).T
        return exit_idx


def leaf_sums(nodes: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return each row's sum of leaf values across all trees."""
    row_idx = np.arange(bins.shape[1])
    totals = np.zeros(bins.shape[1])
    scorer = QuickScorer(nodes, len(bins))
    routing = RoutingTable(nodes, bins)
    values = nodes["value"].copy()
    exit_idx = scorer.taken(bins)
    depths = np.maximum.reduceat(nodes["depth"], find_root_indices(nodes)).tolist()
    exit_offsets = np.arange(0, scorer.exits.size, scorer.exits.shape[1])[:, None]
    batch_size = 1 + _TRAVERSAL_BATCH_SIZE // max(len(row_idx), 1)
    for start in range(0, len(depths), batch_size):
        batch = slice(start, start + batch_size)
        node_idx = scorer.exits.take(exit_offsets[batch] + exit_idx[batch], mode="wrap")
        totals += values.take(
            routing.descend(node_idx, row_idx, max(depths[batch]) - QuickScorer.LEVELS),
            mode="wrap",
        ).sum(axis=0)
    return totals


def splitmix64(keys: np.ndarray | int, salt: np.ndarray | int) -> np.ndarray:
    """Generate pseudorandom 64-bit integers with SplitMix64, determined only by key and salt."""
    keys, salt = (np.atleast_1d(x).astype(np.uint64, copy=False) for x in (keys, salt))
    golden_gamma = np.uint64(0x9E3779B97F4A7C15)
    state = salt * golden_gamma + (keys + golden_gamma)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        state ^= state >> np.uint64(shift)
        state *= np.uint64(multiplier)
    state ^= state >> np.uint64(31)
    return state


def draws_by_game(
    keys: np.ndarray,
    game_ids: np.ndarray,
    transform: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Apply ``transform`` to the :func:`splitmix64` output for each key and game.

    Games are batched so that the 64-bit intermediates stay in the CPU cache.
    """
    batch_size = 1 + _TRAVERSAL_BATCH_SIZE // len(keys)
    salts = game_ids.astype(np.int64, copy=False).view(np.uint64)
    batches = (
        salts[start : start + batch_size]
        for start in range(0, max(len(salts), 1), batch_size)
    )
    return np.hstack([transform(splitmix64(keys[:, None], batch)) for batch in batches])


def uniform(keys: np.ndarray | int, salt: np.ndarray | int) -> np.ndarray:
    """Generate deterministic uniform values in [0, 1) using :func:`splitmix64`."""
    return (splitmix64(keys, salt) >> np.uint64(11)).view(np.int64) * 2.0**-53

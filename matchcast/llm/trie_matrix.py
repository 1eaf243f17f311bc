"""Compute the trie nodes for one shard of conversations from a padded matrix of turn ids.

After sorting, a node is a run of rows that share a prefix up to the node's column. A run starts where a row differs
from the previous row in that column or any earlier one, so a single ``reduceat`` sums all runs in all columns.

Subtree statistics are also sums over rows, where each term needs only the previous row: a row saves the words in
their common prefix, and adds a leaf if it diverges from the previous row's path instead of extending it.
Each shard therefore starts with an uncounted copy of the previous shard's last row, making partial aggregates additive.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from matchcast.llm.arrays import from_bytes, to_lists


class _ShardMatrix:
    """The sorted rows of a shard. Column 0 represents the entire prefix before a row's turns, and id 0 is padding."""

    def __init__(self, rows: pa.RecordBatch):
        lengths = rows["words"].value_lengths().to_numpy()
        present = np.arange(lengths.max()) < lengths[:, None]
        digest_halves = rows["path"].flatten().to_numpy().reshape(-1, 2)
        ids = np.zeros(present.shape, np.int32)
        word_counts = np.zeros(present.shape, np.int64)
        ids[present], self.digests = _dense_ranks(digest_halves)
        word_counts[present] = rows["words"].flatten().to_numpy()

        conv_ids = rows["conv_id"].to_numpy()
        counted = rows["counted"].to_numpy(zero_copy_only=False)
        order = np.lexsort([conv_ids, counted, *ids.T[::-1]])
        self.rows = rows.take(order)
        self.ids = ids[order]
        self.lengths = lengths[order]
        self.conv_ids = conv_ids[order]
        self.counted = counted[order]
        self.present = present[order]

        self.changed = np.ones(ids.shape, bool)
        self.changed[1:] = np.logical_or.accumulate(
            self.ids[1:] != self.ids[:-1], axis=1
        )
        in_common_prefix = self.present & ~self.changed
        diverges = np.append(False, (self.changed[1:] & self.present[:-1]).any(axis=1))
        self.forks = (in_common_prefix & diverges[:, None]).astype(np.int64)
        self.saved = np.cumsum(
            (word_counts[order] * in_common_prefix)[:, ::-1], axis=1
        )[:, ::-1]

    def column(self, name: str) -> np.ndarray:
        return self.rows[name].to_numpy(zero_copy_only=False)


def row_totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the ``forks`` and ``saved`` word counts that each row contributes to ancestor nodes above its band."""
    if shard_batches := list(batches):
        matrix = _ShardMatrix(pa.concat_batches(shard_batches))
        totals = {
            "band": matrix.rows["band"],
            "forks": matrix.forks[:, 0],
            "saved": matrix.saved[:, 0],
        }
        yield pa.record_batch({"conv_id": matrix.conv_ids, **totals}).filter(
            matrix.counted
        )


def node_pieces(
    band_turns: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partial aggregate for each node with members in this shard. An *open* node may span other shards."""
    if not (shard_batches := list(batches)):
        return
    matrix = _ShardMatrix(pa.concat_batches(shard_batches))
    num_rows = len(matrix.ids)
    is_member = matrix.present & matrix.counted[:, None]
    # Column-major order concatenates the runs of all depths.
    run_starts = np.flatnonzero(matrix.changed.T)
    col_idx, row_idx = np.divmod(run_starts, num_rows)

    def reduce_runs(values: np.ndarray, ufunc: np.ufunc = np.add) -> np.ndarray:
        return ufunc.reduceat(
            np.broadcast_to(values, is_member.shape).T.ravel(), run_starts
        )

    def find_runs(columns: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.searchsorted(run_starts, columns * num_rows + rows, side="right") - 1

    band = matrix.column("band")[row_idx]
    has_next_band = matrix.column("goes_on")
    # After the first band, column 0 is the previous band's last node and only contributes to its child count.
    is_in_band = (col_idx > 0) | (band == 0)
    is_open = (col_idx == 0) | (row_idx == 0) | np.append(row_idx[1:] == 0, True)
    is_open |= (col_idx == band_turns) & (reduce_runs(has_next_band[:, None]) > 0)

    key_sums = [
        np.cumsum(half[matrix.ids], axis=1)[row_idx, col_idx]
        for half in matrix.digests.T
    ]
    node_keys = from_bytes(
        np.column_stack(key_sums).tobytes(), 16 * np.arange(len(run_starts) + 1)
    ).cast(pa.binary())
    min_conv_ids = reduce_runs(
        np.where(matrix.counted, matrix.conv_ids, np.iinfo(np.int64).max)[:, None],
        np.minimum,
    )
    parent_idx = find_runs(np.maximum(col_idx - 1, 0), row_idx)

    terminal_rows = np.flatnonzero(matrix.counted & ~has_next_band)
    terminal_runs = find_runs(matrix.lengths[terminal_rows] - 1, terminal_rows)
    terminal_conv_ids = matrix.conv_ids[
        terminal_rows[np.argsort(terminal_runs, kind="stable")]
    ]
    partial_aggs = {
        "shard": matrix.column("shard")[row_idx],
        "node": node_keys,
        "is_open": is_open,
        "depth": band * band_turns + col_idx,
        "conv_id": min_conv_ids,
        "open_parent": node_keys.take(
            pa.array(parent_idx, mask=(col_idx == 0) | ~is_open[parent_idx])
        ),
        "parent_conv_id": pa.array(min_conv_ids[parent_idx], mask=is_open[parent_idx]),
        "n_convs": reduce_runs(is_member) * is_in_band,
        "n_children": reduce_runs(
            np.pad((is_member & matrix.changed)[:, 1:], [(0, 0), (0, 1)])
        ),
        "forks": reduce_runs(matrix.forks + matrix.column("forks_below")[:, None])
        * is_in_band,
        "saved_tokens": reduce_runs(
            matrix.saved + matrix.column("saved_below")[:, None]
        )
        * is_in_band,
        "ends": to_lists(
            terminal_conv_ids, np.bincount(terminal_runs, minlength=len(run_starts))
        ),
    }
    yield pa.record_batch(partial_aggs).filter(reduce_runs(is_member) > 0)


def _dense_ranks(digest_halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return 1-based dense ranks of 128-bit digests in Spark's sort order, and a rank-to-digest lookup table."""
    order = np.lexsort(digest_halves.T[::-1])
    is_new = np.append(
        True, (digest_halves[order[1:]] != digest_halves[order[:-1]]).any(axis=1)
    )
    ranks = np.empty(len(digest_halves), np.int32)
    ranks[order] = np.cumsum(is_new)
    return ranks, np.vstack([[0, 0], digest_halves[order[is_new]]])

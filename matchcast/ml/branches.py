"""Distributed training of deep random forests, with the fitted trees stored in a DataFrame.

The node count of a deep tree scales with the row count, far beyond what the driver can track. On multi-shard data,
shared passes grow only the upper levels, down to subtree roots (``buds``): nodes with no more rows than one shard.
Spark then shuffles each subtree's rows to a task, which grows it in full. A node's random sampling depends only on
its path, so the trees are identical to those that further passes would produce.

Even a single shard can produce tens of millions of nodes. Tasks then grow full trees directly into the DataFrame.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator, Mapping, Sequence
from copy import deepcopy
from dataclasses import replace
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.ml.forests import RandomForestFit
from matchcast.ml.growth import TreeBatchBuilder, ShardSample
from matchcast.ml.passes import (
    TASKS_PER_CORE,
    Shard,
    fit_on_single_shard,
    make_single_row_batch,
    iter_rows,
)
from matchcast.ml.stored_trees import StoredNodes
from matchcast.ml.training_set import TrainingSet
from matchcast.ml.trees import NODE_DTYPE, RoutingTable, find_root_indices
from matchcast.runtime import early_shuffle_cleanup, materialize, union_all

# Trees up to this depth have so few nodes that their histograms are smaller than their training data.
SHALLOW_DEPTH = 10
# A deep forest that could exceed this node count is stored in a DataFrame, even if its rows fit in a single shard.
MAX_IN_MEMORY_NODES = 1 << 20
# Maximum number of (tree, row) pairs per shuffle and per task, respectively.
WAVE_ENTRIES = 1 << 27
MAX_ENTRIES_PER_TASK = 1 << 22

_TREE_SCHEMA = "tree long, nodes binary, gains array<double>"

_PartialTrees = Mapping[int, RandomForestFit]


def grow_subtrees(
    train: TrainingSet, tops: Sequence[RandomForestFit]
) -> tuple[StoredNodes, np.ndarray]:
    """Complete the partial trees in ``tops``, one per fit. Return the trees and each tree's split gains by feature."""
    spark = train.spark
    shards = train.store.bins
    indexed_trees = list(enumerate(tops))
    num_cores = spark.sparkContext.defaultParallelism
    batch_size = max(1, WAVE_ENTRIES // train.size)

    def grow_batch(batch: _PartialTrees) -> DataFrame:
        num_tasks = num_cores * math.ceil(
            len(batch) * train.size / (num_cores * MAX_ENTRIES_PER_TASK)
        )
        num_replicas = min(len(batch), math.ceil(num_tasks / shards.count))
        replicated_df = shards.table.selectExpr(
            f"explode(sequence(0, {num_replicas - 1})) AS lane", "number", "shard"
        )
        partitioned_df = replicated_df.repartitionById(
            num_tasks, F.expr(f"(number * {num_replicas} + lane) % {num_tasks}")
        ).drop("number")
        rows_df = partitioned_df.mapInArrow(
            partial(_emit_subtree_rows, batch, num_replicas),
            "tree long, bud long, rows binary",
        )
        by_subtree_df = rows_df.repartition(
            num_tasks, "tree", "bud"
        ).sortWithinPartitions("tree", "bud")
        subtrees_df = by_subtree_df.mapInArrow(
            partial(_branches, batch), "tree long, bud long, branch binary"
        )
        by_tree_df = subtrees_df.repartitionById(
            num_tasks, F.expr(f"int(tree % {num_tasks})")
        ).sortWithinPartitions("tree", "bud")
        return materialize(
            by_tree_df.mapInArrow(partial(_merge_subtrees, batch), _TREE_SCHEMA)
        )

    with early_shuffle_cleanup(spark):
        trees_df = union_all(
            grow_batch(dict(indexed_trees[start : start + batch_size]))
            for start in range(0, len(tops), batch_size)
        )
    return _store_trees(trees_df)


def grow_full_trees(
    train: TrainingSet, groves: Sequence[RandomForestFit]
) -> tuple[StoredNodes, np.ndarray]:
    """Grow a forest's ordered tree batches on a single shard. The return value is as for :func:`grow_subtrees`."""
    indexed_batches = list(
        zip(
            accumulate((len(tree_batch.keys) for tree_batch in groves), initial=0),
            groves,
        )
    )
    num_tasks = min(
        len(groves), TASKS_PER_CORE * train.spark.sparkContext.defaultParallelism
    )
    replicated_df = train.store.bins.table.selectExpr(
        f"explode(sequence(0, {num_tasks - 1})) AS lane", "shard"
    )
    trees_df = replicated_df.repartitionById(num_tasks, "lane").mapInArrow(
        partial(_grow_full_trees_partition, indexed_batches, num_tasks), _TREE_SCHEMA
    )
    return _store_trees(materialize(trees_df))


def _grow_full_trees_partition(
    groves: Sequence[tuple[int, RandomForestFit]],
    lanes: int,
    tiles: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for replica_id, serialized_shard in iter_rows(tiles):
        for first_tree_id, tree_batch in groves[replica_id::lanes]:
            ((nodes, gains),) = fit_on_single_shard(
                deepcopy(tree_batch), Shard.unpack(serialized_shard)
            )
            for i, tree_nodes in enumerate(
                np.split(nodes, find_root_indices(nodes)[1:])
            ):
                yield make_single_row_batch(
                    tree=first_tree_id + i,
                    nodes=tree_nodes.tobytes(),
                    gains=gains[i].tolist(),
                )


def _store_trees(trees: DataFrame) -> tuple[StoredNodes, np.ndarray]:
    _, byte_sizes, gains = zip(
        *sorted(trees.selectExpr("tree", "length(nodes)", "gains").collect())
    )
    return StoredNodes(
        trees.drop("gains"), sum(byte_sizes) // NODE_DTYPE.itemsize
    ), np.array(gains)


def _emit_subtree_rows(
    tops: _PartialTrees, lanes: int, tiles: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's bootstrap rows by tree and subtree. A placeholder row preserves trees with no subtrees."""
    for replica_id, serialized_shard in iter_rows(tiles):
        shard = Shard.unpack(serialized_shard)
        for tree_id, partial_tree in list(tops.items())[replica_id::lanes]:
            sample = partial_tree.bootstrap(shard)
            node_indices = RoutingTable(partial_tree.nodes, shard.values).descend(
                sample.at, sample.rows, partial_tree.nodes["depth"].max()
            )
            for subtree_root in partial_tree.buds:
                sample_indices = np.flatnonzero(node_indices == subtree_root)
                row_indices = sample.rows[sample_indices]
                counts = sample.hess[sample_indices].astype(np.uint8)
                serialized_rows = pickle.dumps(
                    (
                        shard.values.take(row_indices, axis=1),
                        shard.labels[row_indices],
                        counts,
                    )
                )
                yield make_single_row_batch(
                    tree=tree_id, bud=subtree_root, rows=serialized_rows
                )
            if not partial_tree.buds:
                yield make_single_row_batch(tree=tree_id, bud=-1, rows=b"")


def _branches(
    tops: _PartialTrees, sorted_rows: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (tree_id, subtree_root), group in groupby(
        iter_rows(sorted_rows), key=itemgetter(0, 1)
    ):
        subtree = (
            _grow_subtree(
                tops[tree_id], subtree_root, [pickle.loads(rows) for *_, rows in group]
            )
            if subtree_root >= 0
            else None
        )
        yield make_single_row_batch(
            tree=tree_id, bud=subtree_root, branch=pickle.dumps(subtree)
        )


def _grow_subtree(
    partial_tree: RandomForestFit, bud: int, parts: Sequence[tuple]
) -> tuple[np.ndarray, np.ndarray]:
    bins, labels, counts = map(np.hstack, zip(*parts))
    remaining_depth = (
        partial_tree.rules.max_depth
        and partial_tree.rules.max_depth - int(partial_tree.nodes["depth"][bud])
    )
    builder = TreeBatchBuilder(
        np.array([partial_tree.buds[bud]], np.uint64),
        replace(partial_tree.rules, max_depth=remaining_depth),
    )
    sample = ShardSample(
        np.zeros(len(labels), np.intp),
        np.arange(len(labels)),
        counts * (0.5 - labels),
        counts.astype(float),
    )
    while builder.wanted:
        builder.grow(builder.best_splits(builder.histograms(bins, sample)))
    return builder.harvest(), builder.gains()


def _merge_subtrees(
    tops: _PartialTrees, sorted_branches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge subtrees into their partial trees: each root replaces its placeholder, and the other nodes are appended."""
    for tree_id, group in groupby(iter_rows(sorted_branches), key=itemgetter(0)):
        node_arrays, gains = [tops[tree_id].nodes.copy()], tops[tree_id].gains
        for _, subtree_root, serialized_subtree in group:
            if subtree_root >= 0:
                subtree, subtree_gains = pickle.loads(serialized_subtree)
                subtree["depth"] += node_arrays[0]["depth"][subtree_root]
                if subtree["step"][0]:
                    subtree["step"][0] = sum(map(len, node_arrays)) - subtree_root
                node_arrays[0][subtree_root], gains = subtree[0], gains + subtree_gains
                node_arrays.append(subtree[1:])
        yield make_single_row_batch(
            tree=tree_id,
            nodes=b"".join(nodes.tobytes() for nodes in node_arrays),
            gains=gains[0].tolist(),
        )

"""Distributed scoring for forests whose trees are stored in a table.

Rows are serialised into blocks and trees are partitioned into groups, both of bounded size. Every block is scored
against every group, and the partial sums are aggregated per block. Neither the driver nor a task holds the whole forest.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from matchcast.ml.trees import NODE_DTYPE, RoutingTable
from matchcast.runtime import materialize

# Limits on the nodes per tree group and on the rows scored against a group at once.
MAX_NODES_PER_GROUP = 1 << 21
WALKING_ROWS = 1 << 18

# A range of trees with a depth limit: (start index, exclusive end index, max depth).
TreeSpan = tuple[int, int, float]


@dataclass(eq=False)
class StoredNodes:
    """A table of trees (0-based ``tree`` index and serialised ``nodes``) and its total node count."""

    table: DataFrame
    count: int

    def __getstate__(self) -> dict[str, int]:
        """Exclude the DataFrame from pickling, since tasks receive their trees as input rows."""
        return {"count": self.count}


def with_leaf_sums(
    rows: DataFrame,
    forest: StoredNodes,
    spans: Sequence[TreeSpan],
    bins_of: Callable[[pa.Array], np.ndarray],
    output_col: str,
) -> DataFrame:
    """Add an array column with each row's sum of leaf values per span. ``bins_of`` bins an array of ``features``."""
    schema = StructType(
        [*rows.schema, StructField(output_col, ArrayType(DoubleType()))]
    )
    serialized_df = rows.mapInArrow(
        partial(_serialize_blocks, bins_of), "size long, bins binary, rows binary"
    )
    blocks_df = materialize(
        serialized_df.withColumn("block", F.monotonically_increasing_id())
    )
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_rows = blocks_df.agg(F.sum("size")).first()[0] or 1
    num_buckets = math.ceil(num_rows / WALKING_ROWS)
    num_groups = max(
        math.ceil(forest.count / MAX_NODES_PER_GROUP),
        math.ceil(num_cores / num_buckets),
    )

    def group_by_tile(
        parts: DataFrame, bucket_expr: str, group_expr: str, num_copies: int
    ) -> GroupedData:
        replicated_df = parts.selectExpr(
            "*", f"explode(sequence(0, {num_copies - 1})) AS copy"
        )
        tiled_df = replicated_df.selectExpr(
            f"int({bucket_expr} * {num_groups} + {group_expr}) AS tile", *parts.columns
        )
        return tiled_df.repartition(num_buckets * num_groups, "tile").groupBy("tile")

    block_tiles = group_by_tile(
        blocks_df.select("block", "bins"),
        f"pmod(xxhash64(block), {num_buckets})",
        "copy",
        num_groups,
    )
    tree_tiles = group_by_tile(
        forest.table, "copy", f"tree % {num_groups}", num_buckets
    )
    sums_df = block_tiles.cogroup(tree_tiles).applyInArrow(
        lambda blocks, trees: _compute_leaf_sums(spans, blocks, trees),
        "walked long, sums binary",
    )
    cogrouped = (
        blocks_df.select("block", "rows")
        .groupBy("block")
        .cogroup(sums_df.groupBy("walked"))
    )
    return materialize(
        cogrouped.applyInArrow(
            lambda block, parts: _unpack_block_with_sums(output_col, block, parts),
            schema,
        )
    )


def _serialize_blocks(
    bins_of: Callable[[pa.Array], np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        bins = pickle.dumps(bins_of(batch["features"]))
        yield pa.record_batch(
            {"size": [len(batch)], "bins": [bins], "rows": [pickle.dumps(batch)]}
        )


def _compute_leaf_sums(
    spans: Sequence[TreeSpan], blocks: pa.Table, trees: pa.Table
) -> pa.Table:
    block_sums = []
    if block_bins := [pickle.loads(payload) for payload in blocks["bins"].to_pylist()]:
        bins = np.hstack(block_bins)
        depths = sorted({depth for *_, depth in spans})
        sums = np.zeros((len(spans), bins.shape[1]))
        for tree_idx, nodes in zip(trees["tree"].to_pylist(), trees["nodes"]):
            values_by_depth = dict(
                _predict_at_depths(
                    np.frombuffer(nodes.as_buffer(), NODE_DTYPE), bins, depths
                )
            )
            for span_sums, (start, end, depth) in zip(sums, spans):
                if start <= tree_idx < end:
                    span_sums += values_by_depth[depth]
        block_sums = np.hsplit(
            sums, np.cumsum([block.shape[1] for block in block_bins])[:-1]
        )
    return pa.table(
        {
            "walked": blocks["block"],
            "sums": pa.array(list(map(pickle.dumps, block_sums)), pa.binary()),
        }
    )


def _predict_at_depths(
    nodes: np.ndarray, bins: np.ndarray, depths: Sequence[float]
) -> Iterator[tuple]:
    """Yield (depth, predictions) for one tree pruned to each of ``depths``, which must be in ascending order."""
    routing = RoutingTable(nodes, bins)
    values = nodes["value"].copy()
    max_depth = int(nodes["depth"].max())
    row_idx = np.arange(bins.shape[1])
    node_idx = np.zeros(bins.shape[1], np.intp)
    level = 0
    for depth in depths:
        node_idx = routing.descend(node_idx, row_idx, min(depth, max_depth) - level)
        level = min(depth, max_depth)
        yield depth, values.take(node_idx, mode="wrap")


def _unpack_block_with_sums(
    output_col: str, block: pa.Table, parts: pa.Table
) -> pa.Table:
    sums = sum(pickle.loads(payload.as_py()) for payload in parts["sums"])
    row_sums = pa.ListArray.from_arrays(
        np.arange(0, sums.size + 1, len(sums), dtype=np.int32), sums.T.ravel()
    )
    return pa.table(pickle.loads(block["rows"][0].as_py())).append_column(
        output_col, row_sums
    )

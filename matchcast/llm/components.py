"""Connected components by iterative graph contraction.

Each task computes the components of its own edge partition. Nodes that appear in several partitions connect
those local components, forming the smaller graph for the next round. Roots are chosen at random in each round,
so long chains shrink by a constant factor regardless of id order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast.llm.arrays import splitmix64
from matchcast.llm.groups import lookup, with_group_totals
from matchcast.runtime import materialize

EDGE_SCHEMA = "a long, b long"
EDGES_PER_TASK = 500_000

_ROOT_SCHEMA = "node long, root long"


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with its ``component``, the smallest node id reachable from it."""
    roots, rounds = _find_roots(edges, links_per_task, 0)
    if rounds == 0:
        return roots.withColumnRenamed("root", "component")
    return materialize(
        with_group_totals(roots, ["root"], component=F.min("node")).drop("root")
    )


def local_connected_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest reachable node for each node 0 to ``size - 1``, given in-memory edges ``(a, b)``."""
    parents = np.arange(size)
    while len(a):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        is_unmerged = parents[a] != parents[b]
        a = parents[a[is_unmerged]]
        b = parents[b[is_unmerged]]
    return parents


def _find_roots(
    edges: DataFrame, links_per_task: int, depth: int
) -> tuple[DataFrame, int]:
    """Return each node with its component's root, and the number of rounds that needed more than one task."""
    edges = materialize(edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b"))
    num_partitions = math.ceil(edges.count() / links_per_task)
    if num_partitions <= 1:
        return (
            materialize(
                edges.coalesce(1).mapInArrow(
                    partial(_contract_components, None), _ROOT_SCHEMA
                )
            ),
            depth,
        )

    # Range partitioning co-locates most nodes' edges while splitting those of a high-degree node evenly.
    local_roots = edges.repartitionByRange(num_partitions, "a", "b").mapInArrow(
        partial(_contract_components, depth), _ROOT_SCHEMA
    )
    # Each node now has at most one row per partition.
    random_root = F.min_by("root", F.xxhash64("root", F.lit(depth))).over(
        Window.partitionBy("node")
    )
    local_roots = materialize(local_roots.withColumn("head", random_root).distinct())
    contracted_edges = (
        local_roots.filter("root != head")
        .selectExpr("root AS a", "head AS b")
        .distinct()
    )
    contracted_roots, rounds = _find_roots(contracted_edges, links_per_task, depth + 1)
    resolved = lookup(
        local_roots.filter("root = head").drop("root"),
        contracted_roots.withColumnRenamed("node", "head"),
        ["head"],
        "left",
    )
    return (
        materialize(resolved.selectExpr("node", "coalesce(root, head) AS root")),
        rounds,
    )


def _contract_components(
    seed: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to its local component's root: a random node, or the smallest if ``seed`` is None."""
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    nodes = np.concatenate(endpoints, axis=1).ravel()
    priority = nodes if seed is None else splitmix64(nodes, seed)
    _, first_indices, local_ids = np.unique(
        priority, return_index=True, return_inverse=True
    )
    nodes = nodes[first_indices]
    yield pa.record_batch(
        {
            "node": nodes,
            "root": nodes[
                local_connected_components(len(nodes), *local_ids.reshape(2, -1))
            ],
        }
    )

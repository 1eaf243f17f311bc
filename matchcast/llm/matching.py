"""Build verified clusters from candidate buckets, without materializing all pairs in a bucket.

1. Compare each item with the pivots of two of its buckets: the smallest pivot (its anchor) and one chosen at
   random. This connects almost all of a near-duplicate cluster, at a cost linear in its size.
2. Group items connected through anchors into families, and split each family into slices of bounded size.
   Items from two slices that share a bucket and are not yet connected are assigned to that slice pair's tile.
   A task compares one tile at a time and returns only edges that merge two components.

A candidate pair is skipped only if its items are already connected, so the components are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.llm.components import EDGE_SCHEMA, connected_components
from matchcast.llm.groups import lookup
from matchcast.operators.ordering import running_totals
from matchcast.runtime import materialize, run_concurrently, task_count

SLICE_ITEMS = 1024
SLICE_BYTES = 1 << 22


class Similarity(Protocol):
    """Interface for comparing item contents."""

    def sketches(self, items: Sequence[bytes]) -> np.ndarray:
        """Return one fixed-width sketch row per item."""

    def may_match(self, sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Return a mask of the other sketches that are close enough to need verification."""

    def matches(self, first: bytes, second: bytes) -> bool:
        """Return whether two items pass the exact similarity check."""


def cluster_matches(
    buckets: DataFrame,
    items: DataFrame,
    similarity: Similarity,
    slice_items: int = SLICE_ITEMS,
) -> DataFrame:
    """Return each ``node`` with a match in one of its buckets, and its smallest connected node as ``component``.

    ``buckets`` is a materialized table of ``bucket``, ``node`` and ``pivot`` (the node's smallest candidate in that
    bucket, or the node itself). ``items`` has one row for each of those nodes and pivots, with binary ``content``.
    """
    random_pivot = F.expr(
        "min_by(pivot, if(pivot != node, xxhash64(node, pivot), NULL)) AS drawn"
    )
    items = materialize(
        items.join(
            buckets.groupBy("node").agg(F.min("pivot").alias("anchor"), random_pivot),
            "node",
            "left",
        )
    )
    node_pivots = items.selectExpr(
        "node", "content", "explode(array_distinct(array(anchor, drawn))) AS pivot"
    )
    pairs = lookup(
        node_pivots.filter("pivot != node"),
        items.selectExpr("node AS pivot", "content AS other"),
        ["pivot"],
    )
    components, families = run_concurrently(
        items.sparkSession,
        lambda: connected_components(
            pairs.mapInArrow(partial(_link_pivots, similarity), EDGE_SCHEMA)
        ),
        lambda: connected_components(
            items.selectExpr("node AS a", "coalesce(anchor, node) AS b")
        ),
    )

    nodes = items.join(families.withColumnRenamed("component", "family"), "node").join(
        components, "node", "left"
    )
    load_expr = f"greatest(length(content), {SLICE_BYTES // slice_items}) AS load"
    nodes = materialize(
        nodes.selectExpr(
            "node", "family", "coalesce(component, node) AS label", load_expr
        )
    )
    slices = running_totals(nodes, ["family"], ["label", "node"], ["load"]).selectExpr(
        "node",
        "label",
        f"struct(family, load_before DIV {SLICE_BYTES} AS part) AS slice",
    )
    tile_members = materialize(
        _build_unresolved_tiles(materialize(buckets.drop("pivot").join(slices, "node")))
    )
    if tile_members.isEmpty():
        return components
    edges = compare_tiles(
        tile_members,
        items.select("node", "content"),
        partial(_link_tile, similarity),
        EDGE_SCHEMA,
    )
    return connected_components(edges.union(components.select("node", "component")))


def compare_tiles(
    members: DataFrame,
    items: DataFrame,
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Join ``members`` to ``items`` (one row per ``node``) and apply ``compare`` to each ``tile``.

    The ``in_left`` and ``in_right`` flags mark which side of the tile a member is on. Both may be set.
    """
    # Tiles are compute-heavy for their size in bytes, so Spark must not coalesce small partitions.
    partitioned = members.join(items, "node").repartition(
        task_count(members.sparkSession), "tile"
    )
    return partitioned.groupBy("tile").applyInArrow(lambda tile: compare(tile), schema)


def _build_unresolved_tiles(buckets: DataFrame) -> DataFrame:
    """Assign each node to a tile for every slice that has a differently labelled node in one of its buckets."""
    bucket_slices = buckets.groupBy("bucket", "slice").agg(
        F.expr("if(min(label) = max(label), min(label), NULL) AS sole")
    )
    # Collapse a large component's slices into one row, so its own members filter them out before the explode.
    slices_by_label = bucket_slices.groupBy("bucket", "sole").agg(
        F.collect_list("slice").alias("others")
    )
    unresolved = lookup(buckets, slices_by_label, ["bucket"]).filter(
        "NOT (sole <=> label)"
    )
    side_exprs = ["slice <= other AS in_left", "slice >= other AS in_right"]
    tile_expr = (
        "struct(least(slice, other) AS left, greatest(slice, other) AS right) AS tile"
    )
    return (
        unresolved.withColumn("other", F.explode("others"))
        .selectExpr(tile_expr, "node", "label", *side_exprs)
        .distinct()
    )


def _link_pivots(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matches = map(
            similarity.matches, batch["content"].to_pylist(), batch["other"].to_pylist()
        )
        yield pa.record_batch({"a": batch["pivot"], "b": batch["node"]}).filter(
            pa.array(matches, pa.bool_())
        )


def _link_tile(similarity: Similarity, tile: pa.Table) -> pa.Table:
    """Return a spanning forest of the matches between a tile's sides. Nodes with the same label are already connected."""
    nodes = tile["node"].to_numpy()
    items = tile["content"].to_pylist()
    labels = tile["label"].to_numpy().copy()
    sketches = similarity.sketches(items)
    pending = tile["in_right"].to_numpy().copy()
    edges = []
    for left in np.flatnonzero(tile["in_left"].to_numpy()):
        pending[left] = False
        candidates = np.flatnonzero(pending & (labels != labels[left]))
        candidates = candidates[
            similarity.may_match(sketches[left], sketches[candidates])
        ]
        while len(candidates):
            right, candidates = candidates[0], candidates[1:]
            if similarity.matches(items[left], items[right]):
                edges.append((nodes[left], nodes[right]))
                labels[labels == labels[right]] = labels[left]
                candidates = candidates[labels[candidates] != labels[left]]
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})

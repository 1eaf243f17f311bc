"""Cluster embeddings by cosine similarity using an inverted multi-index.

Each vector is assigned to one index cell and probes as many of its nearest cells as the target recall
requires. The vectors probing a cell are compared with those assigned to it in tiles of bounded size, in double
precision. Tiles return link counts and a spanning forest, never the individual pairs.

Large groups of duplicates need no pairwise comparisons. Identical vectors collapse into one weighted node.
Dense regions of the sample are covered by balls whose radius is half the threshold angle, so all vectors in a
ball match each other by the triangle inequality.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.llm.arrays import to_lists
from matchcast.llm.components import connected_components, local_connected_components
from matchcast.llm.groups import lookup, with_group_totals
from matchcast.llm.matching import compare_tiles
from matchcast.llm.multi_index import MultiIndex, l2_normalise
from matchcast.runtime import materialize, create_small_df, union_all

SAMPLE_ROWS = 20_000
CELL_ROWS = 1024
SLICE_ROWS = 2048
# A ball is created for each region containing at least BALL_MEMBERS of the first BALL_SAMPLE_ROWS sampled vectors.
BALL_SAMPLE_ROWS = 2048
BALL_MEMBERS = 4

_NO_BALL = -1
_LINK_COUNT_SCHEMA = "node long, root long, links long"

log = logging.getLogger(__name__)


def cluster_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    sample_rows: int = SAMPLE_ROWS,
    cell_rows: int = CELL_ROWS,
    slice_rows: int = SLICE_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Return each ``vec_id`` with ``n_links``, ``component_id`` (the smallest reachable ID) and ``kept``.

    Pairs below the cosine ``threshold`` are never linked. Recall is approximately ``recall`` at the threshold and
    higher for more similar pairs. The index is fitted on about ``sample_rows`` vectors and covers the whole input,
    with about ``cell_rows`` vectors per cell.

    An ``embedding`` that is null, empty or all zeros, or contains a null or non-finite value, has no links,
    and vectors of different dimensions are never linked. Duplicate IDs are resolved to their maximum vector.
    Rows with a null ID are dropped, and other columns are ignored. Vectors are compared on all dimensions, the
    threshold is inclusive, and empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall <= 1):
        raise ValueError(
            "The threshold and the recall must lie above 0 and at most at 1."
        )
    vectors = _prepare_vectors(embeddings)
    points = vectors.filter("vec_id = node AND vector IS NOT NULL").select(
        "node", "weight", "vector"
    )
    link_counts = [create_small_df(embeddings.sparkSession, [], _LINK_COUNT_SCHEMA)]
    for dim, count in (
        points.groupBy(F.size("vector")).count().filter("count > 1").collect()
    ):
        dim_points = points.filter(F.size("vector") == dim)
        rng = np.random.default_rng(seed)
        balls, sample = _find_ball_centres(
            _sample(dim_points, sample_rows / count, seed), threshold
        )
        index = MultiIndex.fit(sample, max(2, round(math.sqrt(count / cell_rows))), rng)
        visits = index.cells_to_visit(sample, threshold, recall, rng)
        log.info(
            "%d vectors visit %d of %d x %d cells each",
            count,
            visits,
            len(index.first),
            len(index.second),
        )
        assign_fn = partial(_assign_cells_and_balls, index, visits, balls, threshold)
        assignments = materialize(
            dim_points.mapInArrow(
                assign_fn, "node long, weight long, ball long, cells array<long>"
            )
        )
        link_fn = partial(_link_tile, index, visits, threshold)
        link_counts += [
            _links_in_balls(assignments),
            compare_tiles(
                _build_cell_tiles(assignments, slice_rows),
                dim_points,
                link_fn,
                _LINK_COUNT_SCHEMA,
            ),
        ]
    link_counts = materialize(union_all(link_counts))

    components = connected_components(link_counts.selectExpr("node AS a", "root AS b"))
    nodes = materialize(
        link_counts.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node")
    )
    return lookup(vectors.drop("vector"), nodes, ["node"], "left").selectExpr(
        "vec_id",
        "weight - 1 + coalesce(links, 0) AS n_links",
        "coalesce(component, node) AS component_id",
        "vec_id = coalesce(component, node) AS kept",
    )


def measure_recall(
    embeddings: DataFrame, result: DataFrame, is_query: Column, threshold: float = 0.9
) -> float:
    """Return the fraction of the queries' true links counted in ``result``, or 1 if they have none.

    ``is_query`` is a predicate on ``vec_id``. The queries are compared with all vectors, block by block.
    """
    points = _prepare_vectors(embeddings).filter("vector IS NOT NULL")
    n_blocks = [
        max(1, math.ceil(df.count() / SLICE_ROWS))
        for df in (points.filter(is_query), points)
    ]
    slices = points.filter(is_query).selectExpr(
        "vec_id AS node", f"-1 - pmod(xxhash64(vec_id), {n_blocks[0]}) AS slice"
    )
    slices = slices.union(
        points.selectExpr("vec_id", f"pmod(xxhash64(vec_id), {n_blocks[1]})")
    )
    tiles = embeddings.sparkSession.range(math.prod(n_blocks))
    tiles = tiles.selectExpr(
        f"-1 - id % {n_blocks[0]} AS left", f"id DIV {n_blocks[0]} AS right"
    )

    def count_links(tile: pa.Table) -> pa.Table:
        a, b = tile["node"].to_numpy()[_find_similar_pairs(tile, threshold)]
        return pa.table({"links": [np.count_nonzero(a != b)]})

    counts = compare_tiles(
        _tile_members(tiles, slices),
        points.selectExpr("vec_id AS node", "vector"),
        count_links,
        "links long",
    )
    true_links = counts.agg(F.sum("links")).first()[0]
    return (
        result.filter(is_query).agg(F.sum("n_links")).first()[0] / true_links
        if true_links
        else 1.0
    )


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return each ID with its ``vector`` (null if invalid) and its duplicate group's minimum ID (``node``) and size."""
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    valid_vector = F.expr(
        f"if({is_finite} AND exists(embedding, x -> x != 0), embedding, NULL)"
    )
    rows = embeddings.filter("vec_id IS NOT NULL").groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    )
    digest_exprs = [
        f"if(vector IS NULL, vec_id, xxhash64({i}, vector)) AS digest{i}"
        for i in range(2)
    ]
    rows = materialize(
        rows.agg(F.max(valid_vector).alias("vector")).selectExpr("*", *digest_exprs)
    )
    grouped = with_group_totals(
        rows, ["digest0", "digest1"], node=F.min("vec_id"), weight=F.count("*")
    )
    return materialize(grouped.select("vec_id", "vector", "node", "weight"))


def _sample(points: DataFrame, fraction: float, seed: int) -> np.ndarray:
    """Sample about ``fraction`` of the vectors (at least one), ordered deterministically by a hash of their IDs."""
    hashed = points.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("node", F.lit(seed)), 11) / 2.0**53
    )
    sample = (
        hashed.filter(F.col("draw") < fraction).toArrow()
        or hashed.orderBy("draw").limit(1).toArrow()
    )
    return l2_normalise(_to_scaled_matrix(sample.sort_by("draw")["vector"]))


def _ball_cosine(threshold: float) -> float:
    """Return the cosine of half the threshold angle, with a margin for rounding error."""
    return math.sqrt((1 + threshold) / 2) + 1e-9


def _find_ball_centres(
    sample: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ball centres, and the sample with each ball's members replaced by its centre."""
    centres = []
    candidates = sample[:BALL_SAMPLE_ROWS]
    while len(candidates):
        centre = l2_normalise(
            candidates[0]
            + candidates[candidates @ candidates[0] >= threshold].sum(axis=0)
        )
        in_ball = candidates @ centre >= _ball_cosine(threshold)
        if in_ball.sum() >= BALL_MEMBERS:
            centres.append(centre)
            sample = sample[sample @ centre < _ball_cosine(threshold)]
            candidates = candidates[~in_ball]
        else:
            candidates = candidates[1:]
    balls = np.array(centres).reshape(-1, sample.shape[1])
    return balls, np.concatenate([sample, balls])


def _links_in_balls(assignments: DataFrame) -> DataFrame:
    members = assignments.filter(F.col("ball") != _NO_BALL).drop("cells")
    totals = with_group_totals(
        members, ["ball"], root=F.min("node"), total=F.sum("weight")
    )
    return totals.selectExpr("node", "root", "total - weight AS links")


def _build_cell_tiles(assignments: DataFrame, slice_rows: int) -> DataFrame:
    """Return the members of tiles that pair each slice of a cell's probing vectors with a slice of its own vectors."""
    group_keys = ["cell", "resident", "ball"]
    probes = assignments.selectExpr(
        "node", "ball", "posexplode(cells) AS (n, cell)"
    ).selectExpr("*", "n = 0 AS resident")
    slice_counts = materialize(
        probes.groupBy(*group_keys).agg(
            F.ceil(F.count("*") / slice_rows).alias("parts")
        )
    )
    slice_key = F.struct(*group_keys, "part")
    slices = lookup(probes, slice_counts, group_keys).withColumn(
        "part", F.expr("pmod(xxhash64(node), parts)")
    )
    cell_slices = slice_counts.withColumn(
        "part", F.expr("explode(sequence(0, parts - 1))")
    )
    tiles = (
        cell_slices.select("cell", slice_key.alias("left"))
        .join(
            cell_slices.filter("resident").select("cell", slice_key.alias("right")),
            "cell",
        )
        .filter(f"left.ball != right.ball OR left.ball = {_NO_BALL}")
    )
    return _tile_members(tiles, slices.select("node", slice_key.alias("slice")))


def _tile_members(tiles: DataFrame, slices: DataFrame) -> DataFrame:
    """Return the nodes in each tile, where a tile is a ``(left, right)`` pair of slice keys."""
    sides = tiles.selectExpr(
        "struct(left, right) AS tile",
        "explode(array_distinct(array(left, right))) AS slice",
    )
    flags = ["slice = tile.left AS in_left", "slice = tile.right AS in_right"]
    return sides.join(slices, "slice").selectExpr("tile", "node", *flags)


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert to float64 rows, each scaled by a power of two to keep squares finite without changing cosines."""
    rows = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def _assign_cells_and_balls(
    index: MultiIndex,
    visits: int,
    balls: np.ndarray,
    threshold: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = l2_normalise(_to_scaled_matrix(batch["vector"]))
        in_ball = vectors @ balls.T >= _ball_cosine(threshold)
        ball_ids = np.where(in_ball, np.arange(len(balls)), _NO_BALL).max(
            axis=1, initial=_NO_BALL
        )
        cells = to_lists(
            index.nearest_cells(vectors, visits).ravel(), np.full(len(batch), visits)
        )
        yield pa.record_batch(
            {
                "node": batch["node"],
                "weight": batch["weight"],
                "ball": ball_ids,
                "cells": cells,
            }
        )


def _find_similar_pairs(tile: pa.Table, threshold: float) -> np.ndarray:
    """Return a 2 x N array with the left and right tile row indices of the pairs at or above the threshold."""
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("in_left", "in_right")
    )
    vectors = _to_scaled_matrix(tile["vector"])
    norms = np.linalg.norm(vectors, axis=1)
    cosines = vectors[left] @ vectors[right].T
    cosines /= np.outer(norms[left], norms[right])
    a, b = np.nonzero(cosines >= threshold)
    return np.stack([left[a], right[b]])


def _link_tile(
    index: MultiIndex, visits: int, threshold: float, tile: pa.Table
) -> pa.Table:
    """Return each linked node with its root and link count.

    Two nodes that probe each other's cells are compared twice, but counted only when the smaller ID is probing.
    Only linked nodes need their cell lists for this check, so the lists are recomputed instead of shuffled.
    """
    nodes = tile["node"].to_numpy()
    weights = tile["weight"].to_numpy()
    probe_idx, target_idx = pairs = _find_similar_pairs(tile, threshold)
    linked = np.bincount(pairs.ravel(), minlength=len(nodes)) > 0
    cells = np.zeros((len(nodes), visits), np.int64)
    if linked.any():
        cells[linked] = index.nearest_cells(
            l2_normalise(_to_scaled_matrix(tile["vector"].filter(linked))), visits
        ) * len(nodes)
    is_mutual = np.isin(
        cells[probe_idx, 0] + target_idx, cells + np.arange(len(nodes))[:, None]
    )
    a, b = pairs[:, (nodes[probe_idx] < nodes[target_idx]) | ~is_mutual]
    links = (
        np.bincount(a, weights[b], len(nodes)) + np.bincount(b, weights[a], len(nodes))
    ).astype(np.int64)
    roots = nodes[local_connected_components(len(nodes), a, b)]
    return pa.table({"node": nodes, "root": roots, "links": links}).filter(links > 0)

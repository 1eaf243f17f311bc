"""Cluster similar lines that share a blocking key, without materializing all pairs in a bucket.

1. Compare each line with two of its buckets' pivots. This connects almost all of a near-duplicate cluster, at a
   cost linear in its size.
2. Split each bucket that still spans several components into parts of bounded size; each pair of parts is a tile.
   Parts of the bucket's largest component are not compared with each other, so it can be arbitrarily large. A task
   prefilters the pairs of many tiles at once, and verifies a pair only in the first bucket its lines share.

Lines are replicated across tiles, and replication grows with the corpus. Tiles are therefore shuffled in waves, each
no larger than one copy of all lines.

A candidate pair is skipped only if its lines are already connected, so neither step's partitioning affects the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.functions import named_exprs
from matchcast.llm import gapped_blocks, simhash
from matchcast.llm.arrays import from_bytes, positions_within_runs, to_bytes
from matchcast.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    local_connected_components,
)
from matchcast.llm.edit_distance import max_allowed_edits, within_distances
from matchcast.llm.groups import detect_skewed_groups, lookup
from matchcast.runtime import materialize, task_count, union_all

BLOCKS_PER_LINE = simhash.LINE_BLOCKS + simhash.LINE_SHINGLES + gapped_blocks.BLOCKS
PART_LINES = 512

# When sizing parts and tasks, a line longer than this counts as multiple lines.
_LINE_BYTES = 1024
_TASK_LINES = 16384
_PAIRS_PER_BATCH = 1 << 17
# Few pairs pass the prefilter and verification is cheapest in bulk, so batches are combined first.
_POOLED_BATCHES = 16
_TILE_KEY = ["bucket", "low", "high"]


def sketches(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each normalised line's SimHash and row of blocks. Gapped blocks come first; missing blocks are zero."""
    hashes, blocks = simhash.simhashes(lines)
    return hashes, np.hstack([gapped_blocks.gapped_blocks(lines), blocks]).view(
        np.int64
    )


def packed_sketches(lines: pa.Array) -> pa.Array:
    """Serialize both :func:`sketches` of each line into one binary value that is shuffled with the line."""
    rows = np.hstack([part.view(np.int64) for part in sketches(lines)])
    return from_bytes(
        rows.tobytes(), 8 * rows.shape[1] * np.arange(len(rows) + 1)
    ).cast(pa.binary())


class LineMatcher:
    """Pair filters over one or more normalised lines and their packed sketches. Pairs are given as two index arrays."""

    def __init__(self, contents: pa.Array, packed: pa.Array, threshold: float):
        rows = to_bytes(packed)[0].view(np.int64).reshape(len(packed), -1)
        hashes, self.blocks = np.hsplit(rows, [simhash.LINE_BITS // 64])
        self.hashes = hashes.T.astype(np.uint64, order="C")
        self.max_bits = simhash.max_differing_bits(threshold)
        self.contents = contents
        self.lengths = pc.utf8_length(contents).to_numpy()
        unique_lengths, inverse = np.unique(self.lengths, return_inverse=True)
        self.limits = np.array(
            [
                max_allowed_edits(length, threshold)
                for length in unique_lengths.tolist()
            ],
            np.int32,
        )[inverse]
        self.gapped = self.blocks[:, : 2 * gapped_blocks.BLOCKS]
        self.tags = [_low_bytes(self.gapped, absent) for absent in (0, 255)]

    def plausible(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return pairs that pass the length filter and have either close SimHashes or a matching gapped block."""
        length_ok = np.flatnonzero(
            abs(self.lengths[a] - self.lengths[b])
            <= np.maximum(self.limits[a], self.limits[b])
        )
        a, b = a[length_ok], b[length_ok]
        is_candidate = (
            sum(
                np.bitwise_count(words[a] ^ words[b]).astype(np.int16)
                for words in self.hashes
            )
            <= self.max_bits
        )
        # Blocks can match only if their low bytes do, so check those first, eight at a time.
        tag_matches = sum(
            (tags_a[a].view(np.uint8) == tags_b[b].view(np.uint8)).view("u8")
            for tags_a, tags_b in zip(*self.tags)
        )
        to_check = np.flatnonzero((tag_matches != 0) & ~is_candidate)
        gapped_a = self.gapped[a[to_check]]
        is_candidate[to_check] = (
            (gapped_a == self.gapped[b[to_check]]) & (gapped_a != 0)
        ).any(axis=1)
        return a[is_candidate], b[is_candidate]

    def first_meeting_in(
        self, a: np.ndarray, b: np.ndarray, buckets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate pairs across buckets, keeping those that share no block smaller than their bucket key."""
        seen = np.zeros(len(a), bool)
        blocks_b = self.blocks[b]
        for block_a in self.blocks[a].T:
            earlier = np.flatnonzero((block_a != 0) & (block_a < buckets) & ~seen)
            seen[earlier] = (blocks_b[earlier] == block_a[earlier, None]).any(axis=1)
        return a[~seen], b[~seen]

    def matching(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return pairs whose edit similarity, ``1 - edit_distance / max_length``, is at least the threshold."""
        pairs = list(
            zip(
                *(
                    self.contents.take(side).to_numpy(zero_copy_only=False)
                    for side in (a, b)
                )
            )
        )
        is_match = within_distances(pairs, np.maximum(self.limits[a], self.limits[b]))
        return a[is_match], b[is_match]


def _low_bytes(blocks: np.ndarray, absent: int) -> np.ndarray:
    """Pack the low bytes of each line's blocks into rows of 64-bit words, with one column per line."""
    tags = np.full((len(blocks), 8 * math.ceil(blocks.shape[1] / 8)), absent, np.uint8)
    np.copyto(tags[:, : blocks.shape[1]], blocks.astype(np.uint8), where=blocks != 0)
    return tags.view(np.uint64).T.copy()


def assign_pivots(buckets: DataFrame) -> DataFrame:
    """Return a materialized table of each ``node``, the ``pivots`` to compare it with, and an ``is_pivot`` flag."""
    random_pivot = "min_by(pivot, if(pivot != node, xxhash64(node, pivot), NULL))"
    pivot_aggs = named_exprs(
        pivots=f"array_distinct(array(min(pivot), {random_pivot}))",
        is_pivot="bool_or(pivot = node)",
    )
    return materialize(buckets.groupBy("node").agg(*pivot_aggs))


def cluster_similar_lines(
    buckets: DataFrame,
    contents: DataFrame,
    threshold: float,
    part_lines: int = PART_LINES,
) -> DataFrame:
    """Return each ``node`` with a match in one of its buckets, and its smallest connected node as ``component``.

    ``buckets`` is a materialized result of :func:`.shared_buckets.find_shared_buckets`. ``contents`` has one row for
    each of its nodes, with the normalised line as ``content`` and its packed ``sketch``. If ``contents`` also has the
    columns from :func:`assign_pivots`, it must already be materialized, and the lines are not copied again.
    """

    def explode_pivots(nodes: DataFrame) -> DataFrame:
        return (
            nodes.withColumn("pivot", F.explode("pivots"))
            .filter("pivot != node")
            .drop("pivots", "is_pivot")
        )

    items = (
        contents
        if "pivots" in contents.columns
        else materialize(contents.join(assign_pivots(buckets), "node"))
    )
    pivots = items.filter("is_pivot").selectExpr(
        "node AS pivot", "content AS other_content", "sketch AS other_sketch"
    )
    pairs = lookup(explode_pivots(items), pivots, ["pivot"])
    components = connected_components(
        pairs.mapInArrow(partial(_link_pivots, threshold), EDGE_SCHEMA)
    )

    loads = items.select(
        "node", *named_exprs(load=f"ceil(octet_length(content) / {_LINE_BYTES})")
    )
    labels = loads.join(components, "node", "left").selectExpr(
        "node", "load", "coalesce(component, node) AS label"
    )
    tile_members, total_load = _build_unresolved_tiles(
        materialize(buckets.drop("pivot").join(labels, "node").distinct()), part_lines
    )
    if not total_load:
        return components
    spark = buckets.sparkSession
    lines = items.select("node", "content", "sketch")
    num_cores = spark.sparkContext.defaultParallelism
    num_waves = math.ceil(
        total_load / max(loads.agg(F.sum("load")).first()[0], num_cores * _TASK_LINES)
    )
    num_tasks = max(task_count(spark), math.ceil(total_load / num_waves / _TASK_LINES))

    def compute_wave_edges(wave: int) -> DataFrame:
        tiles = (
            tile_members.filter(F.pmod(F.xxhash64(*_TILE_KEY), num_waves) == wave)
            .join(lines, "node")
            .repartition(num_tasks, *_TILE_KEY)
        )
        return materialize(
            tiles.mapInArrow(partial(_link_tiles, threshold), EDGE_SCHEMA)
        )

    return connected_components(
        union_all(map(compute_wave_edges, range(num_waves))).union(
            components.select("node", "component")
        )
    )


def _build_unresolved_tiles(
    labelled_buckets: DataFrame, part_lines: int
) -> tuple[DataFrame, int | None]:
    """Return the tile members and their total load for all buckets with more than one label.

    A bucket's first ``mixed`` parts are paired with all of its ``parts``. The rest contain only its ``main`` label.
    """
    label_loads = labelled_buckets.groupBy("bucket", "label").agg(
        F.sum("load").alias("load")
    )
    bucket_sizes = label_loads.groupBy("bucket").agg(
        *named_exprs(main="max_by(label, load)", settled="max(load)", total="sum(load)")
    )
    isolated_load = f"if(total > {part_lines}, settled, 0)"
    mixed_parts = f"ceil((total - {isolated_load}) / {part_lines})"
    layout = named_exprs(
        apart=isolated_load,
        mixed=mixed_parts,
        parts=f"{mixed_parts} + ceil({isolated_load} / {part_lines})",
    )
    unresolved = materialize(
        bucket_sizes.filter("total > settled").select(
            "bucket", "main", "total", *layout
        )
    )

    part = F.expr(
        "if(apart > 0 AND label = main, mixed + pmod(node, parts - mixed), pmod(node, mixed))"
    )
    other_part = F.expr("explode(sequence(0, if(part < mixed, parts, mixed) - 1))")
    assignments = (
        lookup(labelled_buckets, unresolved, ["bucket"])
        .withColumn("part", part)
        .withColumn("other", other_part)
    )
    tile_cols = named_exprs(low="least(part, other)", high="greatest(part, other)")
    total_load = unresolved.selectExpr(
        "sum((total - apart) * parts + apart * mixed)"
    ).first()[0]
    return assignments.select("bucket", *tile_cols, "part", "node", "label"), total_load


def _link_pivots(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [
            pa.concat_arrays([batch[name], batch[f"other_{name}"]])
            for name in ("content", "sketch")
        ]
        matcher = LineMatcher(*columns, threshold)
        row_indices = np.arange(len(batch))
        matched, _ = matcher.matching(
            *matcher.plausible(row_indices, row_indices + len(batch))
        )
        yield pa.record_batch({"a": batch["pivot"], "b": batch["node"]}).take(matched)


def _link_tiles(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield enough edges to connect all matches in a task's tiles. Nodes with the same label are already connected."""
    if not (batches := list(batches)):
        return
    rows = pa.concat_batches(batches).sort_by(
        [(name, "ascending") for name in (*_TILE_KEY, "part")]
    )
    matcher = LineMatcher(rows["content"], rows["sketch"], threshold)
    nodes = rows["node"].to_numpy()
    buckets = rows["bucket"].to_numpy()
    labels = np.unique(rows["label"].to_numpy(), return_inverse=True)[1]

    def prefilter_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        unconnected = labels[a] != labels[b]
        a, b = matcher.plausible(a[unconnected], b[unconnected])
        return matcher.first_meeting_in(a, b, buckets[a])

    candidates = starmap(prefilter_pairs, _generate_tile_pairs(rows))
    while buffered := list(islice(candidates, _POOLED_BATCHES)):
        a, b = map(np.concatenate, zip(*buffered))
        # Verify a few pairs per component first, since one match makes most of the others redundant.
        pair_limit = 4
        while len(a):
            selected = np.empty(len(a), bool)
            selected[labels[a].argsort(kind="stable")] = (
                positions_within_runs(np.bincount(labels[a])) < pair_limit
            )
            matched_a, matched_b = matcher.matching(a[selected], b[selected])
            yield pa.record_batch({"a": nodes[matched_a], "b": nodes[matched_b]})
            labels = local_connected_components(
                len(rows), labels[matched_a], labels[matched_b]
            )[labels]
            pending = ~selected & (labels[a] != labels[b])
            a, b, pair_limit = a[pending], b[pending], 16 * pair_limit


def _generate_tile_pairs(
    rows: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs into the sorted rows: all pairs within a one-part tile, or across a tile's two parts."""
    keys = np.stack([rows[name].to_numpy() for name in (*_TILE_KEY, "part")])
    key_changed = keys[:, 1:] != keys[:, :-1]
    row_indices = np.arange(len(rows))

    def find_run_ends(changes: np.ndarray) -> np.ndarray:
        last_indices = np.flatnonzero(np.append(changes.any(axis=0), True))
        return last_indices[last_indices.searchsorted(row_indices)] + 1

    starts = np.where(
        rows["low"].to_numpy() == rows["high"].to_numpy(),
        row_indices + 1,
        find_run_ends(key_changed),
    )
    counts = find_run_ends(key_changed[: len(_TILE_KEY)]) - starts
    for chunk in np.split(
        row_indices, 1 + np.flatnonzero(np.diff(np.cumsum(counts) // _PAIRS_PER_BATCH))
    ):
        a = np.repeat(chunk, counts[chunk])
        yield a, starts[a] + positions_within_runs(counts[chunk])

"""Edit distance self-join that links all similar lines, regardless of where the edits occur.

Distinct lines are ordered by length and split into slices of bounded size. Each pair of slices with compatible
lengths forms a tile, whose line pairs are pruned by :mod:`.edit_filter` and then verified exactly. There are no
false negatives, but the cost is quadratic in the number of lines of similar length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.llm.components import EDGE_SCHEMA, connected_components
from matchcast.llm.edit_distance import max_allowed_edits, within_distance
from matchcast.llm.edit_filter import find_candidate_pairs
from matchcast.runtime import materialize, create_small_df

SLICE_CHARS = 1 << 22

_SLICE_SCHEMA = "slice int, shortest int, longest int, lines binary"
_SLICES_PER_PARTITION = 8
_TASKS_PER_CORE = 16


def complete_components(
    contents: DataFrame,
    lengths: DataFrame,
    groups: DataFrame,
    threshold: float,
    slice_chars: int = SLICE_CHARS,
) -> DataFrame:
    """Return every ``node`` whose line matches another, with the smallest reachable node as its ``component``.

    ``contents`` has ``node``, ``length`` in characters and ``content``; it is read once and may contain duplicates.
    ``lengths`` is a materialized table of each ``node`` and its ``length``. Nodes that share a ``component`` in
    ``groups`` are known to be connected and are not verified again.
    """
    spark = contents.sparkSession
    load_by_length, total_load = _compute_load_by_length(lengths)
    cores = spark.sparkContext.defaultParallelism
    target_partitions = max(
        math.isqrt(_TASKS_PER_CORE * cores),
        total_load // (slice_chars * _SLICES_PER_PARTITION),
    )
    rows = contents.unionByName(groups.join(lengths, "node"), allowMissingColumns=True)
    slice_id = F.expr(
        f"int((load_before + pmod(node, lines) * load) DIV {slice_chars})"
    )
    lines = (
        rows.join(F.broadcast(load_by_length), "length")
        .withColumn("slice", slice_id)
        .repartitionById(min(target_partitions, total_load // slice_chars + 1), "slice")
        .groupBy("slice", "length", "node")
        .agg(
            F.max("content").alias("content"),
            F.coalesce(F.max("component"), "node").alias("label"),
        )
    )
    slices = materialize(
        lines.groupBy("slice").applyInArrow(_serialize_slice, _SLICE_SCHEMA)
    )
    # Tasks read the materialized slices directly, which avoids shuffling each line once per tile.
    earlier = slices.selectExpr(
        "slice AS earlier", "longest AS reach", "lines AS others"
    ).hint("shuffle_replicate_nl")
    tiles = slices.join(
        earlier,
        F.expr(f"earlier <= slice AND reach + 1 >= shortest * double({threshold})"),
    )
    tiles = tiles.selectExpr("lines", "if(earlier < slice, others, NULL) AS others")
    edges = tiles.mapInArrow(partial(_link_tiles, threshold), EDGE_SCHEMA)
    return connected_components(edges.union(groups.select("node", "component")))


def _compute_load_by_length(lengths: DataFrame) -> tuple[DataFrame, int]:
    """Return a table of line count, per-line load and cumulative load of shorter lines by length, and the total load.

    Lines totalling n characters have fewer than sqrt(2n) distinct lengths, so the table is small.
    """
    rows, total = [], 0
    for length, line_count in sorted(lengths.groupBy("length").count().collect()):
        # Very long lines need exact verification more often, so put fewer of them in each slice.
        load = max(256, length * min(16, 1 + length // 2048))
        rows.append((length, line_count, load, total))
        total += line_count * load
    return (
        create_small_df(
            lengths.sparkSession,
            rows,
            "length int, lines long, load long, load_before long",
        ),
        total,
    )


def _serialize_slice(lines: pa.Table) -> pa.Table:
    lines = lines.sort_by("length")
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, lines.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_table(lines)
    length_bounds = {"shortest": lines["length"][:1], "longest": lines["length"][-1:]}
    return pa.table(
        {
            "slice": lines["slice"][:1],
            **length_bounds,
            "lines": [sink.getvalue().to_pybytes()],
        }
    )


def _link_tiles(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for sides in zip(batch["others"], batch["lines"]):
            slices = [
                pa.ipc.open_stream(side.as_py()).read_all()
                for side in sides
                if side.is_valid
            ]
            yield _link_tile(threshold, slices)
        pa.default_memory_pool().release_unused()


def _link_tile(threshold: float, slices: list[pa.Table]) -> pa.RecordBatch:
    """Return a spanning forest of the matches within one slice or between two. Nodes sharing a label are connected."""
    tile = pa.concat_tables(slices)
    nodes = tile["node"].to_numpy()
    lines = tile["content"].to_pylist()
    labels = tile["label"].to_numpy().copy()
    limits = np.array([max_allowed_edits(len(line), threshold) for line in lines])
    offset = len(tile) - len(slices[-1])
    earlier_count = len(slices[0])
    ends = np.minimum(np.arange(offset, len(tile)), earlier_count)
    edges = []
    for left, right in find_candidate_pairs(
        lines[offset:], limits[offset:], lines[:earlier_count], ends
    ):
        disconnected = labels[offset + left] != labels[right]
        for i, j in zip(
            (offset + left[disconnected]).tolist(), right[disconnected].tolist()
        ):
            if labels[i] != labels[j] and within_distance(
                lines[i], lines[j], int(limits[i])
            ):
                edges.append((nodes[i], nodes[j]))
                labels[labels == labels[j]] = labels[i]
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.record_batch({"a": a, "b": b})

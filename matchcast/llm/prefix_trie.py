"""Prefix trie over conversation turns, used to find shared prefixes and the tokens saved by sharing them.

Texts are scanned once and replaced by 128-bit turn ids. Conversations are range-partitioned by those ids into
equal-sized shards, so duplicates and common prefixes do not cause skew. Each shard computes its nodes from a padded
matrix (:mod:`.trie_matrix`), and only the few nodes on a shard boundary need to be merged.

A very long conversation spans several matrix rows, one per *band* of turns. A node's key is the sum of its turn ids,
each hashed with its position, so a running total locates each band in the trie.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.functions import named_exprs
from matchcast.llm import trie_matrix
from matchcast.llm.turns import deduplicate_turns, with_positions, with_running_totals
from matchcast.runtime import materialize, task_count

# Approximate upper bounds on the rows and turns in each task's matrix.
SHARD_ROWS = 50_000
BAND_TURNS = 32

_WORD = r"[^\x20\x09-\x0D]+"
_HALVES = ("high", "low")
_SUMS = ("n_convs", "n_children", "forks", "saved_tokens")
_PIECE_SCHEMA = (
    "shard int, node binary, is_open boolean, depth long, conv_id long, open_parent binary, parent_conv_id long, "
    "n_convs long, n_children long, forks long, saved_tokens long, ends array<long>"
)


@dataclass(frozen=True)
class Trie:
    """A prefix trie with one row in ``nodes`` per distinct turn prefix, starting with the root at ``depth`` 0.

    ``node`` is the key. ``n_convs`` counts the conversations with that prefix, ``conv_id`` is their minimum id, and
    ``parent_conv_id`` is the parent node's ``conv_id``. ``n_children`` counts the node's children and ``n_leaves``
    the leaves of its subtree. ``saved_tokens`` is the word count of its conversations from the node's turn onward,
    minus the word count of the subtree.

    ``endings`` lists the ``conv_ids`` that end at each ``node``, ascending within a row and across ``part`` values.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_ending_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the digest of the comma-separated conversation ids ending there.

        SHA-256 cannot be partially aggregated, so each node's ids stream through one task, one part at a time.
        """
        id_lists = self.endings.selectExpr(
            "node", "part", "array_join(cast(conv_ids AS array<string>), ',') AS ids"
        )
        sorted_parts = id_lists.repartition("node").sortWithinPartitions("node", "part")
        digests = sorted_parts.mapInArrow(_digests, "node binary, ends_sha256 string")
        return self.nodes.join(digests, "node", "left").fillna(
            {"ends_sha256": hashlib.sha256().hexdigest()}
        )


def prefix_trie(
    conversations: DataFrame,
    conv_ids: DataFrame | None = None,
    shard_rows: int = SHARD_ROWS,
    band_turns: int = BAND_TURNS,
) -> Trie:
    """Build the prefix trie of conversations, following the :mod:`.turns` rules for nulls, ties and duplicates.

    Turns are compared by role and text. ``conv_ids`` may list additional conversations, which have no turns and end
    at the root. Empty input produces no nodes, not even a root. ``shard_rows`` and ``band_turns`` do not affect
    the result.
    """
    rows = _band_rows(conversations, band_turns)
    if conv_ids is not None:
        distinct_ids = (
            conv_ids.selectExpr("bigint(conv_id) AS conv_id").dropna().distinct()
        )
        empty_convs = distinct_ids.join(rows.filter("band = 0"), "conv_id", "left_anti")
        default_cols = named_exprs(
            band="0L", path="array(0L, 0L)", words="array(0)", goes_on="false"
        )
        rows = rows.unionByName(
            materialize(empty_convs.select("conv_id", *default_cols))
        )
    shards = _shards(_with_totals_below(rows, shard_rows), shard_rows)
    partial_nodes = materialize(
        shards.mapInArrow(partial(trie_matrix.node_pieces, band_turns), _PIECE_SCHEMA)
    )
    endings = partial_nodes.filter("size(ends) > 0").selectExpr(
        "node", "shard AS part", "ends AS conv_ids"
    )
    return Trie(_recombine(partial_nodes.drop("ends")), endings)


def _band_rows(conversations: DataFrame, band_turns: int) -> DataFrame:
    """Build one row per conversation and band.

    ``path`` holds the parent node's key followed by the turn ids, each as two 64-bit halves. ``words`` holds the
    corresponding word counts.
    """
    id_cols = [
        F.xxhash64(F.lit(half), F.length("role"), "role", "text").alias(half)
        for half in _HALVES
    ]
    n_words = F.regexp_count("text", F.lit(_WORD)).alias("words")
    turns = with_positions(
        materialize(
            deduplicate_turns(conversations).select(
                "conv_id", "turn", *id_cols, n_words
            )
        )
    )
    bands = (
        turns.withColumns({half: F.xxhash64("position", half) for half in _HALVES})
        .groupBy("conv_id", *named_exprs(band=f"(position - 1) DIV {band_turns}"))
        .agg(
            *named_exprs(
                cells="sort_array(collect_list(struct(position, array(high, low) AS id, words)))",
                bands="1",
            ),
            *named_exprs(
                **{half: f"sum(cast({half} AS decimal(20)))" for half in _HALVES}
            ),
        )
    )
    # Wrap sums at 64 bits to match integer overflow in the matrices.
    parent_key_sql = ", ".join(
        f"bigint(pmod({half}_before + {2**63}, {2**64}) - {2**63})" for half in _HALVES
    )
    rows = with_running_totals(
        materialize(bands), ["band"], [*_HALVES, "bands"]
    ).selectExpr(
        *[
            "conv_id",
            "band",
            f"concat(array({parent_key_sql}), flatten(cells.id)) AS path",
        ],
        *[
            "concat(array(0), cells.words) AS words",
            "band + 1 < bands_total AS goes_on",
        ],
    )
    return materialize(rows)


def _with_totals_below(rows: DataFrame, shard_rows: int) -> DataFrame:
    """Add to each band the subtree totals contributed by deeper bands of the same conversation."""
    metrics = ["forks", "saved"]
    deeper_bands = rows.filter("band > 0")
    if deeper_bands.isEmpty():
        return rows.selectExpr("*", *[f"0L AS {name}_below" for name in metrics])
    schema = "conv_id long, band long, forks long, saved long"
    totals = materialize(
        _shards(deeper_bands, shard_rows).mapInArrow(trie_matrix.row_totals, schema)
    )
    totals_below = with_running_totals(totals, ["band"], metrics).selectExpr(
        "conv_id",
        "band - 1 AS band",
        *[f"{name}_total - {name}_before AS {name}_below" for name in metrics],
    )
    return materialize(rows.join(totals_below, ["conv_id", "band"], "left").fillna(0))


def _shards(rows: DataFrame, shard_rows: int) -> DataFrame:
    """Range-partition the rows, adding to each shard an uncounted copy of the previous shard's last path."""
    n_shards = max(task_count(rows.sparkSession), math.ceil(rows.count() / shard_rows))
    # Range boundaries are sampled and may change on recomputation, so materialize before reading twice.
    ranges = materialize(
        rows.repartitionByRange(n_shards, "path", "conv_id").withColumn(
            "shard", F.spark_partition_id()
        )
    )
    last_paths = ranges.groupBy("shard").agg(
        *named_exprs(last="max(struct(path, band))")
    )
    boundary_rows = last_paths.selectExpr(
        "lead(shard) OVER (ORDER BY shard) AS shard", "last.*"
    ).dropna()
    boundary_rows = boundary_rows.selectExpr(
        "*", "array_repeat(0, int(size(path) DIV 2)) AS words"
    )
    combined = ranges.withColumn("counted", F.lit(True)).unionByName(
        boundary_rows, allowMissingColumns=True
    )
    return (
        combined.fillna(0)
        .fillna(False)
        .repartitionById(max(n_shards, ranges.rdd.getNumPartitions()), "shard")
    )


def _recombine(partial_nodes: DataFrame) -> DataFrame:
    """Merge the partial aggregates of open (shard-boundary) nodes.

    Children are joined to their open parents per shard, so the root does not become a hot key.
    """
    open_nodes = partial_nodes.filter("is_open").select("shard", "node", "conv_id")
    min_ids = open_nodes.groupBy("node").agg(
        *named_exprs(parent_conv_id="min(conv_id)")
    )
    parents = (
        open_nodes.drop("conv_id")
        .distinct()
        .join(min_ids, "node")
        .withColumnRenamed("node", "open_parent")
    )
    children = partial_nodes.drop("parent_conv_id").join(
        parents, ["shard", "open_parent"]
    )
    partial_nodes = children.unionByName(partial_nodes.filter("open_parent IS NULL"))

    agg_exprs = {
        "conv_id": "min(conv_id)",
        "parent_conv_id": "max(parent_conv_id)",
        **{c: f"sum({c})" for c in _SUMS},
    }
    merged = (
        partial_nodes.filter("is_open")
        .groupBy("node", "depth")
        .agg(*named_exprs(**agg_exprs))
    )
    nodes = merged.unionByName(
        partial_nodes.filter("NOT is_open").select(*merged.columns)
    )
    return nodes.selectExpr(
        "node",
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "1 + forks AS n_leaves",
        "saved_tokens",
    )


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_node_digests() -> Iterator[tuple[bytes, str]]:
        parts = (
            part
            for batch in batches
            for part in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
        )
        for node, node_parts in groupby(parts, key=lambda part: part[0]):
            digest = hashlib.sha256(next(node_parts)[1].encode())
            for _, ids in node_parts:
                digest.update(f",{ids}".encode())
            yield node, digest.hexdigest()

    node_digests = iter_node_digests()
    while chunk := list(islice(node_digests, 10_000)):
        yield pa.record_batch(list(map(list, zip(*chunk))), ["node", "ends_sha256"])

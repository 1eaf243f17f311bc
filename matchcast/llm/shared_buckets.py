"""Find the few buckets shared by multiple nodes when most buckets are singletons.

Bucket entries are shuffled to bounded-size shards as packed lists, at 16 bytes per entry. A bucket with several nodes
in one chunk of batches is already known to be shared. Its minimum node goes to the bucket's shard, to match entries
from other chunks, and all its nodes go together to a shard salted per chunk. A hot bucket therefore cannot overload
a single shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchcast.llm.arrays import from_bytes, splitmix64, to_bytes
from matchcast.runtime import task_count

SHARD_ENTRIES = 1 << 19

_RUN_BATCHES = 32
# Spark copies binary values in bulk, but would convert an array element by element.
_LIST_SCHEMA = "shard long, buckets binary, nodes binary"

# Maps a task's rows to batches of parallel arrays: 64-bit buckets and their corresponding nodes.
Entries = Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray]]]


def find_shared_buckets(
    df: DataFrame, entries: Entries, n_entries: int, shard_entries: int = SHARD_ENTRIES
) -> DataFrame:
    """Return every (``bucket``, ``node``) pair whose bucket also contains another node.

    ``n_entries`` is the approximate total entry count. ``pivot`` is the bucket's minimum node within the shard, which
    may be the node itself. A node sent to several shards may have a row from each, so that following pivots always
    leads to the minimum node of the whole bucket.
    """
    shards = max(task_count(df.sparkSession), math.ceil(n_entries / shard_entries))
    packed = df.mapInArrow(partial(_shard_entries, entries, shards), _LIST_SCHEMA)
    return packed.groupBy("shard").applyInArrow(
        lambda shard: _find_shared_in_shard(shard), "bucket long, node long, pivot long"
    )


def _shard_entries(
    entries: Entries, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entry_batches = entries(batches)
    while chunk := list(islice(entry_batches, _RUN_BATCHES)):
        min_entries, shared = _summarise_buckets(*map(np.concatenate, zip(*chunk)))
        salt = 1 + int(min_entries[1].view(np.uint64).sum())
        shard_ids = np.append(
            splitmix64(min_entries[0]), splitmix64(shared[0], salt)
        ) % np.uint64(shards)
        order = shard_ids.astype(np.min_scalar_type(shards)).argsort(kind="stable")
        shard_ids = shard_ids[order].view(np.int64)
        offsets = np.flatnonzero(np.diff(shard_ids, prepend=-1, append=shards))
        buckets, nodes = (
            _pack_binary(np.append(*arrays)[order], offsets)
            for arrays in zip(min_entries, shared)
        )
        yield pa.record_batch(
            {"shard": shard_ids[offsets[:-1]], "buckets": buckets, "nodes": nodes}
        )


def _pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return from_bytes(values.view(np.uint8), 8 * offsets).cast(pa.binary())


def _find_shared_in_shard(shard: pa.Table) -> pa.Table:
    _, shared = _summarise_buckets(
        *(
            to_bytes(shard[name].combine_chunks())[0].view(np.int64)
            for name in ("buckets", "nodes")
        )
    )
    columns = ["bucket", "node", "pivot"]
    return pa.table(shared, columns).group_by(columns, use_threads=False).aggregate([])


def _summarise_buckets(
    buckets: np.ndarray, nodes: np.ndarray
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return each bucket with its minimum node, and the buckets, nodes and pivots of all entries in shared buckets."""
    is_candidate = _flag_possible_duplicates(buckets)
    singletons = [buckets[~is_candidate], nodes[~is_candidate]]
    order = np.flatnonzero(is_candidate)
    order = order[buckets[order].argsort()]
    buckets, nodes = buckets[order], nodes[order]
    starts = np.flatnonzero(np.diff(buckets, prepend=buckets[:1] - 1))
    min_nodes = np.minimum.reduceat(nodes, starts)
    sizes = np.diff(starts, append=len(nodes))
    is_shared = min_nodes != np.maximum.reduceat(nodes, starts)
    mask = np.repeat(is_shared, sizes)
    pivots = np.repeat(min_nodes[is_shared], sizes[is_shared])
    return list(map(np.append, singletons, [buckets[starts], min_nodes])), [
        buckets[mask],
        nodes[mask],
        pivots,
    ]


def _flag_possible_duplicates(buckets: np.ndarray) -> np.ndarray:
    """Flag all duplicate buckets, with a few false positives. 32-bit fingerprints sort far faster than full entries."""
    fingerprints = (buckets ^ buckets >> 32).astype(np.uint32)
    ordered = np.sort(fingerprints)
    n_slots = 2 << len(fingerprints).bit_length()
    has_duplicate = np.zeros(n_slots, bool)
    has_duplicate[ordered[1:][ordered[1:] == ordered[:-1]] & n_slots - 1] = True
    return has_duplicate.take(fingerprints & n_slots - 1)

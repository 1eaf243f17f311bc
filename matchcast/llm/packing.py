"""Bin-pack document pieces into sequences, with an optimality certificate.

Pieces are sorted by length and distributed round-robin, so partitions of bounded size get the same mix of lengths.
Each partition is packed with best-fit decreasing, and dual feasible functions give a lower bound on its sequence
count. A partition that meets the bound is certified optimal. The others keep their full sequences and reshuffle
the rest, so the least-filled sequences from all partitions are co-located and repacked. A new packing is accepted
only if it uses fewer sequences.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.llm.arrays import counts_to_offsets
from matchcast.llm.documents import unwrap_rows
from matchcast.llm.tokens import SEQUENCE_TOKENS
from matchcast.operators.ordering import with_row_numbers, running_totals
from matchcast.runtime import materialize, union_all

PARTITION_PIECES = 50_000
# Maximum number of steps in the staircase functions evaluated for the lower bound.
MAX_STEPS = 20

_PLACED = ["place", "length", "rank", "sequence_id", "offset"]
_PACKED_SCHEMA = ", ".join(
    [*(f"{name} long" for name in [*_PLACED, "filled", "pieces"]), "certified boolean"]
)

log = logging.getLogger(__name__)


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    partition_pieces: int = PARTITION_PIECES,
) -> DataFrame:
    """Add each piece's ``sequence_id``, its ``offset`` in that sequence, and the sequence's ``certified`` flag.

    ``pieces`` has the columns ``doc_id``, ``piece`` and ``length``, as returned by :func:`.tokens.token_pieces`;
    other columns are passed through. A sequence is certified if it is full or its last partition met the lower bound.
    Repacking continues until all sequences are certified or a round makes no improvement. Ties in length are broken
    by id, so results are deterministic. Duplicate rows and rows without an id are packed like any others. The added
    columns are null if the length is null or outside 1 to ``capacity``.
    """
    indexed = materialize(
        pieces.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place")
        )
    )
    piece_lengths = indexed.selectExpr(
        "place",
        "row.doc_id",
        "row.piece",
        "bigint(row.length) AS length",
        "0 AS corpus",
    )
    piece_lengths = materialize(
        piece_lengths.filter(F.col("length").between(1, capacity))
    )
    ranked = with_row_numbers(
        piece_lengths,
        ["corpus"],
        [F.desc("length"), "doc_id", "piece", "place"],
        "rank",
    )

    # Start with one sequence per piece.
    pending = ranked.selectExpr(
        "place", "length", "rank", "rank AS sequence_id", "0L AS offset"
    )
    num_pending_pieces = num_pending_sequences = piece_lengths.count()
    partition_key, certified_dfs = F.col("rank"), []
    while True:
        num_partitions = max(1, math.ceil(num_pending_pieces / partition_pieces))
        partitioned = pending.repartitionById(
            num_partitions, (partition_key % num_partitions).cast("int")
        ).select(*_PLACED)
        packed = materialize(
            partitioned.mapInArrow(partial(_repack, capacity), _PACKED_SCHEMA)
        )
        count_before = num_pending_sequences
        count_after, num_pending_sequences, num_pending_pieces = packed.selectExpr(
            "count_if(offset = 0)",
            "count_if(offset = 0 AND NOT certified)",
            "count_if(NOT certified)",
        ).first()
        log.info(
            "Packed %d sequences into %d, of which %d lack a certificate",
            count_before,
            count_after,
            num_pending_sequences,
        )
        if not num_pending_pieces or count_after == count_before:
            break
        certified_dfs.append(packed.filter("certified"))
        pending = _emptiest_first(packed.filter("NOT certified"))
        partition_key = F.expr(f"pieces_before DIV {partition_pieces}")

    assigned = indexed.join(union_all([*certified_dfs, packed]), "place", "left")
    return unwrap_rows(
        assigned,
        **{name: F.col(name) for name in ("sequence_id", "offset", "certified")},
    )


def sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with the concatenated ``ids`` and the ``doc_ids`` and ``lengths`` of its pieces."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    concat_ids_expr = (
        "aggregate(parts.ids, binary(''), (ids, more) -> concat(ids, more)) AS ids"
    )
    grouped = packed.filter("sequence_id IS NOT NULL").groupBy("sequence_id").agg(parts)
    return grouped.selectExpr(
        "sequence_id",
        concat_ids_expr,
        "parts.doc_id AS doc_ids",
        "parts.length AS lengths",
    )


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of sequences needed to pack these lengths.

    A dual feasible function transforms lengths so that any set that fit together still fits, so the transformed
    total gives a bound. Two families are composed (Fekete and Schepers, 2001): one rounds lengths down to a staircase
    function; the other drops lengths below a threshold and rounds up those that leave less free space than it.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    thresholds = np.arange(capacity // 2 + 1)
    large_counts = len(lengths) - counts_to_offsets(counts)[capacity - thresholds + 1]
    bound = 0
    for steps in range(1, MAX_STEPS + 1):
        quotients, remainders = np.divmod(sizes * (steps + 1), capacity)
        for transformed_sizes in (
            sizes * steps,
            np.where(remainders == 0, sizes * steps, quotients * capacity),
        ):
            prefix_sums = counts_to_offsets(transformed_sizes * counts)
            medium_totals = (
                prefix_sums[capacity - thresholds + 1] - prefix_sums[thresholds]
            )
            bound = max(
                bound, (large_counts - (-medium_totals // (capacity * steps))).max()
            )
    return int(bound)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in order using best fit. For each, return the index of its sequence's first piece and its own offset."""
    sequences_by_space = defaultdict(list)
    # Bit n is set while some sequence has room for exactly n more tokens.
    free_space_mask = 0
    first_pieces, offsets = [], []
    for piece, length in enumerate(lengths.tolist()):
        first_piece, free_space = piece, capacity
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            first_piece = sequences_by_space[free_space].pop()
            if not sequences_by_space[free_space]:
                free_space_mask ^= 1 << free_space
        first_pieces.append(first_piece)
        offsets.append(capacity - free_space)
        sequences_by_space[free_space - length].append(first_piece)
        free_space_mask |= 1 << free_space - length
    return np.array(first_pieces, np.int64), np.array(offsets, np.int64)


def _emptiest_first(packed: DataFrame) -> DataFrame:
    """Add ``pieces_before``, the number of pieces in less-filled sequences. It is constant within a sequence."""
    piece_counts = packed.withColumns(
        {"pieces": F.expr("if(offset = 0, pieces, 0)"), "corpus": F.lit(0)}
    )
    return running_totals(
        piece_counts,
        ["corpus"],
        ["filled", "sequence_id", F.desc("offset")],
        ["pieces"],
    )


def _repack(
    capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Repack one partition if that reduces its sequence count, then check the result against the lower bound."""
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches).sort_by("rank")
    pieces = {name: table[name].to_numpy() for name in table.column_names}
    first_pieces, offsets = best_fit(pieces["length"], capacity)
    if np.count_nonzero(offsets == 0) < np.count_nonzero(pieces["offset"] == 0):
        pieces.update(sequence_id=pieces["rank"][first_pieces], offset=offsets)
    sequence_indices = np.unique(pieces["sequence_id"], return_inverse=True)[1]
    counts = np.bincount(sequence_indices)
    filled = np.bincount(sequence_indices, pieces["length"]).astype(np.int64)[
        sequence_indices
    ]
    certified = (filled == capacity) | (
        len(counts) == lower_bound(pieces["length"], capacity)
    )
    yield pa.record_batch(
        {
            **pieces,
            "filled": filled,
            "pieces": counts[sequence_indices],
            "certified": certified,
        }
    )

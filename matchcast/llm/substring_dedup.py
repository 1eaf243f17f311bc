"""Substring deduplication using content-defined chunking.

A rolling gear hash is computed over each text's bytes, with a chunk boundary at every local minimum.
Boundaries depend only on nearby bytes, so a passage is chunked the same way at any position, and an
insertion affects only adjacent chunks. Chunks are grouped by digest. Every occurrence after the first
is a duplicate, and contiguous runs of duplicates that meet a minimum length are removed.

When a word or short phrase repeats, the local minima tie and each one becomes a boundary. The region therefore
splits into identical chunks of one period each, regardless of its length or context.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.llm import documents
from matchcast.llm.arrays import (
    WHITE_SPACE,
    digests,
    from_bytes,
    splitmix64,
    slice_text_batches,
    to_bytes,
    to_lists,
)
from matchcast.llm.documents import DOC_KEY
from matchcast.llm.groups import with_group_totals
from matchcast.runtime import materialize

CHUNK_BYTES = 32
MIN_RUN_BYTES = 100

# The 16-bit hash shifts by one bit per byte, which gives a 16-byte rolling window.
_WINDOW = 16
GEAR_TABLE = splitmix64(np.arange(256)).astype(np.uint16)
# Search limit when moving either end of a removed span inward to a word boundary.
_MAX_WORD_BYTES = 24
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def remove_repeated_passages(
    docs: DataFrame, min_run_bytes: int = MIN_RUN_BYTES, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Remove duplicate passages from each row's ``text`` and add ``removed_spans`` and ``removed_chars``.

    Spans are 0-based, end-exclusive code point ranges in the original text and exclude partially duplicated words.
    About 40 bytes at each end of a passage fall in non-matching chunks and are retained, so the defaults detect
    passages of roughly 35 words or more and skip single sentences. A long run of one repeated character, word or
    phrase duplicates itself, so only its ends are retained, even in its first occurrence.

    The first occurrence is chosen by smallest id, then by offset; duplicates within a document are also
    removed. Rows with a null text or id are unchanged, and duplicate rows all get the same result.
    Empty input returns no rows; see :mod:`.documents`.
    """
    remove_runs_udf = F.arrow_udf(
        _remove_runs, f"struct<text: string, spans: {_SPANS_SCHEMA}>"
    )
    annotated_df = documents.join_annotations(
        docs, find_repeated_runs(docs, min_run_bytes, chunk_bytes)
    )
    text = F.when(F.col("runs").isNotNull(), documents.sanitize_text("row.text"))
    edits_df = annotated_df.select("row", remove_runs_udf(text, "runs").alias("edit"))
    spans = F.coalesce("edit.spans", F.array().cast(_SPANS_SCHEMA))
    return documents.unwrap_rows(
        edits_df,
        text=F.coalesce("edit.text", "row.text"),
        removed_spans=spans,
        removed_chars=F.aggregate(
            spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
        ),
    )


def find_repeated_runs(
    docs: DataFrame, min_run_bytes: int = MIN_RUN_BYTES, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return the key of each document with long runs of duplicate chunks, and their byte spans as ``runs``."""
    if chunk_bytes < 2:
        raise ValueError("Chunks need an average length of at least 2 bytes.")
    schema = "doc_id long, text_hash int, digests array<long>, ends array<int>"
    chunked_docs_df = materialize(
        documents.texts(docs).mapInArrow(partial(_chunk_texts, chunk_bytes), schema)
    )
    # Pack the start and end offsets into one long to reduce row size in the largest shuffle.
    chunks_df = chunked_docs_df.selectExpr(
        "*", "posexplode(digests) AS (n, digest)"
    ).selectExpr(
        "digest",
        *DOC_KEY,
        "shiftleft(bigint(coalesce(get(ends, n - 1), 0)), 32) + ends[n] AS span",
    )
    location = F.struct(*DOC_KEY, "span")
    duplicates_df = with_group_totals(
        chunks_df, ["digest"], first=F.min(location)
    ).filter(location != F.col("first"))
    boundaries_df = duplicates_df.groupBy(*DOC_KEY).agg(
        F.expr("collect_set(int(shiftright(span, 32))) AS starts"),
        F.expr(f"collect_set(int(span & {2**31 - 1})) AS ends"),
    )
    # Merge adjacent duplicates into runs by dropping offsets that are both a start and an end.
    run_bounds_expr = (
        "sort_array(array_except(starts, ends)), sort_array(array_except(ends, starts))"
    )
    spans_expr = f"zip_with({run_bounds_expr}, (a, b) -> struct(a AS start, b AS end))"
    runs = f"filter({spans_expr}, run -> run.end - run.start >= {min_run_bytes})"
    return materialize(boundaries_df.selectExpr(*DOC_KEY, f"{runs} AS runs")).filter(
        "size(runs) > 0"
    )


def find_chunk_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, chunk_bytes: int = CHUNK_BYTES
) -> np.ndarray:
    """Return chunk boundary offsets for concatenated texts, roughly ``chunk_bytes`` apart."""
    radius = chunk_bytes // 2
    # Vectorize the recurrence hash = 2 * hash + gear[byte] by doubling the window size at each step.
    hashes = GEAR_TABLE[data]
    for step in (1, 2, 4, 8):
        hashes[step:] += hashes[:-step] << step
    rolling_min, window_size = hashes, 1
    while window_size < radius:
        step = min(window_size, radius - window_size)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        window_size = window_size + step
    inner = hashes[radius:-radius]
    candidates = radius + np.flatnonzero(
        (inner <= rolling_min[: len(inner)]) & (inner <= rolling_min[radius + 1 :])
    )
    # Drop candidates near either end of a text, where the comparison includes bytes from adjacent texts.
    text_idx = text_offsets.searchsorted(candidates, side="right") - 1
    is_valid = (candidates - text_offsets[text_idx] >= _WINDOW + radius) & (
        text_offsets[text_idx + 1] - candidates > radius
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = is_boundary[candidates[is_valid]] = True
    return np.flatnonzero(is_boundary)


def _chunk_texts(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        data, text_offsets = to_bytes(batch["text"])
        chunk_offsets = find_chunk_boundaries(data, text_offsets, chunk_bytes)
        chunk_offsets, hashes = _merge_consecutive_duplicates(
            chunk_offsets, digests(from_bytes(data, chunk_offsets)), text_offsets
        )
        chunk_counts = np.diff(chunk_offsets.searchsorted(text_offsets))
        digest_lists = to_lists(hashes.view(np.int64), chunk_counts)
        ends = to_lists(
            (chunk_offsets[1:] - np.repeat(text_offsets[:-1], chunk_counts)).astype(
                np.int32
            ),
            chunk_counts,
        )
        yield batch.select(DOC_KEY).append_column(
            "digests", digest_lists
        ).append_column("ends", ends)


def _merge_consecutive_duplicates(
    chunk_offsets: np.ndarray, hashes: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge consecutive identical chunks after the first into one with the same digest, since all are duplicates."""
    is_duplicate = np.append(False, hashes[1:] == hashes[:-1])[
        : len(hashes)
    ] & ~np.isin(chunk_offsets[:-1], text_offsets)
    drop_idx = 1 + np.flatnonzero(is_duplicate[1:] & is_duplicate[:-1])
    return np.delete(chunk_offsets, drop_idx), np.delete(hashes, drop_idx)


def _remove_runs(texts: pa.Array, runs: pa.Array) -> pa.Array:
    edits = (
        (
            _remove_runs_from_text(text.as_buffer().to_pybytes(), spans.as_py())
            if spans.is_valid
            else None
        )
        for text, spans in zip(texts, runs)
    )
    spans_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    return pa.array(edits, pa.struct({"text": pa.string(), "spans": spans_type}))


def _remove_runs_from_text(data: bytes, runs: list[dict[str, int]]) -> dict:
    segments = []
    spans = []
    byte_offset = 0
    char_offset = 0
    for run in runs:
        start = _find_word_boundary(data, run["start"], 1)
        end = _find_word_boundary(data, run["end"], -1)
        if start < end:
            segments.append(data[byte_offset:start].decode())
            char_start = char_offset + len(segments[-1])
            byte_offset = end
            char_offset = char_start + len(data[start:end].decode())
            spans.append({"start": char_start, "end": char_offset})
    return {"text": "".join(segments) + data[byte_offset:].decode(), "spans": spans}


def _find_word_boundary(data: bytes, offset: int, direction: int) -> int:
    """Return the next word boundary in ``direction``, or the next UTF-8 character boundary if none is in range."""
    for pos in range(offset, offset + direction * _MAX_WORD_BYTES, direction):
        if pos in (0, len(data)) or data[pos - (direction > 0)] in WHITE_SPACE:
            return pos
    while 0 < offset < len(data) and data[offset] & 0xC0 == 0x80:
        offset += direction
    return offset

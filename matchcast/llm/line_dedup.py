"""Exact and near-duplicate line removal across a corpus.

Lines are normalised, and identical lines map to a single node. Each line's blocking keys are the pigeonhole blocks of
its SimHashes (:mod:`.simhash`) and six :mod:`.gapped_blocks`. Lines that share a block are verified by edit similarity
(:mod:`.line_links`), and only the first occurrence in each connected component is kept.

Lines that are identical or one edit apart are always detected, and every linked pair passes exact verification. Other
pairs are missed if none of their selected spans is intact: mostly short lines with several edits, and lines with typos
in most words. The optional exhaustive :mod:`.edit_join` detects these as well.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast.llm import documents
from matchcast.llm.arrays import (
    digests,
    from_bytes,
    counts_to_offsets,
    positions_within_runs,
    slice_text_batches,
    to_bytes,
    translate,
)
from matchcast.llm.documents import DOC_KEY
from matchcast.llm.edit_join import complete_components
from matchcast.llm.groups import with_group_totals
from matchcast.llm.hash_filter import HashFilter
from matchcast.llm.line_links import (
    BLOCKS_PER_LINE,
    PART_LINES,
    cluster_similar_lines,
    packed_sketches,
    assign_pivots,
    sketches,
)
from matchcast.llm.shared_buckets import find_shared_buckets
from matchcast.runtime import early_shuffle_cleanup, materialize

_SEPARATOR_BYTES = (string.punctuation + string.whitespace).encode()
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATOR_BYTES, b" " * len(_SEPARATOR_BYTES))
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
_LINE_KEY = [*DOC_KEY, "line_no"]
_OCCURRENCE_SCHEMA = (
    "doc_id long, text_hash int, line_no int, node long, content string, salt long"
)
# Number of text slices a task buffers for map-side duplicate detection before the shuffle.
_RUN_SLICES = 16
# Sketching makes dozens of passes over a slice's words, so a slice should fit in the CPU cache.
_SKETCH_BYTES = 1 << 19
# Fraction of documents sampled to estimate the shard count, which does not affect the result.
_SIZING_SAMPLE_FRACTION = 1 / 16


def remove_repeated_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    exhaustive: bool = False,
    part_lines: int = PART_LINES,
) -> DataFrame:
    """Remove duplicate lines from each row, adding ``removed_lines`` (zero-based line numbers) and ``n_removed``.

    Text is split on line feeds. Normalisation lowercases each line, maps digits to 0, and collapses runs of ASCII
    punctuation and whitespace to one space. Lines that normalise to an empty string are never removed. The first
    occurrence is chosen by smallest id, then line number; duplicates within a document are removed too.
    Null texts and rows without an id are unchanged, duplicate rows all get the same result, and empty input
    returns no rows; see :mod:`.documents`.

    ``exhaustive`` produces the same clusters as an all-pairs comparison, at a cost quadratic in the line count.
    ``part_lines`` controls task size and does not affect the result.
    """
    with early_shuffle_cleanup(docs.sparkSession):
        duplicates = find_repeated_lines(docs, threshold, exhaustive, part_lines)
    rows = documents.join_annotations(docs, duplicates)
    text = F.when(F.col("lines").isNotNull(), documents.sanitize_text("row.text"))
    line_numbers = F.coalesce("lines", F.array().cast("array<int>"))
    deduplicated_text = F.coalesce(
        F.arrow_udf(_drop_lines, "string")(text, "lines"), "row.text"
    )
    return documents.unwrap_rows(
        rows,
        text=deduplicated_text,
        removed_lines=line_numbers,
        n_removed=F.size(line_numbers),
    )


def find_repeated_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    exhaustive: bool = False,
    part_lines: int = PART_LINES,
) -> DataFrame:
    """Return the key of each document with lines to remove, and their sorted line numbers as ``lines``."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie above 0 and at most at 1.")
    texts = documents.texts(docs)
    buckets = materialize(
        find_shared_buckets(
            texts.select("text"),
            _emit_bucket_entries,
            _estimate_line_count(docs) * BLOCKS_PER_LINE,
        )
    )
    sketch = F.arrow_udf(_sketch_non_null_lines, "binary")("content")
    flagged = materialize(
        _flag_occurrences(texts, assign_pivots(buckets)).withColumn("sketch", sketch)
    )

    first_occurrences = flagged.filter("is_first")
    components = cluster_similar_lines(
        buckets, first_occurrences.drop(*_LINE_KEY, "is_first"), threshold, part_lines
    )
    if exhaustive:
        all_lines = texts.mapInArrow(
            _emit_line_contents, "node long, length int, content string"
        )
        components = complete_components(
            all_lines,
            materialize(all_lines.drop("content").distinct()),
            components,
            threshold,
        )
        first_occurrences = _flag_occurrences(texts, components.select("node")).filter(
            "is_first"
        )

    line_key = F.struct(*_LINE_KEY)
    clustered = materialize(
        first_occurrences.select("node", *_LINE_KEY).join(components, "node")
    )
    grouped = with_group_totals(clustered, ["component"], first=F.min(line_key))
    duplicates = (
        grouped.filter(line_key != F.col("first"))
        .select(_LINE_KEY)
        .union(flagged.filter("NOT is_first").select(_LINE_KEY))
    )
    return materialize(
        duplicates.groupBy(*DOC_KEY).agg(
            F.sort_array(F.collect_set("line_no")).alias("lines")
        )
    )


def normalise_lines(lines: pa.Array) -> pa.Array:
    """Normalise lines for comparison. In scripts written without spaces, each character becomes a word."""
    lines = pc.utf8_lower(lines)
    if to_bytes(lines)[0].max(initial=0) >= 0xE0:
        lines = pc.replace_substring_regex(lines, _UNSPACED_SCRIPTS, r" \0 ")
    data, offsets = to_bytes(lines)
    data = translate(
        data, _SEPARATORS_TO_SPACES.translate(bytes.maketrans(b"123456789", b"0" * 9))
    )
    is_space = data == ord(" ")
    keep_mask = np.append(True, ~(is_space[1:] & is_space[:-1]))[: len(data)]
    collapsed = from_bytes(
        data[keep_mask], offsets - np.flatnonzero(~keep_mask).searchsorted(offsets)
    )
    return pc.ascii_trim(collapsed.view(pa.large_string()), " ")


def _estimate_line_count(docs: DataFrame) -> int:
    sample = documents.texts(docs.sample(fraction=_SIZING_SAMPLE_FRACTION, seed=0))
    sample_line_count = sample.selectExpr(
        r"sum(1 + octet_length(text) - octet_length(replace(text, '\n')))"
    ).first()[0]
    return round((sample_line_count or 0) / _SIZING_SAMPLE_FRACTION)


def _flag_occurrences(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return all exact duplicates, plus the first occurrence (``is_first``) of each node in ``candidates``.

    There is one first-occurrence row per candidate, with the normalised line as ``content`` and the candidate's
    other columns. Other lines are shuffled as digests only, apart from false positives of the bounded-size filter.
    """
    emit_occurrences = partial(_emit_occurrences, HashFilter.of(candidates, "node"))
    # Candidate rows have a null line key, so they sort last in their window.
    candidate_rows = candidates.selectExpr("*", "0L AS salt")
    combined = texts.mapInArrow(emit_occurrences, _OCCURRENCE_SCHEMA).unionByName(
        candidate_rows, allowMissingColumns=True
    )
    ordered_window = Window.partitionBy("node", "salt").orderBy(
        *map(F.asc_nulls_last, _LINE_KEY)
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first = (F.col("salt") == 0) & (F.rank().over(ordered_window) == 1)
    is_candidate_first = F.last("doc_id").over(full_window).isNull() & (
        F.row_number().over(ordered_window) == 1
    )
    candidate_cols = {
        name: F.last(name).over(full_window)
        for name in candidates.columns
        if name != "node"
    }
    masked_cols = {
        name: F.when(is_candidate_first, value)
        for name, value in {"content": F.col("content"), **candidate_cols}.items()
    }
    flagged = combined.withColumns({"is_first": is_first, **masked_cols}).drop("salt")
    return flagged.filter(
        "doc_id IS NOT NULL AND (content IS NOT NULL OR NOT is_first)"
    )


def _emit_occurrences(
    wanted: HashFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the location of every line. Duplicates detected map-side get a ``salt`` to avoid skew on frequent lines."""
    locations = map(partial(_places, wanted), slice_text_batches(batches))
    while buffered := list(islice(locations, _RUN_SLICES)):
        rows = pa.concat_batches(buffered).sort_by(
            [(name, "ascending") for name in ("node", *_LINE_KEY)]
        )
        columns = (rows[name].to_numpy() for name in ("node", *_LINE_KEY))
        equals_previous = np.array(
            [np.diff(values, prepend=values[:1] - 1) == 0 for values in columns]
        )
        row_indices = np.arange(len(rows))
        is_duplicate = equals_previous[0]
        contents = rows["content"].take(pa.array(row_indices, mask=is_duplicate))
        rows = rows.drop_columns("content").append_column("content", contents)
        yield rows.append_column("salt", pa.array(row_indices * is_duplicate)).filter(
            ~equals_previous.all(axis=0)
        )


def _places(wanted: HashFilter, batch: pa.RecordBatch) -> pa.RecordBatch:
    line_lists = pc.split_pattern(batch["text"], "\n")
    counts = np.diff(line_lists.offsets.to_numpy())
    lines = normalise_lines(line_lists.values)
    nodes = digests(lines).view(np.int64)
    contents = lines.take(pa.array(np.arange(len(lines)), mask=~wanted.passes(nodes)))
    rows = batch.select(DOC_KEY).take(np.repeat(np.arange(len(batch)), counts))
    rows = rows.append_column(
        "line_no", pa.array(positions_within_runs(counts), pa.int32())
    )
    rows = rows.append_column("node", pa.array(nodes)).append_column(
        "content", contents.cast(pa.string())
    )
    return rows.filter(pc.binary_length(lines).to_numpy() > 0)


def _emit_bucket_entries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for lines in map(_distinct_lines, slice_text_batches(batches, _SKETCH_BYTES)):
        _, blocks = sketches(lines)
        yield blocks[blocks != 0], np.repeat(
            digests(lines).view(np.int64), np.count_nonzero(blocks, axis=1)
        )


def _sketch_non_null_lines(lines: pa.Array) -> pa.Array:
    """Return the packed sketch of each line, preserving nulls."""
    slices = slice_text_batches(
        [pa.record_batch({"text": lines.drop_null()})], _SKETCH_BYTES
    )
    packed = pa.concat_arrays(
        [
            pa.array([], pa.binary()),
            *(packed_sketches(batch["text"]) for batch in slices),
        ]
    )
    is_null = lines.is_null().to_numpy(zero_copy_only=False)
    return packed.take(pa.array(np.cumsum(~is_null) - 1, mask=is_null))


def _emit_line_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        lines = _distinct_lines(batch).cast(pa.string())
        nodes = digests(lines).view(np.int64)
        yield pa.record_batch(
            {"node": nodes, "length": pc.utf8_length(lines), "content": lines}
        )


def _distinct_lines(batch: pa.RecordBatch) -> pa.Array:
    lines = normalise_lines(pc.split_pattern(batch["text"], "\n").values).unique()
    return lines.filter(pc.binary_length(lines).to_numpy() > 0)


def _drop_lines(texts: pa.Array, numbers: pa.Array) -> pa.Array:
    line_lists = pc.split_pattern(texts, "\n")
    keep_mask = np.ones(len(line_lists.values), bool)
    keep_mask[_flat_positions(line_lists, numbers)] = False
    offsets = counts_to_offsets(keep_mask)[line_lists.offsets.to_numpy()].astype(
        np.int32
    )
    remaining_lines = pa.ListArray.from_arrays(
        offsets, line_lists.values.filter(keep_mask), mask=texts.is_null()
    )
    return pc.binary_join(remaining_lines, pa.scalar("\n", texts.type))


def _flat_positions(line_lists: pa.ListArray, numbers: pa.ListArray) -> np.ndarray:
    """Convert per-text line numbers to indices into the flattened array of lines."""
    counts = numbers.value_lengths().fill_null(0).to_numpy()
    return (
        np.repeat(line_lists.offsets.to_numpy()[:-1], counts)
        + numbers.flatten().to_numpy()
    )

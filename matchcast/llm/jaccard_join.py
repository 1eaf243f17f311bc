"""Cluster documents by the Jaccard similarity of their word shingles, using a parity-sketch join.

Each shingle flips one bit of its document's sketch. Shingles shared by two documents cancel out, so the Hamming
distance between their sketches is at most the size of their symmetric difference, which the threshold bounds.
Documents of similar size use sketches with more blocks than that bound. By the pigeonhole principle, similar
documents have at least one identical block, so grouping by block finds them. Candidate pairs are prefiltered by
Hamming distance and verified against their shingle sets, so there are no false negatives or false positives.

Shingles are compared by their 64-bit hashes. Sketches can be larger than the source text, so they are not
persisted: the first pass finds duplicate sets and skewed block keys, and the second recomputes the blocks and
feeds them directly into the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast.llm import documents
from matchcast.llm.arrays import (
    from_bytes,
    counts_to_offsets,
    positions_within_runs,
    splitmix64,
    split_words,
    slice_text_batches,
    to_lists,
    token_hashes,
)
from matchcast.llm.documents import DOC_KEY
from matchcast.llm.groups import detect_skewed_groups, lookup, with_group_totals
from matchcast.llm.matching import SLICE_ITEMS, cluster_matches
from matchcast.operators.skew import SizedGroups
from matchcast.runtime import materialize, task_count

# Maximum set size in each size band: 8, 11, 16, 22, 32, ...
BAND_UPPER_BOUNDS = (2 ** (np.arange(6, 80) / 2)).astype(np.int64)
# Sample one in this many documents to detect skewed block keys. This affects partitioning only, not results.
SAMPLE_STEP = 16

_SKETCH_SCHEMA = "doc_id long, text_hash int, n_shingles long, digest string, bands array<struct<spare: long, blocks: array<long>>>"


@dataclass(frozen=True)
class Jaccard:
    """Matcher for packed, sorted sets with a Jaccard similarity of at least ``shared / total``."""

    shared: int
    total: int

    def slack(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between a set of each size and any matching set."""
        return sizes * (self.total - self.shared) // self.shared

    def slack_between(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference at which sets of the given sizes still match."""
        return (
            (sizes + other_sizes)
            * (self.total - self.shared)
            // (self.total + self.shared)
        )

    def sketches(self, packed_sets: Sequence[bytes]) -> np.ndarray:
        """Return each set's size followed by its parity sketch. 16 bits per allowed difference keep collisions rare."""
        sizes = np.array([len(packed_set) // 8 for packed_set in packed_sets])
        sketch_words = int(self.slack(sizes.sum() // len(packed_sets))) // 4 + 1
        shingles = np.frombuffer(b"".join(packed_sets), np.uint64)
        word_indices = 1 + (
            (shingles >> np.uint64(6)) % np.uint64(sketch_words)
        ).astype(np.int64)
        rows = np.zeros((len(packed_sets), 1 + sketch_words), np.uint64)
        bit_masks = np.uint64(1) << (shingles & np.uint64(63))
        np.bitwise_xor.at(
            rows,
            (np.repeat(np.arange(len(packed_sets)), sizes), word_indices),
            bit_masks,
        )
        rows[:, 0] = sizes
        return rows

    def may_match(self, sketch: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Flag candidates whose Hamming distance, a lower bound on the symmetric difference, allows a match."""
        return np.bitwise_count(candidates[:, 1:] ^ sketch[1:]).sum(
            axis=1
        ) <= self.slack_between(sketch[0], candidates[:, 0])

    def matches(self, first: bytes, second: bytes) -> bool:
        """Check the exact Jaccard similarity against the threshold, using integer arithmetic."""
        a = np.frombuffer(first, np.uint64)
        b = np.frombuffer(second, np.uint64)
        intersection_size = np.count_nonzero(
            b.take(b.searchsorted(a), mode="clip") == a
        )
        return bool(
            self.total * intersection_size
            >= self.shared * (len(a) + len(b) - intersection_size)
        )


def similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    slice_items: int = SLICE_ITEMS,
) -> DataFrame:
    """Cluster similar documents and return each one's key, ``n_shingles``, ``component_id`` and ``kept``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words forms
    a single shingle. A null or blank text has no shingles and matches nothing. Two documents match if their
    similarity is greater than or equal to ``threshold``. ``component_id`` is the smallest id in the connected
    component, and ``kept`` flags one document per component, the one with that id. Duplicate rows produce one
    row, rows with a null id are dropped, and empty input returns no rows; see :mod:`.documents`.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must lie above 0 and at most at 1."
        )
    jaccard = Jaccard(*Fraction(threshold).limit_denominator(10**6).as_integer_ratio())
    sketch_batches = partial(_compute_sketches, shingle_words, jaccard)
    # Deduplicate identical sets into one node before the join. Each empty set remains a separate node.
    digests = (
        documents.texts(docs)
        .mapInArrow(sketch_batches, _SKETCH_SCHEMA)
        .selectExpr(
            *["monotonically_increasing_id() AS row", *DOC_KEY, "n_shingles"],
            "if(n_shingles > 0, digest, concat_ws(' ', doc_id, text_hash)) AS digest",
            f"if(pmod(xxhash64(doc_id), {SAMPLE_STEP}) = 0, flatten(bands.blocks), NULL) AS blocks",
        )
    )
    digests = materialize(digests)
    doc_nodes = materialize(
        with_group_totals(digests.drop("blocks"), ["digest"], node=F.min("row")).drop(
            "digest"
        )
    )
    nodes = doc_nodes.filter("row = node AND n_shingles > 0").select("node", *DOC_KEY)
    skewed_buckets = detect_skewed_groups(
        digests.select(F.explode("blocks").alias("bucket")), ["bucket"]
    )

    excluded_keys = materialize(
        doc_nodes.select(*DOC_KEY).distinct().join(nodes, DOC_KEY, "left_anti")
    )
    unique_docs = documents.texts(
        documents.without(docs.select("doc_id", "text"), excluded_keys)
    )
    entries = materialize(
        _candidate_buckets(
            unique_docs.mapInArrow(sketch_batches, _SKETCH_SCHEMA), skewed_buckets
        ).join(nodes, DOC_KEY)
    )
    buckets = with_group_totals(
        entries, ["bucket"], pivot=F.min("node"), size=F.count("*")
    )
    buckets = materialize(buckets.filter("size > 1"))

    candidates = documents.join_texts(
        docs, materialize(buckets.select("node", *DOC_KEY).distinct())
    )
    packed_sets = candidates.select("node", "text").mapInArrow(
        partial(_pack_shingle_sets, shingle_words), "node long, content binary"
    )
    components = cluster_matches(
        buckets.select("bucket", "node", "pivot"), packed_sets, jaccard, slice_items
    )

    doc_roots = lookup(doc_nodes, components, ["node"], "left").selectExpr(
        *DOC_KEY, "n_shingles", "coalesce(component, node) AS root"
    )
    labelled_docs = with_group_totals(
        materialize(doc_roots.distinct()), ["root"], first=F.min(F.struct(*DOC_KEY))
    )
    return labelled_docs.selectExpr(
        *DOC_KEY,
        "n_shingles",
        "first.doc_id AS component_id",
        "first = (doc_id, text_hash) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs``, keeping one document per component found by :func:`similar_documents`."""
    components = similar_documents(docs, shingle_words, threshold)
    return documents.without(
        docs, materialize(components.filter("NOT kept").select(*DOC_KEY))
    )


def _candidate_buckets(sketches: DataFrame, skewed_buckets: SizedGroups) -> DataFrame:
    """Assign document keys to buckets of identical blocks, so that every matching pair shares a bucket.

    This is prefix filtering. Matching sets share more than ``spare`` blocks, so their rarest shared block
    remains after each drops its ``spare`` most frequent ones. That leaves most documents with only unique
    blocks, even if they share a long passage with many others. Skewed blocks are ranked as most frequent
    and need no exact count.
    """
    bands = sketches.selectExpr(*DOC_KEY, "posexplode(bands) AS (band, sketch)")
    blocks = skewed_buckets.with_rows(
        bands.selectExpr(
            *DOC_KEY, "band", "sketch.spare", "explode(sketch.blocks) AS bucket"
        )
    )
    salt_expr = f"if(is_large, 1 + pmod(xxhash64(doc_id), {task_count(sketches.sparkSession)}), 0) AS salt"
    size_expr = (
        f"if(salt > 0, {2**63 - 1}, count(*) OVER (PARTITION BY bucket, salt)) AS size"
    )
    shared_blocks = (
        blocks.flagged("is_large")
        .selectExpr(salt_expr, "*")
        .selectExpr("*", size_expr)
        .filter("size > 1")
    )
    frequency_window = Window.partitionBy(*DOC_KEY, "band").orderBy(
        F.desc("size"), "bucket"
    )
    return (
        shared_blocks.withColumn("rank", F.row_number().over(frequency_window))
        .filter("rank > spare")
        .select(*DOC_KEY, "bucket")
    )


def _shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, along with the size of each set."""
    words, word_counts = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that shingles never cross into the next one and short texts still fill a shingle.
    starts = counts_to_offsets(word_counts + shingle_words)
    padded = np.zeros(starts[-1] + shingle_words, np.uint64)
    padded[
        np.arange(len(words))
        + np.repeat(np.arange(len(word_counts)) * shingle_words, word_counts)
    ] = token_hashes(words)
    shingles = np.zeros(starts[-1], np.uint64)
    for shift in range(shingle_words):
        shingles = (
            shingles * np.uint64(0x9E3779B97F4A7C15)
            + padded[shift : shift + starts[-1]]
        )
    shingles = splitmix64(shingles)

    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    sorted_hashes = np.concatenate(
        [
            np.sort(shingles[start : start + count])
            for start, count in zip(starts, shingle_counts)
        ]
    )
    offsets = counts_to_offsets(shingle_counts)
    distinct_mask = np.ones(len(sorted_hashes) + 1, bool)
    distinct_mask[1:-1] = sorted_hashes[1:] != sorted_hashes[:-1]
    distinct_mask[offsets] = True
    return sorted_hashes[distinct_mask[:-1]], np.diff(
        counts_to_offsets(distinct_mask)[offsets]
    )


def _band_sketches(
    shingles: np.ndarray, sizes: np.ndarray, upper_bounds: np.ndarray, jaccard: Jaccard
) -> pa.Array:
    """Compute each set's parity sketch, as one key per block, for the size band given by ``upper_bounds``.

    The high 32 bits of a shingle's hash select the block and the low 32 bits select the bit. Blocks this wide
    avoid chance collisions regardless of corpus size. They are sparse, so a block's key is the XOR of the
    hashes of its set bits.
    """
    block_counts = jaccard.slack_between(upper_bounds, upper_bounds) * 9 // 8 + 2
    keys = splitmix64(
        np.repeat(upper_bounds, block_counts) << 24
        ^ positions_within_runs(block_counts),
        seed=1,
    )
    block_indices = (shingles >> np.uint64(32)).view(np.int64) * np.repeat(
        block_counts, sizes
    ) >> 32
    bit_indices = shingles & np.uint64(0xFFFFFFFF)
    np.bitwise_xor.at(
        keys,
        np.repeat(counts_to_offsets(block_counts)[:-1], sizes) + block_indices,
        splitmix64(bit_indices),
    )
    spare_counts = (
        block_counts
        - 1
        - np.minimum(jaccard.slack(sizes), jaccard.slack_between(sizes, upper_bounds))
    )
    return pa.StructArray.from_arrays(
        [spare_counts, to_lists(keys.view(np.int64), block_counts)], ["spare", "blocks"]
    )


def _compute_sketches(
    shingle_words: int, jaccard: Jaccard, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        shingles, sizes = _shingle_sets(batch["text"], shingle_words)
        shingle_sets = np.split(shingles, np.cumsum(sizes)[:-1])
        # Pairs are compared in the larger set's band, so emit each set to every band up to its largest possible match.
        min_band, max_band = BAND_UPPER_BOUNDS.searchsorted(
            [sizes, sizes + jaccard.slack(sizes)]
        )
        band_counts = max_band - min_band + 1
        doc_indices = np.repeat(np.arange(len(sizes)), band_counts)
        upper_bounds = BAND_UPPER_BOUNDS[
            min_band[doc_indices] + positions_within_runs(band_counts)
        ]
        bands = _band_sketches(
            np.concatenate([shingle_sets[i] for i in doc_indices]),
            sizes[doc_indices],
            upper_bounds,
            jaccard,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": sizes,
                "digest": [
                    xxhash.xxh3_128_hexdigest(shingle_set)
                    for shingle_set in shingle_sets
                ],
                "bands": to_lists(bands, band_counts),
            }
        )


def _pack_shingle_sets(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        shingles, sizes = _shingle_sets(batch["text"], shingle_words)
        yield pa.record_batch(
            {
                "node": batch["node"],
                "content": from_bytes(shingles, 8 * counts_to_offsets(sizes)),
            }
        )

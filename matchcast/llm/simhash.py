"""SimHashes of normalised lines (Charikar, 2002): each bit is the majority vote of the feature hashes.

A line's SimHash is split into four blocks, so by the pigeonhole principle two hashes within Hamming distance three
share a block. However, every changed word flips bits in all four. Six more blocks therefore hold the SimHashes of
short shingles of the line, each affected only by edits inside it. The shingles with the lowest content hashes are
selected, so near duplicates select the same ones even when edits shift their positions.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from matchcast.llm.arrays import (
    digests,
    from_bytes,
    counts_to_offsets,
    positions_within_runs,
    splitmix64,
    to_bytes,
)

LINE_BITS = 192
LINE_BLOCKS = 4
LINE_SHINGLES = 6
# A shingle is the shortest run of whole words that meets both minimum sizes.
SHINGLE_BYTES = 24
SHINGLE_WORDS = 3

_SHORT_WORD_BYTES = 4
_RANK_BITS = 36
_LOW_BIT_OF_EACH_NIBBLE = np.uint64(0x1111111111111111)
_LOW_NIBBLES = np.uint64(0x0F0F0F0F0F0F0F0F)
# Number of unused bits in a 64-bit integer, indexed by word length in bytes.
_UNUSED_BITS = np.arange(64, -1, -8).astype(np.uint64)
_EMPTY_TAIL_HASH = splitmix64(np.zeros(1, np.uint64))[0]


def simhashes(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's SimHash and its blocks, both as rows of 64-bit integers.

    Lines must be normalised and non-empty. If a line has too few shingles, the remaining shingle blocks are zero.
    """
    data, offsets = to_bytes(lines)
    starts, sizes, counts = _word_spans(data, offsets)
    hashes = _word_hashes(data, starts, sizes)
    bigrams = hashes + splitmix64(_lead_within_lines(hashes, counts_to_offsets(counts)))
    # Short words are common to all lines, so use their bigram with the next word instead.
    signatures = simhash_from_features(
        np.where(sizes <= _SHORT_WORD_BYTES, bigrams, hashes), counts, LINE_BITS
    )
    width = LINE_BITS // LINE_BLOCKS // 8
    blocks = np.zeros((len(counts), LINE_BLOCKS, 8), np.uint8)
    blocks[:, :, :width], blocks[:, :, -1] = signatures.view(np.uint8).reshape(
        -1, LINE_BLOCKS, width
    ), 1 + np.arange(LINE_BLOCKS)
    return signatures.view(np.uint64), np.hstack(
        [blocks.view(np.uint64)[:, :, 0], _shingle_blocks(bigrams, sizes, counts)]
    )


def max_differing_bits(threshold: float) -> int:
    """Return the Hamming distance limit for this edit similarity: the mean distance plus one standard deviation.

    Editing a word changes its own feature and, half of the time, that of a preceding short word.
    """
    flip_prob = math.acos(max(0.0, 1 - 1.5 * (1 - threshold))) / math.pi
    return math.ceil(
        LINE_BITS * flip_prob + math.sqrt(LINE_BITS * flip_prob * (1 - flip_prob))
    )


def _word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's byte offset and size, and each line's word count. Assumes single spaces between words."""
    is_start = np.append(True, data == ord(" "))
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    sizes = np.diff(starts) - 1
    first_words = starts.searchsorted(offsets)
    sizes[first_words[1:] - 1] += 1
    return starts[:-1], sizes, np.diff(first_words)


def _word_hashes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each word. Most fit in one 64-bit integer and nearly all in two, once trailing bytes are shifted out."""
    windows = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    packed = windows[starts] << _UNUSED_BITS.take(sizes, mode="clip")
    long_idx = np.flatnonzero(sizes > 8)
    tails = np.full(len(sizes), _EMPTY_TAIL_HASH)
    tails[long_idx] = splitmix64(
        windows[starts[long_idx] + 8]
        << _UNUSED_BITS.take(sizes[long_idx] - 8, mode="clip")
    )
    hashes = splitmix64(packed + tails)
    if len(oversized_idx := long_idx[sizes[long_idx] > 16]):
        spans = np.column_stack(
            [starts[oversized_idx], starts[oversized_idx] + sizes[oversized_idx]]
        )
        hashes[oversized_idx] = digests(from_bytes(data, spans.ravel()))[::2]
    return hashes


def _shingle_lengths(sizes: np.ndarray) -> np.ndarray:
    """Return the word count of the shingle starting at each word, ignoring line boundaries."""
    spans = np.append(
        np.minimum(sizes + 1, SHINGLE_BYTES).astype(np.uint8),
        np.zeros(SHINGLE_BYTES, np.uint8),
    )
    byte_counts, lengths = np.zeros((2, len(sizes)), np.uint8)
    # Each word takes at least two bytes, including its space.
    for offset in range(math.ceil(SHINGLE_BYTES / 2)):
        is_incomplete = (byte_counts < SHINGLE_BYTES).view(np.uint8)
        lengths += is_incomplete
        byte_counts += spans[offset : offset + len(sizes)] * is_incomplete
    return np.maximum(lengths, SHINGLE_WORDS)


def _shingle_blocks(
    bigrams: np.ndarray, sizes: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Compute the SimHashes of each line's lowest-ranked distinct shingles, using their bigrams as features."""
    last_words = np.arange(-1, len(sizes) - 1) + _shingle_lengths(sizes)
    prefix_sums = np.append(np.uint64(0), bigrams.cumsum())
    ranks = (
        (prefix_sums.take(last_words, mode="clip") - prefix_sums[:-1])
        >> np.uint64(64 - _RANK_BITS)
    ).view(np.int64)
    is_complete = last_words < np.repeat(np.cumsum(counts), counts)
    ranks[~is_complete] = 2**_RANK_BITS - 1
    line_keys = np.arange(len(counts) + 1) << _RANK_BITS
    keys = np.repeat(line_keys[:-1], counts) | ranks

    # Sorting values is several times faster than argsort, so do that first to find each line's rank cutoff.
    sorted_keys = np.sort(keys)
    sorted_keys = sorted_keys[np.diff(sorted_keys, prepend=-1) != 0]
    line_offsets = sorted_keys.searchsorted(line_keys)
    cutoffs = sorted_keys[
        np.minimum(line_offsets[:-1] + LINE_SHINGLES, line_offsets[1:]) - 1
    ]
    starts = np.flatnonzero((keys <= np.repeat(cutoffs, counts)) & is_complete)
    starts = starts[np.unique(keys[starts], return_index=True)[1]]
    line_idx = keys[starts] >> _RANK_BITS

    n_bigrams = last_words[starts] - starts
    signatures = simhash_from_features(
        bigrams[np.repeat(starts, n_bigrams) + positions_within_runs(n_bigrams)],
        n_bigrams,
        64,
    )
    blocks = np.zeros((len(counts), LINE_SHINGLES), np.uint64)
    blocks[line_idx, positions_within_runs(np.bincount(line_idx))] = signatures.view(
        np.uint64
    )[:, 0]
    return blocks


def _lead_within_lines(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    shifted = np.roll(values, -1)
    shifted[offsets[1:] - 1] = 0
    return shifted


def simhash_from_features(
    features: np.ndarray, counts: np.ndarray, bits: int
) -> np.ndarray:
    """Compute each line's SimHash from its distinct features, counting 16 bits at a time in one integer's nibbles."""
    if not len(counts):
        return np.empty((0, bits // 32), np.int32)
    keys = np.repeat(
        np.arange(len(counts), dtype=np.uint64) << np.uint64(32), counts
    ) | features.astype(np.uint32)
    keys.sort()
    duplicate_idx = np.flatnonzero(keys[1:] == keys[:-1])
    sizes = counts - np.bincount(
        (keys[duplicate_idx] >> np.uint64(32)).view(np.int64), minlength=len(counts)
    )
    distinct_features = np.delete(keys, duplicate_idx) & np.uint64(0xFFFFFFFF)
    # A nibble counts up to 15 and a byte up to 255 (17 * 15), so longer lines are counted in chunks to avoid overflow.
    n_groups = -(-sizes // 15)
    n_chunks = -(-sizes // 255)
    group_starts = np.repeat(
        counts_to_offsets(sizes)[:-1], n_groups
    ) + 15 * positions_within_runs(n_groups)
    chunk_starts = np.repeat(
        counts_to_offsets(n_groups)[:-1], n_chunks
    ) + 17 * positions_within_runs(n_chunks)
    counters = np.empty((bits // 8, len(group_starts)), np.uint64)
    buffer = np.empty_like(distinct_features)
    for word in range(bits // 64):
        hashes = splitmix64(distinct_features, word)
        for bit in range(8 * word, 8 * word + 4):
            nibbles = np.add.reduceat(
                np.bitwise_and(hashes, _LOW_BIT_OF_EACH_NIBBLE, out=buffer),
                group_starts,
            )
            counters[bit], counters[bit + 4] = (
                nibbles & _LOW_NIBBLES,
                nibbles >> np.uint64(4) & _LOW_NIBBLES,
            )
            hashes >>= np.uint64(1)
    if len(chunk_starts) < len(group_starts):
        counters = np.add.reduceat(counters, chunk_starts, axis=1)
    bit_counts = counters.T.copy().view(np.uint8)
    is_majority = bit_counts > np.repeat(sizes // 2, n_chunks).astype(np.uint8)[:, None]
    signatures = (
        np.packbits(is_majority)
        .reshape(len(is_majority), -1)
        .take(counts_to_offsets(n_chunks)[:-1], axis=0)
    )
    if (is_long := n_chunks > 1).any():
        totals = np.add.reduceat(
            bit_counts[np.repeat(is_long, n_chunks)],
            counts_to_offsets(n_chunks[is_long])[:-1],
            dtype=np.int64,
        )
        signatures[is_long] = np.packbits(totals > sizes[is_long, None] // 2, axis=1)
    return signatures.view(np.int32)

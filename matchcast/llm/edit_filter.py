"""Candidate filter for edit distance joins, with no false negatives.

By the pigeonhole principle, k edits affect at most k disjoint segments of a line. Every remaining segment also
occurs in the other line, where its offset from the midpoint differs by at most k / 2. Scanning a line left to
right and counting the disjoint segments missing from the other line thus gives a lower bound on their edit distance.
The scan is bit-parallel: each bit of an integer represents one of the other lines.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from matchcast.llm.arrays import counts_to_offsets, positions_within_runs

# Positions are bucketed into zones, and a segment counts as present in this many consecutive zones.
_MAX_SEGMENT_CHARS = 4
_HASH_BITS = 18
_TABLE_WORDS = 1 << 22
_ROW_WORDS = 16
# Sized so that the bitmasks of one scan fit in the CPU cache.
_SCAN_WORDS = 1 << 13


def find_candidate_pairs(
    lines: Sequence[str], limits: np.ndarray, others: Sequence[str], ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``(i, j)``, including every pair with ``j < ends[i]`` within ``limits[i]`` edits.

    Both lists must be sorted by length and contain no empty lines. ``limits`` and ``ends`` must be non-decreasing.
    """
    lengths = _lengths(lines)
    other_lengths = _lengths(others)
    starts = other_lengths.searchsorted(lengths - limits)
    pending = np.flatnonzero(starts < ends)
    while len(pending):
        band, pending = np.split(
            pending,
            [lengths[pending].searchsorted(lengths[pending[0]] * 1.25, side="right")],
        )
        longest = max(lengths[band[-1]], other_lengths[ends[band[-1]] - 1])
        segments = _SegmentIndex(
            [lines[idx] for idx in band], int(longest), int(limits[band[-1]])
        )
        width = 64 * int(np.clip(_TABLE_WORDS // segments.count, 1, _ROW_WORDS))
        end = ends[band[-1]]
        for start in range(starts[band].min(), end, width):
            missing = segments.lacking(others[start : min(start + width, end)])
            in_range = np.flatnonzero(
                (starts[band] < start + width) & (ends[band] > start)
            )
            batch_size = _SCAN_WORDS // missing.shape[1]
            for offset in range(0, len(in_range), batch_size):
                batch = in_range[offset : offset + batch_size]
                masks = _missing_segment_masks(
                    segments.rows[:, :, batch], segments.sizes, missing
                )
                i, j = _set_bit_positions(~_bits_over_limit(masks, limits[band[batch]]))
                i, j = band[batch[i]], start + j
                in_bounds = (starts[i] <= j) & (j < ends[i])
                yield i[in_bounds], j[in_bounds]


class _SegmentIndex:
    """Index of the segments in lines of similar length, with IDs assigned from 1 by content hash and zone.

    ``rows`` stores the IDs by end position, segment size and line, padded with 0 past the end of each line.
    """

    def __init__(self, lines: Sequence[str], longest: int, max_edits: int):
        # Segment sizes only affect how tight the bound is. Long lines contain nearly every short segment.
        self.sizes = (1, 2, 3) if longest < 64 else (2, 3) if longest < 512 else (3, 4)
        self.sizes += (5, 6) if longest >= 1536 else ()
        self.longest = longest
        self.zone_width = (
            max(2 * max_edits // (_MAX_SEGMENT_CHARS - 1), longest // 8) + 1
        )
        self.zones = (2 * longest + max_edits) // self.zone_width + _MAX_SEGMENT_CHARS
        keys = self._keys(lines, max_edits)
        lengths = _lengths(lines)
        segment_ids = np.zeros(self.zones << _HASH_BITS, np.int32)
        for size_keys in keys:
            segment_ids[size_keys] = 1
        self.count = int(segment_ids.sum())
        segment_ids[segment_ids > 0] = np.arange(1, self.count + 1)
        self.reached = sliding_window_view(segment_ids, _MAX_SEGMENT_CHARS)
        self.rows = np.zeros((lengths[-1], len(self.sizes), len(lines)), np.int32)
        for size_idx, size_keys in enumerate(keys):
            self.rows[:, size_idx].T[np.arange(lengths[-1]) < lengths[:, None]] = (
                segment_ids[size_keys]
            )

    def lacking(self, others: Sequence[str]) -> np.ndarray:
        """Return a bitmap of ``others`` per segment, with a bit set only if that line has no occurrence nearby."""
        present = np.zeros((-(-len(others) // 64), self.count + 1), np.uint64)
        for word, column in enumerate(present):
            lines = others[64 * word : 64 * word + 64]
            keys = self._keys(lines, 0)
            offsets = counts_to_offsets(_lengths(lines))
            for bit in range(len(lines)):
                column[
                    self.reached[keys[:, offsets[bit] : offsets[bit + 1]]].astype(
                        np.intp
                    )
                ] |= np.uint64(1 << bit)
        missing = np.invert(present.T, order="C")
        missing[0] = 0
        return missing

    def _keys(self, lines: Sequence[str], shift: int) -> np.ndarray:
        """Return (hash, zone) keys by segment size and end character. Positions are measured in half characters."""
        lengths = _lengths(lines)
        positions = 2 * positions_within_runs(lengths) + np.repeat(
            self.longest + shift - lengths, lengths
        )
        zones = (positions // self.zone_width).astype(np.uint32)
        code_points = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)
        hashes = np.zeros_like(code_points)
        keys = np.empty((len(self.sizes), len(code_points)), np.uint32)
        for size in range(1, self.sizes[-1] + 1):
            hashes = (np.roll(hashes, 1) + code_points) * np.uint32(0x9E3779B1)
            if size in self.sizes:
                keys[self.sizes.index(size)] = (
                    hashes >> (32 - _HASH_BITS)
                ) * self.zones + zones
        return keys


def _missing_segment_masks(
    rows: np.ndarray, sizes: Sequence[int], missing: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield bitmasks of line pairs, setting each pair's bit once per disjoint missing segment."""
    # Entry n marks the pairs whose last n + 1 characters exist and are not covered by a counted segment.
    uncovered = [
        np.zeros((rows.shape[2], missing.shape[1]), np.uint64)
        for _ in range(sizes[-1] - 1)
    ]
    # Counted segments end at least sizes[0] apart, so sizes[0] consecutive positions can share a mask.
    for start in range(0, len(rows), sizes[0]):
        counted = None
        for ids_by_size in rows[start : start + sizes[0]]:
            any_miss = None
            for size, segment_ids in zip(sizes, ids_by_size):
                size_miss = missing.take(segment_ids, axis=0)
                if size > 1:
                    size_miss &= uncovered[size - 2]
                any_miss = (
                    size_miss
                    if any_miss is None
                    else np.bitwise_or(any_miss, size_miss, out=any_miss)
                )
            no_miss = np.invert(any_miss, out=uncovered.pop())
            for mask in uncovered:
                mask &= no_miss
            uncovered.insert(0, no_miss)
            counted = (
                any_miss
                if counted is None
                else np.bitwise_or(counted, any_miss, out=counted)
            )
        yield counted


def _bits_over_limit(masks: Iterator[np.ndarray], limits: np.ndarray) -> np.ndarray:
    """Return the bits whose count across the masks exceeds their row's limit, using carry-save addition."""
    # Entry n holds one or two masks, each with weight 2 ** n.
    digits: list[list[np.ndarray]] = []
    for carry in masks:
        for digit in digits:
            if len(digit) == 1:
                digit.append(carry)
                break
            carry = _add(digit[0], digit.pop(), carry)
        else:
            digits.append([carry])
    exceeds, carry = np.zeros_like(digits[0][0]), np.zeros_like(digits[0][0])
    for power in range(max(len(digits) + 1, int(limits.max()).bit_length())):
        total, addend, *_ = (digits[power] if power < len(digits) else []) + [
            np.zeros_like(exceeds) for _ in range(2)
        ]
        carry = _add(total, addend, carry)
        exceeds = np.where(
            limits[:, None] >> power & 1, total & exceeds, total | exceeds
        )
    return exceeds


def _add(total: np.ndarray, addend: np.ndarray, carry_in: np.ndarray) -> np.ndarray:
    """Add three masks bitwise into ``total`` and return the carry bits. Overwrites ``addend``."""
    carry_out = total & addend
    total ^= addend
    carry_out |= np.bitwise_and(total, carry_in, out=addend)
    total ^= carry_in
    return carry_out


def _set_bit_positions(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    rows, words = np.nonzero(mask)
    word_idx, bits = np.nonzero(
        mask[rows, words, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)
    )
    return rows[word_idx], 64 * words[word_idx] + bits


def _lengths(lines: Sequence[str]) -> np.ndarray:
    return np.fromiter(map(len, lines), np.int64, len(lines))

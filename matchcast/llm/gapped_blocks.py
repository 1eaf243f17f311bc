"""Positional pigeonhole blocking, which guarantees that lines one edit apart share a blocking key.

A block is the hash of a line's prefix and suffix, skipping a gap of about a sixth of the line. The gaps of a
line's six blocks cover the whole line, so two lines one edit apart share the block whose gap contains the edit.
For lines of 20 or more characters, no gap exceeds a fifth of the line. Lines that share a block are then at
least 80% similar, so a common prefix or suffix cannot fill a bucket with non-matching lines.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from matchcast.llm.arrays import splitmix64, to_bytes

BLOCKS = 6

# Substrings are hashed as polynomials modulo 2**64. A collision only adds a candidate, which is then verified.
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)
_PAGE_BYTES = 1 << 13


def _max_block_chars(length: int | np.ndarray) -> int | np.ndarray:
    """Return the maximum number of characters per block for which the gaps still cover a line of this length."""
    return length * (BLOCKS - 1) // BLOCKS


def _compute_band_starts() -> np.ndarray:
    starts = [1]
    while starts[-1] < 2**31:
        starts.append(max(starts[-1], _max_block_chars(starts[-1]) * 5 // 4) + 1)
    return np.array(starts)


# Minimum line length of each band. All blocks in a band cover the same number of characters.
BAND_STARTS = _compute_band_starts()


def gapped_blocks(lines: pa.Array) -> np.ndarray:
    """Return a row of 64-bit blocks per line: even-band blocks, then odd-band blocks. Lines must be non-empty.

    Two lines are matched in the longer line's band, so a band's longest lines also get blocks for the next band.
    For all other lines, half of the row is zero.
    """
    data, byte_offsets = to_bytes(lines)
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    lead_byte_counts = continuations - np.arange(len(continuations))

    def to_byte_offsets(char_positions: np.ndarray) -> np.ndarray:
        return char_positions + lead_byte_counts.searchsorted(
            char_positions, side="right"
        )

    char_offsets = byte_offsets - continuations.searchsorted(byte_offsets)
    starts, ends = char_offsets[:-1], char_offsets[1:]
    base_bands, upper_bands = (
        BAND_STARTS.searchsorted([ends - starts, ends - starts + 1], side="right") - 1
    )

    blocks = np.zeros((len(lines), 2, BLOCKS), np.uint64)
    hasher = _RollingHash(data)
    for line_idx, bands in (
        (np.arange(len(lines)), base_bands),
        (np.flatnonzero(upper_bands > base_bands), upper_bands),
    ):
        if len(line_idx):
            block_chars = _max_block_chars(BAND_STARTS[bands[line_idx], None])
            prefix_chars = block_chars * np.arange(BLOCKS) // (BLOCKS - 1)
            start = starts[line_idx, None]
            end = ends[line_idx, None]
            prefix_hashes = hasher.hashes(
                to_byte_offsets(start), to_byte_offsets(start + prefix_chars)
            )
            suffix_hashes = hasher.hashes(
                to_byte_offsets(end - block_chars + prefix_chars), to_byte_offsets(end)
            )
            seeds = splitmix64(block_chars * BLOCKS + np.arange(BLOCKS))
            blocks[line_idx, bands[line_idx] % 2] = splitmix64(
                splitmix64(prefix_hashes + seeds) + suffix_hashes
            )
    return blocks.reshape(-1, 2 * BLOCKS)


class _RollingHash:
    """Polynomial rolling hash that uses prefix sums to hash any byte range in constant time."""

    def __init__(self, data: np.ndarray):
        n_pages = len(data) // _PAGE_BYTES + 1
        self._sums = np.multiply.outer(*_power_tables(_BASE, n_pages)).ravel()[
            : len(data) + 1
        ]
        self._sums[1:] *= data
        self._sums.cumsum(out=self._sums)
        self._page_shifts, self._shifts = _power_tables(_INVERSE_BASE, n_pages)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each byte range. Identical byte sequences have the same hash regardless of their offset."""
        pages, offsets = np.divmod(starts, _PAGE_BYTES)
        return (
            (self._sums[ends] - self._sums[starts])
            * self._page_shifts[pages]
            * self._shifts[offsets]
        )


def _power_tables(base: int, n_pages: int) -> tuple[np.ndarray, np.ndarray]:
    """Return factors per page and per offset within a page, whose products are consecutive powers of ``base``."""
    page_factor = pow(base, _PAGE_BYTES, 2**64)
    return (
        np.full(n_pages, page_factor, np.uint64).cumprod(),
        np.full(_PAGE_BYTES, base, np.uint64).cumprod(),
    )

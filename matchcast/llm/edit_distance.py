"""Levenshtein distance for single string pairs and vectorized batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np

_ANCHOR_CHARS = 12
# Number of characters processed before the band advances in the single-pair algorithm.
_BAND_STEP = 128
# Pairs are vectorized only when there are enough of them and they are short. Batch state should fit in the CPU cache.
_MIN_BATCH_PAIRS = 64
_MAX_BATCHED_CHARS = 4096
_BATCH_CHARS = 1 << 19


def max_allowed_edits(length: int, threshold: float) -> int:
    """Return the maximum edit distance with similarity at least ``threshold``, given the longer string's length."""
    return int(length * (1 - threshold) + 1e-6)


def within_distance(a: str, b: str, limit: int) -> bool:
    """Check whether the Levenshtein distance between two strings is at most ``limit``."""
    if abs(len(a) - len(b)) > limit:
        return False
    return _upper_bound_within_limit(a, b, limit) or edit_distance(a, b, limit) <= limit


def edit_distance(a: str, b: str, limit: int | None = None) -> int:
    """Compute the exact distance with Myers' bit-parallel algorithm (1999), using integers as bit vectors.

    With a ``limit``, only a band around the diagonal is computed. A result above it only means it was exceeded.
    """
    shorter, longer = sorted(_strip_common_affixes(a, b), key=len)
    distance = length_diff = len(longer) - len(shorter)
    if not shorter:
        return distance
    limit = len(longer) if limit is None else limit
    code_points = _code_points(longer)
    margin = max(0, limit - length_diff) // 2 + 1
    char_bitmaps = {
        char: np.packbits(code_points == ord(char), bitorder="little").tobytes()
        for char in set(shorter)
    }
    # Bit n of vp/vn marks a +1/-1 vertical delta from the prefix of `longer` of length `band_start` + n to the next.
    vp = vn = band_mask = band_start = base_distance = 0
    for start in range(0, len(shorter), _BAND_STEP):
        chars = shorter[start : start + _BAND_STEP]
        diagonal = start + len(chars) + length_diff
        shift = max(0, start - margin) // 8 * 8 - band_start
        band_start = band_start + shift
        base_distance = base_distance + _net_vertical_delta(vp, vn, shift) + len(chars)
        overlap_mask, band_mask = (
            band_mask >> shift,
            (1 << diagonal + margin - band_start) - 1,
        )
        vp = vp >> shift | band_mask ^ overlap_mask
        vn = vn >> shift
        window = slice(band_start // 8, (diagonal + margin + 7) // 8)
        match_masks = {
            char: int.from_bytes(char_bitmaps[char][window], "little") & band_mask
            for char in set(chars)
        }
        for char in chars:
            xv = match_masks[char] | vn
            d0 = (((xv & vp) + vp) ^ vp | xv) & band_mask
            hp = (vn | band_mask ^ (d0 | vp)) << 1 | 1
            vp = ((vp & d0) << 1 | band_mask ^ (d0 | hp)) & band_mask
            vn = hp & d0
        # Early exit is safe because the distance never decreases along the diagonal ending in the final cell.
        if (
            distance := base_distance
            + _net_vertical_delta(vp, vn, diagonal - band_start)
        ) > limit:
            break
    return distance


def within_distances(
    pairs: Sequence[tuple[str, str]], limits: np.ndarray
) -> np.ndarray:
    """Evaluate :func:`within_distance` for many pairs. Those not accepted by the upper bound are batched by length."""
    is_within = np.array(
        [
            _upper_bound_within_limit(*pair, limit)
            for pair, limit in zip(pairs, limits.tolist())
        ],
        bool,
    )
    lengths = np.array([max(map(len, pair)) for pair in pairs], np.int64)
    pending = np.flatnonzero(~is_within)
    pending = pending[lengths[pending].argsort()[::-1]]
    while len(pending):
        max_length = lengths[pending[0]]
        batch = pending[: 1 + _BATCH_CHARS // max(max_length, 64)]
        batch = batch[2 * lengths[batch] + 64 >= max_length]
        if len(batch) >= _MIN_BATCH_PAIRS and max_length <= _MAX_BATCHED_CHARS:
            is_within[batch] = (
                edit_distances([pairs[i] for i in batch], int(limits[batch].max()))
                <= limits[batch]
            )
        else:
            batch = batch[:1]
            is_within[batch] = (
                edit_distance(*pairs[batch[0]], int(limits[batch[0]])) <= limits[batch]
            )
        pending = pending[len(batch) :]
    return is_within


def edit_distances(
    pairs: Sequence[tuple[str, str]], limit: int | None = None
) -> np.ndarray:
    """Compute :func:`edit_distance` for one or more pairs, vectorized over 64-bit words with one column per pair.

    Each row of words lags one character behind the row above, so all rows advance at once with their carries ready.
    With a ``limit``, rows are only computed near the diagonal (Ukkonen, 1985); distances above it may be overestimated.
    """
    shorter_strings, longer_strings = zip(*(sorted(pair, key=len) for pair in pairs))
    max_length = max(1, *map(len, longer_strings))
    num_words = -(-max_length // 64)
    match_tables = _build_match_tables(
        _pad_code_points(shorter_strings, 64 * num_words),
        _pad_code_points(longer_strings, max_length)[::-1],
    )
    table_offsets = 64 * np.arange(num_words * len(pairs)).reshape(num_words, -1)
    vn, hp_carry, hn_carry = np.zeros((3, num_words + 1, len(pairs)), np.uint64)
    vp, hp_carry[0], msb_shift = ~vn, 1, np.array(63, np.uint64)
    margin = 2 + (max_length if limit is None else max(0, limit))
    for step in range(max_length + num_words - 1):
        start = max(0, step - max_length + 1, (step - margin) // 65)
        end = min(num_words, step + 1, (step + margin // 2) // 65 + 1)
        rows, next_rows = slice(start, end), slice(start + 1, end + 1)
        chars = slice(max_length - 1 - step + start, max_length - 1 - step + end)
        eq = reduce(
            np.bitwise_and,
            [
                table.take(table_offsets[rows] + digits[chars])
                for table, digits in match_tables
            ],
        )
        band_vp = vp[rows]
        band_vn = vn[rows]
        eq_with_carry = eq | hn_carry[rows]
        xh = (((eq_with_carry & band_vp) + band_vp) ^ band_vp) | eq_with_carry
        xv = eq | band_vn
        hp, hn = band_vn | ~(xh | band_vp), band_vp & xh
        hp_shifted = hp + hp | hp_carry[rows]
        hn_shifted = hn + hn | hn_carry[rows]
        np.right_shift(hp, msb_shift, out=hp_carry[next_rows])
        np.right_shift(hn, msb_shift, out=hn_carry[next_rows])
        hp_carry[start], hn_carry[start] = 1, 0
        vp[rows], vn[rows] = hn_shifted | ~(xv | hp_shifted), hp_shifted & xv
    # Padding shared by both strings does not affect the distance. The shorter string's extra padding is shifted out.
    pattern_lengths = max_length - np.array(
        [
            len(longer) - len(shorter)
            for shorter, longer in zip(shorter_strings, longer_strings)
        ]
    )
    unused_bits = (
        (64 * np.arange(1, num_words + 2)[:, None] - pattern_lengths)
        .clip(0, 64)
        .astype(np.uint64)
    )
    vp_count, vn_count = (
        np.bitwise_count(bits << unused_bits).sum(axis=0, dtype=np.int64)
        for bits in (vp, vn)
    )
    return max_length + vp_count - vn_count


def _pad_code_points(strings: Sequence[str], length: int) -> np.ndarray:
    """Right-pad strings to ``length`` and return a code point matrix with one column per string."""
    return (
        _code_points("".join(string.ljust(length) for string in strings))
        .reshape(-1, length)
        .T.copy()
    )


def _build_match_tables(
    patterns: np.ndarray, texts: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build a (pattern match bitmasks, text digits) pair for each base-64 digit of the character ids.

    Using one table per digit keeps the tables small even for alphabets with thousands of characters.
    """
    in_alphabet = np.zeros(1 + max(patterns.max(), texts.max()), bool)
    in_alphabet[patterns] = in_alphabet[texts] = True
    char_ids, (length, num_pairs) = np.cumsum(in_alphabet) - 1, patterns.shape
    table_offsets = 64 * (
        np.arange(length)[:, None] // 64 * num_pairs + np.arange(num_pairs)
    )
    bits = np.repeat(1 << np.arange(length, dtype=np.uint64) % 64, num_pairs)
    match_tables = []
    for shift in range(0, max(1, int(char_ids[-1]).bit_length()), 6):
        table = np.zeros(patterns.size, np.uint64)
        digits = char_ids >> shift & 63
        np.add.at(table, (table_offsets + digits[patterns]).ravel(), bits)
        match_tables.append((table, digits[texts]))
    return match_tables


def _net_vertical_delta(vp: int, vn: int, num_rows: int) -> int:
    mask = (1 << num_rows) - 1
    return (vp & mask).bit_count() - (vn & mask).bit_count()


def _upper_bound_within_limit(a: str, b: str, limit: int) -> bool:
    """Check whether a greedy alignment costs at most ``limit``. This accepts most near-duplicates in linear time."""
    gaps = list(_gaps_between_anchors(a, b, limit))
    cost = sum([max(len(gap_a), len(gap_b)) for gap_a, gap_b in gaps])
    # Stripping common affixes rarely removes more than one anchor length from either end of a gap.
    if limit < cost <= limit + 2 * _ANCHOR_CHARS * len(gaps):
        cost = sum(max(map(len, _strip_common_affixes(*gap))) for gap in gaps)
    return cost <= limit


def _gaps_between_anchors(a: str, b: str, limit: int) -> Iterator[tuple[str, str]]:
    """Yield the gaps between anchors of ``a`` found in order in ``b``. Once ``limit`` is exceeded, the rest is one gap."""
    offset_a = offset_b = 0
    for start in range(0, len(a) - _ANCHOR_CHARS + 1, _ANCHOR_CHARS):
        # Widen the search window gradually with each miss so a spurious match far ahead cannot skip much text.
        match = b.find(
            a[start : start + _ANCHOR_CHARS],
            offset_b,
            offset_b + 4 * (start - offset_a + _ANCHOR_CHARS),
        )
        if match >= 0:
            if start > offset_a or match > offset_b:
                yield a[offset_a:start], b[offset_b:match]
                limit -= max(0, start - offset_a - _ANCHOR_CHARS)
            offset_a = start + _ANCHOR_CHARS
            offset_b = match + _ANCHOR_CHARS
        elif start - offset_a > limit:
            break
    yield a[offset_a:], b[offset_b:]


def _strip_common_affixes(a: str, b: str) -> tuple[str, str]:
    """Strip the common prefix and suffix from both strings, which preserves their edit distance."""
    prefix_length = _common_affix_length(a, b)
    suffix_length = _common_affix_length(
        a[prefix_length:][::-1], b[prefix_length:][::-1]
    )
    return (
        a[prefix_length : len(a) - suffix_length],
        b[prefix_length : len(b) - suffix_length],
    )


def _common_affix_length(a: str, b: str) -> int:
    bytes_a = a[: len(b)].encode("utf-32-be")
    bytes_b = b[: len(a)].encode("utf-32-be")
    differing_bits = (
        int.from_bytes(bytes_a, "big") ^ int.from_bytes(bytes_b, "big")
    ).bit_length()
    return (8 * len(bytes_a) - differing_bits) // 32


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)

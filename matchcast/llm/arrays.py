"""NumPy helpers for processing Arrow batches on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = b" \t\n\v\f\r"

# Intermediate arrays are many times larger than the source text, so limit the bytes processed at a time.
SLICE_BYTES = 1 << 21


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose ``text`` column exceeds ``size`` bytes by at most one row."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // size
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
        # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()


def to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets delimiting each string."""
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Split flat values into an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def positions_within_runs(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run lengths."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit integers with SplitMix64, which is bijective and so has no collisions."""
    hashes = values.view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    hashes ^= hashes >> np.uint64(31)
    return hashes


def digests(values: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string or binary value."""
    byte_strings = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.frombuffer(
        b"".join(map(xxhash.xxh3_64_digest, byte_strings)), ">u8"
    ).astype(np.uint64)


def token_hashes(tokens: pa.Array) -> np.ndarray:
    """Compute :func:`digests` for low-cardinality input, hashing each distinct value only once."""
    encoded = tokens.dictionary_encode()
    return digests(encoded.dictionary)[encoded.indices.to_numpy()]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and the word count per text."""
    tokens = pc.ascii_split_whitespace(texts)
    is_nonempty = pc.binary_length(tokens.values).to_numpy() > 0
    return tokens.values.filter(is_nonempty), np.diff(
        counts_to_offsets(is_nonempty)[tokens.offsets.to_numpy()]
    )

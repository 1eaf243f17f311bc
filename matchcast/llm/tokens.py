"""Tokenize documents and split the token ids into pieces that fit the maximum sequence length."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchcast.llm import documents
from matchcast.llm.arrays import (
    from_bytes,
    counts_to_offsets,
    positions_within_runs,
    slice_text_batches,
    to_bytes,
    translate,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
ID_TYPE = np.dtype("<u4")

# Each worker caches words and their token ids, and clears the cache once it exceeds this size.
CACHE_BYTES = 1 << 26

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_WORDS_PER_CALL = 512
_SLICE_BYTES = 1 << 22


class Encoder:
    """A caching wrapper around a ``tokenizers`` model that encodes each distinct word once.

    Byte-level BPE never merges across matches of its pre-tokenizer regex. Texts are split only where that regex
    is guaranteed to split, so the ids match those from encoding the full text. Other models receive unsplit texts.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known_words = self.known_ids = pa.array([], pa.large_binary())
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        can_split_words = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (
                pre_tokenizer["add_prefix_space"]
                or config["normalizer"]
                or config["model"].get("dropout")
            )
            and not any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
        )
        reserved = "".join(token["content"] for token in added_tokens).encode()
        # Delimiter bytes that a split may precede. Exclude bytes used in added tokens so those tokens stay intact.
        self.breaks = bytes(
            can_split_words and byte in b" \n.,:;!?" and byte not in reserved
            for byte in range(256)
        )
        self.letters = bytes(bytes([byte]).isalnum() for byte in range(256))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = to_bytes(texts)
        word_offsets = self._cuts(data, text_offsets)
        dict_encoded = from_bytes(data, word_offsets).dictionary_encode()
        ids, id_offsets = to_bytes(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return (
            ids.view(ID_TYPE),
            id_offsets[word_offsets.searchsorted(text_offsets)] // ID_TYPE.itemsize,
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return split offsets at delimiters that follow an ASCII alphanumeric and at whitespace preceding a word."""
        is_delimiter = translate(data, self.breaks).view(bool)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_delimiter[1:] & translate(data[:-1], self.letters).view(
            bool
        )
        # No UTF-8 whitespace character starts with a byte in either range.
        is_non_space = ((data > 0x20) & (data < 0x7F)) | ((data > 0xC2) & (data < 0xE1))
        # Do not treat the last byte of a text as leading whitespace for the next text.
        is_non_space[text_offsets[text_offsets < len(data)]] = False
        is_leading_space = (
            is_delimiter[:-1] & (data[:-1] <= ord(" ")) & is_non_space[1:]
        )
        is_boundary[:-2] |= is_leading_space
        # A space attaches to the following word, whereas a newline is split off.
        is_boundary[1:-1] |= is_leading_space & (data[:-1] == ord("\n"))
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids for distinct words, tokenizing only cache misses."""
        if self.known_words.nbytes + self.known_ids.nbytes > CACHE_BYTES:
            self.known_words = self.known_ids = pa.array([], pa.large_binary())
        hits = pc.index_in(self.known_words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[hits[hits >= 0]] = np.flatnonzero(hits >= 0)
        misses = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self.known_words) + np.arange(len(misses))
        new_ids = [
            self._tokenize(misses.slice(i, _WORDS_PER_CALL))
            for i in range(0, len(misses), _WORDS_PER_CALL)
        ]
        self.known_words = pa.concat_arrays([self.known_words, misses])
        self.known_ids = pa.concat_arrays([self.known_ids, *new_ids])
        return self.known_ids.take(cache_idx)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        strings = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        encoding = self.tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return from_bytes(np.array(encoding.ids, ID_TYPE), offsets * ID_TYPE.itemsize)


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    max_tokens: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Return one row per piece: ``doc_id``, 0-based ``piece``, ``start`` and ``length`` in tokens, and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. Each row is encoded in full and terminated with ``end_id``,
    so a null or empty text yields only that token. Only rows over ``max_tokens`` are split; the first piece holds
    the remainder and the rest are full length. Duplicate rows and rows with a null id each get their own pieces.

    The tokenizer file is read on the driver, from ``$TOKENIZER_DIR`` by default.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    # Workers reuse broadcast values, so the encoder's word cache persists across tasks.
    encoder = docs.sparkSession.sparkContext.broadcast(
        _PickleByValue(Encoder(path.read_text(encoding="utf-8")))
    )
    texts_df = docs.select(
        F.col("doc_id").cast("long"), documents.sanitize_text().alias("text")
    )
    return texts_df.mapInArrow(
        partial(_tokenize_batches, encoder, max_tokens, end_id), _PIECE_SCHEMA
    )


class _PickleByValue:
    """Unpickles as the wrapped object, including its class code. Broadcasts otherwise pickle classes by reference."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return cloudpickle.loads, (cloudpickle.dumps(self.value),)


def _tokenize_batches(
    encoder: Broadcast[Encoder],
    max_tokens: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        ids, offsets = encoder.value.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // max_tokens)
        doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
        piece_idx = positions_within_runs(piece_counts)
        ends = (
            token_counts[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * max_tokens
        )
        lengths = np.minimum(ends, max_tokens)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": from_bytes(ids, counts_to_offsets(lengths) * ID_TYPE.itemsize),
            }
        )

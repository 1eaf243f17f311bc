"""Tests for token encoding, bin packing lower bounds, and the round trip through packed sequences."""

import math
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchcast.llm import packing, tokens
from matchcast.runtime import create_small_df
from tests.llm.corpus import documents, random_text, with_clashing_columns
from tests.tables import to_pandas

TEXT_FRAGMENTS = [
    *" \n\t\r.,!'1aé€\xa0\x85\x1c 你😀",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]


def load(filename):
    return tokens.Encoder(
        Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")
    )


@pytest.fixture(scope="module")
def encoder():
    return load(tokens.DEFAULT_TOKENIZER)


def whole(encoder, text):
    return encoder.tokenizer.encode(text, add_special_tokens=False).ids


def assert_matches_unchunked_encoding(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        whole(encoder, text) for text in texts
    ]


def min_sequence_count(lengths, capacity, bins=()):
    if not lengths:
        return len(bins)
    options = [
        (*bins[:i], used + lengths[0], *bins[i + 1 :])
        for i, used in enumerate([*bins, 0])
    ]
    return min(
        min_sequence_count(lengths[1:], capacity, option)
        for option in options
        if max(option) <= capacity
    )


def assert_contiguous_packing(packed, capacity):
    for _, pieces in packed.sort_values("offset").groupby("sequence_id"):
        assert (
            list(pieces.offset) == list(pieces.length.cumsum() - pieces.length)
            and pieces.length.sum() <= capacity
        )


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert_matches_unchunked_encoding(encoder, texts)


def test_encoding_handles_other_tokenizers_and_full_cache(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 100)
    for model in (load("word_bpe_49k.json"), encoder, encoder):
        assert_matches_unchunked_encoding(
            model, ["Hello,  World.\nAgain", "", random_text(1, 2000)]
        )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=7), st.sampled_from([30, 31]))
def test_lower_bound_is_between_volume_bound_and_optimum(lengths, capacity):
    bound = packing.lower_bound(np.array(lengths), capacity)
    assert (
        math.ceil(sum(lengths) / capacity)
        <= bound
        <= min_sequence_count(lengths, capacity)
    )


def test_lower_bound_can_be_tighter_than_volume_bound():
    assert packing.lower_bound(np.array([34] * 10), 100) == 5
    assert packing.lower_bound(np.array([80, 80, 80, 21, 21]), 100) == 4


def test_best_fit_selects_sequence_with_least_remaining_capacity():
    first_pieces, offsets = packing.best_fit(np.array([7, 4, 4, 2, 2]), 10)
    assert (list(first_pieces), list(offsets)) == ([0, 1, 1, 1, 0], [0, 0, 4, 8, 7])


def test_repacking_across_partitions_reduces_sequence_count(spark, caplog):
    rng = random.Random(1)
    rows = [(doc_id, 0, rng.randint(20, 45)) for doc_id in range(900)] + [
        (-1, 0, None),
        (-2, 0, 101),
    ]
    pieces = with_clashing_columns(
        create_small_df(spark, rows, "doc_id long, piece int, length long")
    )
    with caplog.at_level("INFO", packing.log.name):
        packed = to_pandas(
            packing.pack(pieces, capacity=100, partition_pieces=50), "doc_id"
        )
    assert list(packed.index[packed.sequence_id.isna()]) == [-2, -1] and set(
        packed.place
    ) == {"theirs"}
    assert_contiguous_packing(packed, 100)
    lengths = np.sort([row[2] for row in rows[:-2]])[::-1]
    n_first_round = caplog.records[0].args[1]
    n_single_partition = len(set(packing.best_fit(lengths, 100)[0]))
    assert (
        packing.lower_bound(lengths, 100)
        <= packed.sequence_id.nunique()
        <= n_single_partition
        < n_first_round
    )


def test_documents_round_trip_through_packed_sequences(spark, encoder):
    rows = [(doc_id, random_text(doc_id, doc_id * 3)) for doc_id in range(40)] + [
        (50, None),
        (51, "a" + " a" * 126),
    ]
    rows += [
        (52, "a" + " a" * 127),
        (53, random_text(1, 20_000)),
        (None, "no id"),
        *[(54, "again")] * 300,
    ]
    packed = packing.pack(
        tokens.token_pieces(documents(spark, rows), max_tokens=128), capacity=128
    )
    layout = to_pandas(packed)
    assert_contiguous_packing(layout, 128)
    assert layout.sequence_id.nunique() <= math.ceil(layout.length.sum() / 128) + 1

    expected = Counter()
    for doc_id, text in rows:
        ids = [*whole(encoder, text or ""), 0]
        expected.update(
            (doc_id, tuple(ids[max(end - 128, 0) : end]))
            for end in range(len(ids), 0, -128)
        )
    actual = Counter()
    for row in packing.sequences(packed).collect():
        pieces = np.split(
            np.frombuffer(row.ids, tokens.ID_TYPE), np.cumsum(row.lengths)[:-1]
        )
        actual.update(zip(row.doc_ids, map(tuple, pieces)))
    assert actual == expected
    long = layout[layout.doc_id == 53].sort_values("piece")
    assert list(long.piece) == list(range(len(long))) and list(long.start) == list(
        long.length.cumsum() - long.length
    )

"""Tests for content-defined chunking against a byte-by-byte reference, and for removing injected duplicate passages."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from matchcast.llm import substring_dedup
from matchcast.llm.substring_dedup import (
    find_chunk_boundaries,
    remove_repeated_passages,
)
from tests.llm.corpus import index_by_key, documents, random_text


def get_chunk_boundaries(*texts, chunk_bytes=32):
    offsets = np.cumsum([0, *map(len, texts)])
    return find_chunk_boundaries(
        np.frombuffer(b"".join(texts), np.uint8), offsets, chunk_bytes
    ).tolist()


@pytest.mark.parametrize("chunk_bytes", [2, 22, 32])
@pytest.mark.parametrize("length", [0, 1, 15, 32, 33, 49, 3000])
def test_chunk_boundaries_are_local_minima_of_rolling_hash(chunk_bytes, length):
    data = f"{random_text(1, 100)}{' again' * 30} {random_text(2, 500)}".encode()[
        :length
    ]
    radius = chunk_bytes // 2
    rolling_hash = 0
    hashes = []
    for byte in data:
        rolling_hash = (
            2 * rolling_hash + int(substring_dedup.GEAR_TABLE[byte])
        ) % 2**16
        hashes.append(rolling_hash)
    minima = [
        pos
        for pos in range(16 + radius, length - radius)
        if hashes[pos]
        <= min(hashes[pos - radius : pos] + hashes[pos + 1 : pos + radius + 1])
    ]
    assert get_chunk_boundaries(data, chunk_bytes=chunk_bytes) == sorted(
        {0, *minima, length}
    )


def test_chunk_boundaries_are_shift_resistant_and_independent_of_other_texts():
    data = random_text(2, 500).encode()
    boundaries = get_chunk_boundaries(data)
    assert {pos + 3 for pos in boundaries if pos > 150} <= set(
        get_chunk_boundaries(data[:100] + b"new" + data[100:])
    )
    assert get_chunk_boundaries(data, b"", data) == boundaries + [
        len(data) + pos for pos in boundaries[1:]
    ]


def test_repeated_runs_match_in_memory_reference(spark):
    rng = random.Random(3)
    passages = [
        *(random_text(seed, 5 + 2 * seed) for seed in range(30)),
        "ha " * 90,
        "ha " * 50,
    ]
    texts = [" ".join(rng.choices(passages, k=rng.randint(0, 5))) for _ in range(80)]
    seen, expected = set(), {}
    for doc_id, data in enumerate(map(str.encode, texts)):
        starts = {}
        for start, end in pairwise(get_chunk_boundaries(data)):
            if data[start:end] in seen:
                starts[end] = starts.pop(start, start)
            seen.add(data[start:end])
        if runs := [
            (start, end)
            for end, start in starts.items()
            if end - start >= substring_dedup.MIN_RUN_BYTES
        ]:
            expected[doc_id] = runs
    actual = substring_dedup.find_repeated_runs(
        documents(spark, enumerate(texts))
    ).collect()
    assert {row.doc_id: row.runs for row in actual} == expected and len(expected) > 30


def test_removes_duplicate_passages_and_preserves_other_text(spark):
    passages = [random_text(seed, 51) for seed in range(30)]
    sentence = random_text(99, 14)
    parts = {
        n: (random_text(1000 + n, 60), passages[n % 30], random_text(2000 + n, 45))
        for n in range(90)
    }
    parts |= {
        doc_id: (random_text(3000 + doc_id, 30), passages[0], "")
        for doc_id in range(100, 400)
    }
    parts |= {
        doc_id: (
            random_text(4000 + doc_id, 50),
            sentence,
            random_text(5000 + doc_id, 9),
        )
        for doc_id in range(400, 420)
    }
    docs = documents(
        spark, [(doc_id, " ".join(doc_parts)) for doc_id, doc_parts in parts.items()]
    )
    actual = index_by_key(remove_repeated_passages(docs))
    for doc_id, (prefix, passage, suffix) in parts.items():
        text = f"{prefix} {passage} {suffix}"
        row = actual[doc_id]
        if not 30 <= doc_id < 400:
            assert (row.text, row.removed_spans, row.removed_chars) == (text, [], 0)
            continue
        ((start, end),) = row.removed_spans
        assert (
            row.text == text[:start] + text[end:]
            and row.removed_chars == end - start > len(passage) / 3
        )
        assert row.text.startswith(prefix) and row.text.endswith(suffix)
        assert set(row.text.split()) <= set(text.split())


def test_removes_repeated_words_regardless_of_run_length(spark):
    # The repetitive texts are synthetic.
    patterns = [
        "=",
        "Of ",
        "語 ",
        "buy now ",
        "sixteen letters ",
        "a phrase that is longer than that ",
    ]
    runs = [
        pattern * (size // len(pattern)) for pattern in patterns for size in (924, 393)
    ]
    parts = [
        (random_text(n, 30), run, random_text(100 + n, 30))
        for n, run in enumerate(runs)
    ]
    actual = index_by_key(
        remove_repeated_passages(documents(spark, enumerate(map(" ".join, parts))))
    )
    for doc_id, (prefix, run, suffix) in enumerate(parts):
        row = actual[doc_id]
        assert row.text.startswith(prefix) and row.text.endswith(suffix)
        assert len(row.removed_spans) == 1 and row.removed_chars > len(run) - 100
    assert all(pattern in actual[2 * n].text for n, pattern in enumerate(patterns))


def test_long_run_collapses_into_few_chunks():
    batch = pa.record_batch(
        {
            "doc_id": [1, 2, 3, 4, 5],
            "text_hash": [0] * 5,
            "text": ["=" * 100_000, "", *["ab"] * 3],
        }
    )
    (chunked,) = substring_dedup._chunk_texts(32, [batch])
    assert chunked["ends"].to_pylist() == [[32, 33, 99_983, 100_000], [], [2], [2], [2]]


def test_handles_edge_case_rows(spark):
    long = random_text(3, 40_000)
    cjk_text = "".join(chr(0x4E00 + ord(char) * 7) for char in random_text(4, 60))
    rows = [
        (1, long),
        (1, long),
        (2, long),
        (None, long),
        (3, None),
        (4, ""),
        (5, cjk_text),
        (6, f"x{cjk_text}y"),
    ]
    docs = documents(spark, [*rows, (7, f"{random_text(5, 80)} " * 4)])
    result = remove_repeated_passages(docs)
    assert result.columns == [*docs.columns, "removed_spans", "removed_chars"]
    actual = result.orderBy("doc_id").collect()
    assert [row.text for row in actual[:7]] == [
        long,
        long,
        long,
        "",
        None,
        "",
        cjk_text,
    ]
    assert (
        actual[7].text[0] + actual[7].text[-1] == "xy"
        and len(actual[7].text) < len(cjk_text) / 3
    )
    assert (
        actual[8].text.startswith(random_text(5, 80))
        and len(actual[8].text.split()) < 110
    )
    assert {row.runs for row in actual} == {"theirs"}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []

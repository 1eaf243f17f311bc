"""Tests for the parity-sketch Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchcast.llm import jaccard_join, matching, queries, sql
from matchcast.llm.jaccard_join import Jaccard, similar_documents
from matchcast.operators.skew import LARGE_GROUP_SETTING
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import (
    index_by_key,
    documents,
    random_text,
    smallest_linked,
    words,
)


def shingles(text, length):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[i : i + length])
        for i in range(max(len(tokens) - length + 1, bool(tokens)))
    }


def corpus():
    """Build near-duplicate clusters that straddle the similarity thresholds and size-band boundaries."""
    rng = random.Random(4)
    texts = [
        None,
        "",
        " \n",
        "One",
        "one ",
        "one two",
        "É x",
        "é x",
        "a a a a a a",
        "a a a a a",
    ]
    for seed, size in enumerate([7, 11, 12, 16, 23, 33, 46, 66, 92, 130, 260, 20_000]):
        base_words = words(seed, size)
        for _ in range(12 if size < 1000 else 2):
            variant = base_words[: size - rng.randint(0, size // 7)]
            for _ in range(rng.randint(0, size // 40 + 1)):
                variant[rng.randrange(len(variant))] = str(rng.random())
            texts.append(" ".join(variant))
    chain_words = words(50, 200)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 4)]
    texts += [random_text(60, length) for length in (11, 12)] + [
        random_text(61, length) for length in (8, 9)
    ]
    texts += [
        f"{random_text(70, 80)} {random_text(100 + i, 4 + i % 9)}" for i in range(40)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "shingle_words, threshold, slice_items", [(3, "0.9", 1024), (5, "0.8", 3)]
)
def test_components_match_brute_force(
    spark, configure, monkeypatch, shingle_words, threshold, slice_items
):
    # With small slices, the blocks of the largest clusters also exceed the skew threshold.
    configure({LARGE_GROUP_SETTING: str(8 * slice_items)})
    monkeypatch.setattr(jaccard_join, "SAMPLE_STEP", 1)
    rows = corpus()
    shingle_sets = {doc_id: shingles(text, shingle_words) for doc_id, text in rows}
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2)
        if (overlap := len(set_a & set_b))
        and overlap >= Fraction(threshold) * (len(set_a) + len(set_b) - overlap)
    ]
    expected = smallest_linked(shingle_sets, edges)
    docs_df = documents(spark, [*rows, *rows[:30], (None, "one")])
    actual = index_by_key(
        similar_documents(docs_df, shingle_words, float(threshold), slice_items)
    )
    assert {doc_id: row.component_id for doc_id, row in actual.items()} == expected
    assert all(
        row.n_shingles == len(shingle_sets[doc_id]) for doc_id, row in actual.items()
    )
    assert {doc_id for doc_id, row in actual.items() if row.kept} == set(
        expected.values()
    )


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    monkeypatch.delattr(matching, "compare_tiles")
    rows = [
        (doc_id, f"{random_text(1, 120)} {doc_id % 700}") for doc_id in range(1000)
    ] + [(5000, random_text(2, 120))]
    component_sizes_df = (
        similar_documents(documents(spark, rows)).groupBy("component_id").count()
    )
    assert dict(component_sizes_df.collect()) == {0: 1000, 5000: 1}


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.sets(st.integers(0, 2**64 - 1), min_size=1, max_size=80),
    st.sets(st.integers(0, 2**64 - 1), max_size=9),
)
def test_hamming_distance_never_exceeds_the_symmetric_difference(base, extra):
    jaccard = Jaccard(9, 10)
    packed_sets = [
        np.array(sorted(hashes), np.uint64).tobytes() for hashes in (base, base | extra)
    ]
    sketches = jaccard.sketches(packed_sets)
    assert np.bitwise_count(sketches[0, 1:] ^ sketches[1, 1:]).sum() <= len(
        extra - base
    )
    assert jaccard.may_match(sketches[0], sketches[1:])[0] >= jaccard.matches(
        *packed_sets
    )


def test_query_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        queries.jaccard_groups(spark, str(medium_dir)).toArrow(),
        run_sql(medium_dir, sql.JACCARD_GROUPS),
    )

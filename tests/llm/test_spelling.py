"""Tests for spelling variants, checked against a brute-force all-pairs comparison. All words are synthetic."""

import random
from collections import Counter

import pytest

from matchcast.llm import spelling
from tests.llm.corpus import index_by_key, documents


def collect_variants(spark, texts, **options):
    return index_by_key(
        spelling.spelling_variants(
            spelling.word_occurrences(documents(spark, texts)), **options
        ),
        "word",
    )


def are_within_one_edit(a, b):
    a, b = sorted([a, b], key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force_variants(counts):
    neighbours = {
        word: [other for other in counts if are_within_one_edit(word, other)]
        for word in counts
    }
    best = {
        word: min(others, key=lambda w: (-counts[w], w))
        for word, others in neighbours.items()
        if others
    }
    forms = {
        word: form for word, form in best.items() if counts[form] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return {
        w: (
            w,
            forms.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(forms.get(w)),
        )
        for w, n in counts.items()
    }


@pytest.mark.parametrize("spelt_letters", [48, 5])
def test_variants_match_brute_force(spark, many_partitions, monkeypatch, spelt_letters):
    monkeypatch.setattr(spelling, "MAX_SPELT_LETTERS", spelt_letters)
    rng = random.Random(4)
    counts = {
        "".join(rng.choices("abé", k=rng.randint(4, 7))): rng.choice(
            [2, 3, 3, 6, 7, 12]
        )
        for _ in range(500)
    }
    counts |= {"z" * (5 + step): 3 * 2**step for step in range(7)}
    words = rng.sample(list(Counter(counts).elements()), sum(counts.values()))
    actual = collect_variants(
        spark, [(doc_id, " ".join(words[doc_id::9])) for doc_id in range(9)]
    )
    assert actual == brute_force_variants(
        {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    )
    assert actual["zzzzz"].root == "z" * 11


def test_handles_edge_case_rows_and_very_long_words(spark):
    long_word = "".join(random.Random(1).choices("abc", k=20_000))
    texts = [
        (1, None),
        (2, ""),
        (None, "COLOUR, color2color"),
        *[(3, "Colour ÉCOLE-école")] * 3,
    ]
    texts += [
        (
            4,
            f"{long_word} {long_word} {long_word[:777]}{long_word[778:]} {long_word[:-1]}x",
        )
    ]
    actual = collect_variants(spark, texts, min_count=1)
    assert actual["color"] == ("color", "colour", "colour", 2, 1, 4)
    assert actual["École"] == ("École", None, "École", 3, 1, None)
    assert (
        actual[long_word].n_near == 2
        and [row.root for row in actual.values()].count(long_word) == 3
        and len(actual) == 7
    )


def test_empty_input_returns_no_words(spark):
    assert collect_variants(spark, []) == {}


def test_rejects_frequency_ratio_of_one(spark):
    with pytest.raises(ValueError, match="more frequent"):
        collect_variants(spark, [], ratio=1)

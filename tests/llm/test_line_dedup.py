"""Tests for fuzzy line deduplication, checked against a brute-force all-pairs comparison."""

import random
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchcast.llm import line_dedup, line_links, simhash
from matchcast.llm.arrays import splitmix64
from matchcast.llm.edit_distance import (
    max_allowed_edits,
    edit_distance,
    edit_distances,
    within_distance,
    within_distances,
)
from matchcast.llm.edit_filter import find_candidate_pairs
from matchcast.llm.edit_join import complete_components
from matchcast.llm.gapped_blocks import gapped_blocks
from matchcast.llm.hash_filter import HashFilter
from matchcast.llm.line_dedup import normalise_lines, remove_repeated_lines
from matchcast.llm.line_links import (
    LineMatcher,
    cluster_similar_lines,
    packed_sketches,
    sketches,
)
from matchcast.runtime import materialize, create_small_df
from tests.llm.corpus import index_by_key, documents, random_text, smallest_linked


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def with_typo(rng, line):
    pos = rng.randrange(len(line))
    return line[:pos] + rng.choice("qxz") + line[pos + 1 :]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.text("abé", max_size=90),
    st.text("abé", max_size=90),
    st.sampled_from(["", random_text(1, 20)]),
)
def test_edit_distance_matches_reference_levenshtein(a, b, shared):
    a = a[:9] + shared + a[9:]
    b = b[:7] + shared + b[7:]
    distance = levenshtein(a, b)
    assert edit_distance(a, b) == distance
    assert within_distance(a, b, distance) and not within_distance(a, b, distance - 1)


@pytest.mark.parametrize("alphabet", ["ab ", [chr(0x4E00 + i) for i in range(5000)]])
def test_batched_edit_distances_match_single_pair_results(alphabet):
    rng = random.Random(7)
    texts = ["".join(rng.choices(alphabet, k=length)) for length in range(260)]
    pairs = [
        (text, "".join(rng.choice([char] * 6 + ["", char * 2, "a"]) for char in text))
        for text in texts
    ]
    pairs += [
        (text, other)
        for text in texts
        for other in (rng.choice(texts), text[40:], text[20:] + "x" * 20)
    ]
    pairs += [pair[::-1] for pair in pairs[-90:]]
    distances = np.array([edit_distance(*pair) for pair in pairs])
    assert list(edit_distances(pairs)) == list(distances)
    for limit in (0, 9, 40):
        assert list(edit_distances(pairs, limit).clip(max=limit + 1)) == list(
            distances.clip(max=limit + 1)
        )
    assert (
        within_distances(pairs, distances).all()
        and not within_distances(pairs, distances - 1).any()
    )


@pytest.mark.parametrize("alphabet", ["ab", "abcdefghé語 "])
def test_banded_edit_distance_is_exact_at_limit_for_long_pairs(alphabet):
    rng = random.Random(9)
    for _ in range(12):
        a = "".join(rng.choices(alphabet, k=rng.randint(130, 600)))
        b = "".join(
            rng.choice([char] * 20 + ["", char * 2, "a"])
            for char in a[rng.choice([0, 45]) :]
        )
        b += "x" * rng.choice([0, 45])
        distance = levenshtein(a, b)
        assert (
            edit_distance(a, b)
            == edit_distance(a, b, distance)
            == edit_distance(b, a, distance + 7)
            == distance
        )
        assert not any(
            within_distance(a, b, limit) for limit in (distance - 1, distance // 2, 0)
        )


def test_sketch_is_independent_of_batch_position():
    lines = [
        "a",
        "é" * 9,
        "x " * 40 + "x",
        f"{'w' * 30} {'v' * 17} {'u' * 16} tail",
        random_text(1, 3000),
        random_text(2, 30),
    ]
    expected = [packed_sketches(pa.array([line]))[0].as_py() for line in lines]
    assert (
        packed_sketches(pa.array(lines + lines[::-1])).to_pylist()
        == expected + expected[::-1]
    )
    assert (
        len(set(expected)) == len(lines)
        and len(packed_sketches(pa.array([], pa.string()))) == 0
    )


def test_normalise_lines():
    lines = ["  Hello,\tWÖRLD!! 2024-03-01\r", "", "---", " a", "你好ok"]
    assert normalise_lines(pa.array(lines)).to_pylist() == [
        "hello wörld 0000 00 00",
        "",
        "",
        "a",
        "你 好 ok",
    ]


def test_simhash_bits_are_majority_vote_of_distinct_features():
    features = np.array([*range(700), 5, 5, 5, 6, 7], np.uint64)
    counts = np.array([700, 5])
    actual = np.unpackbits(
        simhash.simhash_from_features(features, counts, 64).view(np.uint8), axis=1
    )
    for bits, distinct_features in zip(actual, (features[:700], features[-3:])):
        votes = np.unpackbits(
            splitmix64(distinct_features).view(np.uint8).reshape(-1, 8, 1),
            axis=2,
            bitorder="little",
        )
        assert list(bits) == list(
            (2 * votes.sum(axis=0) > len(distinct_features)).T.ravel()
        )


def test_links_all_similar_candidate_pairs_and_no_dissimilar_pairs(spark):
    rng = random.Random(2)
    bases = [
        random_text(seed, length)
        for seed, length in enumerate([6, 12, 20, 24, 26, 40, 80] * 3)
    ]
    lines = bases + [with_typo(rng, base) for base in bases * 2 + bases[2:3] * 40]
    # Reordered words produce nearly the same SimHash but fail the edit distance check.
    lines += [" ".join(base.split()[40:] + base.split()[:40]) for base in bases[6::7]]
    rng.shuffle(lines)
    similar_pairs = {
        (a, b)
        for (a, first), (b, second) in combinations(enumerate(lines), 2)
        if set(first.split()) & set(second.split())
        and 5 * edit_distance(first, second) <= max(len(first), len(second))
    }
    hashes, blocks = simhash.simhashes(pa.array(lines))
    candidate_pairs = {
        (a, b)
        for a, b in combinations(range(len(lines)), 2)
        if set(blocks[a]) & set(blocks[b]) - {0}
        and np.bitwise_count(hashes[a] ^ hashes[b]).sum()
        <= simhash.max_differing_bits(0.8)
    }
    must_remove, may_remove = (
        {
            line
            for line, root in smallest_linked(range(len(lines)), edges).items()
            if line != root
        }
        for edges in (candidate_pairs & similar_pairs, similar_pairs)
    )

    rows = [
        (start // 5, "\n".join(lines[start : start + 5]))
        for start in range(0, len(lines), 5)
    ]
    actual = remove_repeated_lines(documents(spark, rows), part_lines=4).collect()
    assert (
        must_remove
        <= {
            5 * row.doc_id + line_idx
            for row in actual
            for line_idx in row.removed_lines
        }
        <= may_remove
    )
    assert candidate_pairs - similar_pairs and len(must_remove) > 0.7 * len(may_remove)


def test_tiling_alone_finds_all_matches_in_large_buckets(spark):
    # All lines share a suffix. The first 60 form one cluster; the other clusters have at most two lines.
    rng, suffix = random.Random(8), random_text(0, 20)
    lines = [
        f"{with_typo(rng, random_text(seed, 20))} {suffix}"
        for seed in [1] * 60 + [*range(2, 30), *range(2, 20)]
    ]
    lines = sorted(set(lines))
    _, blocks = sketches(pa.array(lines))
    entries = [
        (int(block), node, node)
        for node, line_blocks in enumerate(blocks)
        for block in set(line_blocks) - {0}
    ]
    buckets = create_small_df(spark, entries, "bucket long, node long, pivot long")
    rows = zip(range(len(lines)), lines, packed_sketches(pa.array(lines)).to_pylist())
    contents = create_small_df(spark, rows, "node long, content string, sketch binary")
    actual = dict(cluster_similar_lines(buckets, contents, 0.8, part_lines=7).collect())
    expected = brute_force_clusters(lines, 0.8)
    assert {node: actual.get(node, node) for node in expected} == expected and len(
        set(expected.values())
    ) == 29


def single_edits(line):
    for i in range(len(line) + 1):
        yield from (
            line[:i] + "語" + line[i:],
            line[:i] + "語" + line[i + 1 :],
            line[:i] + line[i + 1 :],
        )


def test_lines_within_one_edit_share_a_gapped_block():
    for length in [*range(2, 200), 1000]:
        line = random_text(length, length)[:length]
        original, *edited = gapped_blocks(pa.array([line, *single_edits(line)]))
        assert ((np.array(edited) == original) & (original != 0)).any(axis=1).all()


def test_lines_differing_by_over_20_percent_share_no_gapped_block():
    for length in range(20, 200):
        line, n_edits = random_text(length, length)[:length], length // 5 + 1
        variants = [
            line[:i] + "語" * n_edits + line[i + n_edits :]
            for i in range(length - n_edits + 1)
        ]
        original, *edited = gapped_blocks(pa.array([line, *variants]))
        assert not np.isin(edited, original[original != 0]).any()


def test_single_edit_remains_a_candidate_when_simhash_changes_completely():
    word, unrelated = (random_text(seed, 60).replace(" ", "") for seed in (1, 2))
    contents = pa.array([word, word[:70] + word[71:], unrelated[: len(word)]])
    matcher = LineMatcher(contents, packed_sketches(contents), 0.8)
    assert list(matcher.plausible(np.array([0, 0]), np.array([1, 2]))[1]) == [1]


def test_removes_all_duplicates_with_a_single_typo(spark):
    rng = random.Random(3)
    lines = [random_text(seed, 3 + seed // 2) for seed in range(300)]
    original = "\n".join(lines)
    copy = "\n".join(with_typo(rng, line) for line in lines)
    actual = remove_repeated_lines(
        documents(spark, [(1, original), (2, copy)])
    ).collect()
    assert {row.doc_id: row.text for row in actual} == {1: original, 2: ""}


def test_hash_filter_has_no_false_negatives_and_few_false_positives(spark):
    members, non_members = np.split(splitmix64(np.arange(4000)).view(np.int64), 2)
    hash_filter = HashFilter.of(
        create_small_df(spark, zip(members.tolist()), "node long"), "node"
    )
    assert (
        hash_filter.passes(members).all()
        and hash_filter.passes(non_members).mean() < 0.01
    )


def test_saturated_hash_filter_does_not_change_results(spark, monkeypatch):
    # The lines and their corrupted copies are synthetic.
    monkeypatch.setattr(HashFilter, "of", partial(HashFilter.of, size=1))
    rng = random.Random(3)
    lines = [random_text(seed, 15) for seed in range(600)]
    original = "\n".join(lines)
    copy = "\n".join(with_typo(rng, line) for line in lines[::2])
    actual = remove_repeated_lines(
        documents(spark, [(1, original), (2, copy)] * 2)
    ).collect()
    assert (
        sorted((row.doc_id, row.text) for row in actual)
        == [(1, original)] * 2 + [(2, "")] * 2
    )


def with_replaced_words(rng, line, fraction):
    words = line.split()
    for i in rng.sample(range(len(words)), max(2, int(fraction * len(words)))):
        words[i] = random_text(rng.randrange(10**9), 1)
    return " ".join(words)


def evenly_spaced_edits(line, n_edits):
    """Yield copies with `n_edits` evenly spaced substitutions, deletions or insertions, then a shifted copy."""
    positions = {(2 * i + 1) * len(line) // (2 * n_edits) for i in range(n_edits)}
    for edit in ("ø", "", "ø{}"):
        yield "".join(
            edit.format(char) if pos in positions else char
            for pos, char in enumerate(line)
        )
    yield line[n_edits // 2 :] + "ø" * (n_edits // 2)


def brute_force_clusters(lines, threshold):
    edges = [
        (a, b)
        for (a, first), (b, second) in combinations(enumerate(lines), 2)
        if abs(len(first) - len(second))
        <= (limit := max_allowed_edits(max(len(first), len(second)), threshold))
        and edit_distance(first, second) <= limit
    ]
    return smallest_linked(range(len(lines)), edges)


def test_recall_exceeds_90_percent_for_scattered_word_replacements(spark):
    # The lines and their corrupted copies are synthetic.
    rng = random.Random(6)
    bases = [random_text(seed, 12 + seed % 90) for seed in range(600)]
    copies = [with_replaced_words(rng, base, rng.uniform(0.03, 0.25)) for base in bases]
    expected = {
        i
        for i, pair in enumerate(zip(bases, copies))
        if 5 * edit_distance(*pair) <= max(map(len, pair))
    }
    docs = documents(spark, [(1, "\n".join(bases)), (2, "\n".join(copies))])
    removed = {
        row.doc_id: set(row.removed_lines)
        for row in remove_repeated_lines(docs).collect()
    }
    assert (
        not removed[1]
        and removed[2] <= expected
        and 0.9 * len(expected) < len(removed[2])
        and 400 < len(expected) < 600
    )


def test_exhaustive_search_matches_brute_force(spark):
    # The lines and their corrupted copies are synthetic.
    rng = random.Random(4)
    bases = [random_text(seed, 8 + seed) for seed in range(60)]
    lines = bases + [
        with_replaced_words(rng, base, rng.uniform(0.1, 0.25)) for base in bases[::2]
    ]
    lines += [
        rng.choice(list(evenly_spaced_edits(base, len(base) // 5)))
        for base in bases[1::2]
    ]
    clusters = brute_force_clusters(normalise_lines(pa.array(lines)).to_pylist(), 0.8)
    expected = {line for line, root in clusters.items() if line != root}
    actual = remove_repeated_lines(
        documents(spark, enumerate(lines)), exhaustive=True
    ).collect()
    assert {row.doc_id for row in actual if row.n_removed} == expected and 45 < len(
        expected
    ) < 60


@pytest.mark.parametrize("length", [5, 19, 63, 64, 200, 600, 2000])
@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1])
def test_candidate_filter_keeps_pairs_at_edit_limit(length, threshold):
    line = random_text(length, length)[:length]
    limit = max_allowed_edits(length, threshold)
    variants = sorted(evenly_spaced_edits(line, limit), key=len)
    candidates = find_candidate_pairs(
        [line], np.array([limit]), variants, np.array([len(variants)])
    )
    assert sorted(i for _, batch in candidates for i in batch) == [0, 1, 2, 3]


def test_candidate_filter_separates_near_duplicates_from_unrelated_lines():
    lines = [random_text(seed, 40)[:80] for seed in range(2500)]
    copies = [next(evenly_spaced_edits(line, 16)) for line in lines]
    candidates = find_candidate_pairs(
        copies, np.full(2500, 16), lines, np.full(2500, 2500)
    )
    assert sorted(pair for batch in candidates for pair in zip(*batch)) == [
        (i, i) for i in range(2500)
    ]


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_connected_components_are_complete_across_slices(spark, threshold):
    rng = random.Random(5)
    lines = sorted(
        {"".join(rng.choices("abé語", k=rng.randint(1, 12))) for _ in range(400)}
    )
    rows = [(node - 200, len(line), line) for node, line in enumerate(lines)]
    contents = create_small_df(spark, rows * 2, "node long, length int, content string")
    known = create_small_df(spark, [], "node long, component long")
    actual = dict(
        complete_components(
            contents, contents.drop("content").distinct(), known, threshold, 4096
        ).collect()
    )
    expected = brute_force_clusters(lines, threshold)
    assert {node + 200: actual.get(node, node) + 200 for node, _, _ in rows} == expected
    assert 10 < len(set(expected.values())) < len(lines) - 10


def test_handles_edge_case_rows(spark):
    long = random_text(9, 40_000)
    cases = {
        1: (
            "Accept all cookies\n\nfirst\n---\nACCEPT ALL COOKIES!",
            "Accept all cookies\n\nfirst\n---",
        ),
        2: (
            "second\r\naccept all  cookies\r\n\n---\nPage 12",
            "second\r\n\n---\nPage 12",
        ),
        3: ("page 57", ""),
        4: (None, None),
        5: ("", ""),
        6: (long, long),
        7: (f"own words\n{long[:900]}X{long[901:]}", "own words"),
        None: ("Accept all cookies", "Accept all cookies"),
        **{100 + i: ("\nAccept all cookies\n", "\n") for i in range(400)},
    }
    rows = [(doc_id, text) for doc_id, (text, _) in cases.items()]
    docs = documents(spark, rows + rows[:2])
    result = remove_repeated_lines(docs)
    actual = result.collect()
    assert (
        result.columns == [*docs.columns, "removed_lines", "n_removed"]
        and len(actual) == len(rows) + 2
    )
    assert all(
        row.text == cases[row.doc_id][1] and row.lines == "theirs" for row in actual
    )


def test_input_without_comparable_lines_is_unchanged(spark):
    actual = remove_repeated_lines(
        documents(spark, [(1, ""), (2, "--\n--"), (3, None)])
    ).collect()
    assert {row.doc_id: row.text for row in actual} == {1: "", 2: "--\n--", 3: None}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_tiles_run_in_batches_and_lines_are_materialized_once(spark, monkeypatch):
    materialized = []

    def materialize_spy(df):
        materialized.append(df.columns)
        return materialize(df)

    # A shared prefix fills buckets with non-matching lines; each line also has one near-duplicate.
    lines = [f"{random_text(0, 14)} {random_text(seed, 14)}" for seed in range(1, 25)]
    docs = documents(spark, enumerate([*lines, *(f"{line} x" for line in lines)]))
    for module in (line_dedup, line_links):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    monkeypatch.setattr(
        line_links, "_TASK_LINES", max(1, 96 // spark.sparkContext.defaultParallelism)
    )
    actual = index_by_key(remove_repeated_lines(docs))
    assert [actual[doc_id].n_removed for doc_id in range(48)] == [0] * 24 + [1] * 24
    assert (
        materialized.count(["a", "b"]) > 1
        and sum("content" in columns for columns in materialized) == 1
    )

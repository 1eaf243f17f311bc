"""Tests that source targets match iterative budget redistribution and that the sample meets those targets."""

import math
import random
from collections import Counter

import pytest

from matchcast.llm.mixing import mixed, mixing_plan
from tests.llm.corpus import index_by_key, documents

# Document count per source, with sources in code point order.
SOURCE_SIZES = {
    "": 3,
    "B": 40,
    "a": 900,
    "hot": 1200,
    "silent": 0,
    "~": 30,
    "￮": 300,
    "😀": 200,
    None: 250,
}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    sources = [source for source, count in SOURCE_SIZES.items() for _ in range(count)]
    regular_rows = [
        (doc_id, "w\t" * rng.randint(1, 40), source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *regular_rows,
        (-1, None, "silent"),
        (-2, " \n", "a"),
        (-3, "one\xa0word", "a"),
        (-4, "w " * 30_000, "hot"),
    ]


def redistribute_budget(sizes, weights, budget, max_epochs):
    targets = {}
    while True:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in sizes if source not in targets
        )
        capped = [
            source
            for source in sizes.keys() - targets
            if scale * weights[source] > max_epochs * sizes[source]
        ]
        if not capped:
            return {
                source: targets.get(source, scale * weights[source]) for source in sizes
            }
        targets.update({source: max_epochs * sizes[source] for source in capped})


def test_targets_and_sampled_word_counts_match_reference(spark, rows, many_partitions):
    docs = documents(spark, [*rows, *rows[:5], (None, "no id", "a")])
    plan = mixing_plan(docs)
    actual, sizes = index_by_key(plan), Counter()
    for doc_id, text, source in rows:
        assert actual[doc_id].size == len((text or "").encode().split())
        sizes[source] += actual[doc_id].size
    targets = redistribute_budget(
        sizes, dict(zip(SOURCE_SIZES, [5, 2, 1] * 3)), 1.5 * sizes.total(), 2
    )
    assert (
        len(actual) == len(rows)
        and 0 < sum(targets[source] < 2 * size for source, size in sizes.items()) < 8
    )
    for source, target in targets.items():
        group = [row for row in actual.values() if row.source == source]
        assert [(row.source_size, row.target) for row in group] == [
            (sizes[source], pytest.approx(target))
        ] * len(group)
        assert abs(sum(row.taken for row in group) - target) <= max(
            row.size for row in group
        )
        rate = target / max(sizes[source], 1)
        assert all(
            row.taken in (math.floor(rate) * row.size, math.ceil(rate) * row.size)
            for row in group
        )

    result = mixed(docs, plan)
    assert result.dtypes == docs.dtypes
    planned_copies = {
        doc_id: row.copies for doc_id, row in actual.items() if row.copies
    }
    assert dict(result.groupBy("doc_id").count().collect()) == planned_copies


def test_plan_respects_explicit_weights_and_is_deterministic(spark, rows):
    docs = documents(spark, rows)
    weights = {"a": 3, None: 1, "absent": 9}
    first, second = (
        index_by_key(mixing_plan(df, weights, total_share=0.1))
        for df in (docs, docs.repartition(3))
    )
    assert first == second
    targets = {row.source: row.target for row in first.values()}
    assert targets["a"] == pytest.approx(3 * targets[None])
    assert {row.source for row in first.values() if row.taken} == {"a", None}

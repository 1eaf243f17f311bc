"""Tests for `find_shared_buckets`, checked against an in-memory count."""

import random
from collections import defaultdict

from matchcast.llm.shared_buckets import find_shared_buckets
from matchcast.runtime import create_small_df


def test_returns_exactly_the_entries_in_shared_buckets(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    rng = random.Random(1)
    nodes = [*range(-250, 250), *range(2**62, 2**62 + 100)]
    rows = [
        (node, [*rng.sample(range(-2000, 2000), node % 4), *[2**62] * (node % 3 == 0)])
        for node in nodes
    ]
    members = defaultdict(set)
    for node, buckets in rows:
        for bucket in buckets:
            members[bucket].add(node)

    def explode_buckets(batches):
        for batch in batches:
            buckets = batch["buckets"]
            yield buckets.flatten().to_numpy(), batch["node"].take(
                buckets.value_parent_indices()
            ).to_numpy()

    df = create_small_df(
        spark, [*rows, (7000, []), *rows[:90]], "node long, buckets array<long>"
    )
    actual = find_shared_buckets(df, explode_buckets, 1200, shard_entries=40).collect()
    pivots = {
        (bucket, node): pivot for bucket, node, pivot in sorted(actual, reverse=True)
    }
    assert pivots.keys() == {
        (bucket, node)
        for bucket, group in members.items()
        if len(group) > 1
        for node in group
    }
    for (bucket, node), pivot in pivots.items():
        assert pivot in members[bucket] and (
            pivot < node or node == min(members[bucket])
        )

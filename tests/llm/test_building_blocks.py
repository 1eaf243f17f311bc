"""Tests for shared operator utilities: connected components, group totals and id filtering."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from matchcast.llm import documents
from matchcast.llm.components import connected_components
from matchcast.llm.groups import with_group_totals
from matchcast.runtime import create_small_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import smallest_linked
from tests.tables import to_pandas


def test_connected_components_handles_chains_stars_and_random_edges_across_tasks(spark):
    rng = random.Random(1)
    edges = [(node, node + 7) for node in range(700)] + [
        (5000, leaf) for leaf in range(4000, 4400)
    ]
    edges += [(rng.randrange(-900, 0), rng.randrange(-900, 0)) for _ in range(400)] + [
        (2**62, 2**62),
        (7, 0),
    ]
    actual = connected_components(
        create_small_df(spark, edges, "a long, b long"), links_per_task=200
    ).collect()
    assert sorted(actual) == sorted(
        smallest_linked({node for edge in edges for node in edge}, edges).items()
    )


def test_group_totals_avoid_partition_skew_on_hot_key(spark, many_partitions):
    df = spark.range(0, 9000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, -1, id DIV 5) AS key"
    )
    result_df = with_group_totals(df, ["key"], first=F.min("id"))
    assert_same_rows(
        result_df.toArrow(),
        df.withColumn("first", F.min("id").over(Window.partitionBy("key"))).toArrow(),
    )
    assert (
        to_pandas(result_df.withColumn("task", F.spark_partition_id()))
        .task.value_counts()
        .max()
        < 1500
    )


@pytest.mark.parametrize("words", [2, documents.FILTER_WORDS])
def test_filter_by_ids_is_exact_regardless_of_broadcast_capacity(
    spark, monkeypatch, words
):
    monkeypatch.setattr(documents, "FILTER_WORDS", words)
    ids = [*range(-5000, 5000, 97), 2**62]
    ids_df = create_small_df(
        spark, [(doc_id,) for doc_id in [*ids, *ids[:3], None, 10**9]], "doc_id long"
    )
    df = create_small_df(
        spark,
        [(doc_id,) for doc_id in [*range(-5000, 5000), 2**62, 2**62, None]],
        "doc_id long",
    )
    assert sorted(
        row.doc_id for row in documents.filter_by_ids(df, ids_df).collect()
    ) == [*ids, 2**62]


def test_saturated_id_filter_has_false_positives_but_no_false_negatives(
    spark, monkeypatch
):
    df = spark.range(-5000, 5000).toDF("doc_id")
    ids_df = spark.range(-5000, 5000, 97).toDF("doc_id")
    assert_same_rows(documents.split_by_ids(df, ids_df)[0].toArrow(), ids_df.toArrow())
    monkeypatch.setattr(documents, "FILTER_WORDS", 2)
    candidates_df, unmatched_df = documents.split_by_ids(df, ids_df)
    assert ids_df.subtract(candidates_df).isEmpty()
    assert ids_df.count() < candidates_df.count() == 10_000 - unmatched_df.count()

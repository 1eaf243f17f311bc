"""Tests for multi-index similarity search against a brute-force all-pairs comparison."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from matchcast.llm import queries
from matchcast.llm.embedding_dedup import measure_recall, cluster_similar_vectors
from matchcast.llm.multi_index import MultiIndex, l2_normalise
from matchcast.runtime import create_small_df
from tests.llm.corpus import index_by_key, smallest_linked, with_clashing_columns
from tests.tables import to_pandas


def table(spark, rows):
    return with_clashing_columns(
        create_small_df(spark, rows, "vec_id long, embedding array<double>")
    )


@pytest.fixture(scope="module")
def vectors():
    """Pairs with cosine similarity just above or below 0.9, a dense cluster with outliers, and exact duplicates."""
    rng = np.random.default_rng(3)
    base, directions = l2_normalise(rng.normal(size=(2, 600, 32)))
    orthogonal = l2_normalise(
        directions - (directions * base).sum(axis=1, keepdims=True) * base
    )
    cosines = rng.uniform(0.88, 0.94, (600, 1))
    cluster = (
        base[0]
        + rng.normal(size=(300, 32)) * np.repeat([0.005, 0.08], [260, 40])[:, None]
    )
    neighbours = 3 * (cosines * base + np.sqrt(1 - cosines**2) * orthogonal)
    return rng.permutation(np.vstack([base, neighbours, cluster, *[base[1]] * 250]))


@pytest.fixture(scope="module")
def links(vectors):
    return (l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_cells_are_probed_in_distance_order(vectors):
    index = MultiIndex.fit(l2_normalise(vectors), 5, np.random.default_rng(0))
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    distances = np.linalg.norm(l2_normalise(vectors)[:, None] - centroids, axis=2)
    probe_distances = np.take_along_axis(
        distances, index.nearest_cells(l2_normalise(vectors), len(centroids)), axis=1
    )
    np.testing.assert_allclose(probe_distances, np.sort(distances, axis=1), atol=1e-7)


def test_probing_all_cells_matches_brute_force(spark, vectors, links):
    actual = to_pandas(
        cluster_similar_vectors(
            table(spark, enumerate(vectors)), recall=1, slice_rows=150
        ),
        "vec_id",
    )
    assert list(actual.n_links) == list(links.sum(axis=1))
    assert actual.component_id.to_dict() == smallest_linked(
        range(len(vectors)), np.argwhere(links).tolist()
    )
    assert list(actual.kept) == list(actual.component_id == actual.index)


def test_fine_grained_index_meets_recall_without_false_positives(spark, vectors, links):
    embeddings_df = table(spark, enumerate(vectors))
    result_df = cluster_similar_vectors(
        embeddings_df, recall=0.95, sample_rows=800, cell_rows=8
    )
    actual_counts = to_pandas(result_df, "vec_id").n_links.to_numpy()
    true_counts = links.sum(axis=1)
    assert (actual_counts <= true_counts).all() and actual_counts[
        true_counts == 1
    ].mean() >= 0.9
    recall = measure_recall(embeddings_df, result_df, F.col("vec_id") % 2 == 0)
    assert recall == pytest.approx(
        actual_counts[::2].sum() / true_counts[::2].sum(), abs=1e-12
    )


def test_production_settings_reach_90_percent_recall_on_50k_vectors(spark, tmp_path):
    rng = np.random.default_rng(4)
    base, directions = l2_normalise(rng.normal(size=(2, 25_000, 64)))
    orthogonal = l2_normalise(
        directions - (directions * base).sum(axis=1, keepdims=True) * base
    )
    cosines = rng.uniform(0.9, 0.92, (25_000, 1))
    embeddings = rng.permutation(
        np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal])
    )
    pq.write_table(
        pa.table({"vec_id": range(50_000), "embedding": list(embeddings)}),
        tmp_path / "embeddings.parquet",
    )
    actual_counts = to_pandas(
        queries.embedding_groups(spark, str(tmp_path)), "vec_id"
    ).n_links.to_numpy()[::50]
    true_counts = np.concatenate(
        [
            (block @ embeddings.T >= 0.9).sum(axis=1) - 1
            for block in np.split(embeddings[::50], 10)
        ]
    )
    assert (
        actual_counts <= true_counts
    ).all() and actual_counts.sum() >= 0.9 * true_counts.sum() >= 900


def test_cosine_threshold_is_inclusive(spark):
    result_df = cluster_similar_vectors(
        table(spark, enumerate([[1, 0], [3, 4], [3, -4.000001]])),
        threshold=0.6,
        recall=1,
    )
    assert list(to_pandas(result_df, "vec_id").n_links) == [1, 1, 0]


def test_clustering_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, None],
        [np.nan, 1],
        [np.inf, 1],
        [np.inf, 1],
    ]
    valid_vectors = {
        20: [1, 1],
        21: [1e300, 1e300],
        22: [1e-300, 1e-300],
        23: [-1, -1],
        24: [1, 1, 0],
        25: [2],
        26: [3],
    }
    rows = [
        *enumerate(invalid_vectors),
        *valid_vectors.items(),
        (20, [1, 1]),
        (None, [1, 1]),
    ]
    actual = index_by_key(cluster_similar_vectors(table(spark, rows)), "vec_id")
    expected = {vec_id: (0, vec_id) for vec_id in [*range(10), 23, 24]}
    expected |= {20: (2, 20), 21: (2, 20), 22: (2, 20), 25: (1, 25), 26: (1, 25)}
    assert {
        vec_id: (row.n_links, row.component_id) for vec_id, row in actual.items()
    } == expected


def test_empty_input_returns_no_rows(spark):
    assert cluster_similar_vectors(table(spark, [])).collect() == []

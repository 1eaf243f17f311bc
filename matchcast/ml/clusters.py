"""K-means clustering and 2D PCA projection of teams by strength and playing style, computed separately per gender."""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.functions import named_exprs
from matchcast.ml.scaling import compute_scaling_stats, standardize, with_feature_vector
from matchcast.operators.games import TEAM_SEASON_KEYS
from matchcast.operators.profiles import fill_missing_team_seasons, in_newest_season
from matchcast.operators.records import compute_season_stats
from matchcast.operators.skew import join_summary
from matchcast.operators.splits import RANDOM_SEED
from matchcast.runtime import map_concurrently, materialize, create_small_df, union_all

STYLE_STATS = [
    "win_pct",
    "ppg",
    "opp_ppg",
    "margin_pg",
    "off_eff",
    "def_eff",
    "net_eff",
]
COORDINATES = [f"z_{name}" for name in STYLE_STATS]

# Strength labels, keyed by the threshold that a cluster's mean win rate must exceed.
STRENGTHS = {0.7: "Elite", 0.6: "Strong", 0.5: "Average"}
LOWEST_STRENGTH = "Struggling"

# Fitting scans the data many times, so partitions should justify the task overhead and still fit in memory.
MIN_PARTITION_ROWS = 25_000
MAX_PARTITION_ROWS = 500_000
# Beyond this count, prefer larger partitions, since every iteration ends by merging the per-partition results.
PREFERRED_PARTITIONS = 256

_MAX_STARTS = 10
_VARIANCE_TOLERANCE = 1e-10


def compute_team_styles(results_df: DataFrame, teams_df: DataFrame) -> DataFrame:
    """Return the latest season's statistics for the given teams, both raw and standardized within each gender."""
    latest_season_df = results_df.filter(in_newest_season(results_df))
    stats_df = fill_missing_team_seasons(
        compute_season_stats(latest_season_df).select(*TEAM_SEASON_KEYS, *STYLE_STATS),
        latest_season_df,
        teams_df,
    )
    styles_df = materialize(
        stats_df.join(teams_df.select("team_id", "gender"), "team_id").drop(
            "league_id", "season"
        )
    )
    return standardize(
        styles_df,
        compute_scaling_stats(styles_df, STYLE_STATS, ["gender"]),
        STYLE_STATS,
        ["gender"],
    )


def assign_clusters(
    styles_df: DataFrame, num_clusters: int = 5, seed: int = RANDOM_SEED
) -> DataFrame:
    """Add each team's k-means ``cluster``, fitted per gender, to the output of :func:`compute_team_styles`."""
    spark = styles_df.sparkSession
    features_df = materialize(with_feature_vector(styles_df, COORDINATES))
    # Teams with no games have identical features, so deduplicate them into a single weighted row.
    points_df = with_feature_vector(
        features_df.groupBy("gender", *COORDINATES).count(), COORDINATES
    )
    point_counts = dict(points_df.groupBy("gender").count().collect())

    def cluster_gender(gender: str) -> DataFrame:
        gender_filter = F.col("gender") == gender
        k = min(num_clusters, point_counts[gender])
        if k < 2:
            return features_df.filter(gender_filter).withColumn("cluster", F.lit(0))
        partitioned_df = points_df.filter(gender_filter).repartition(
            _choose_num_partitions(point_counts[gender]), *COORDINATES
        )
        model = _fit_kmeans(
            materialize(partitioned_df.sortWithinPartitions(*COORDINATES)), k, seed
        )
        return model.transform(features_df.filter(gender_filter))

    clustered_dfs = map_concurrently(spark, cluster_gender, point_counts) or [
        features_df.withColumn("cluster", F.lit(0))
    ]
    return union_all(clustered_dfs).drop("features")


def _choose_num_partitions(num_rows: int) -> int:
    """Choose a partition count independent of the Spark cluster, since random sampling depends on partitioning."""
    return max(
        1,
        min(PREFERRED_PARTITIONS, math.ceil(num_rows / MIN_PARTITION_ROWS)),
        math.ceil(num_rows / MAX_PARTITION_ROWS),
    )


def _fit_kmeans(points_df: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying from randomly sampled distinct points if any cluster is empty."""
    estimator = KMeans(
        k=num_clusters,
        weightCol="count",
        predictionCol="cluster",
        maxIter=300,
        tol=1e-3,
    )
    for attempt in range(_MAX_STARTS):
        model = (
            estimator.setSeed(seed + attempt)
            .setInitMode("random" if attempt else "k-means||")
            .fit(points_df)
        )
        if all(model.summary.clusterSizes):
            break
    return model


def summarise_clusters(clustered_df: DataFrame) -> DataFrame:
    """Return each cluster's size, means, style and strength. ``cluster_no`` ranks from 1 by descending win rate."""
    means_df = clustered_df.groupBy("gender", "cluster").agg(
        *named_exprs(
            team_count="count(*)",
            **{name: f"avg({name})" for name in [*STYLE_STATS, *COORDINATES]},
        )
    )
    strength_cases = " ".join(
        f"WHEN win_pct > {threshold}D THEN '{label}'"
        for threshold, label in STRENGTHS.items()
    )
    return means_df.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY gender ORDER BY win_pct DESC, ppg DESC, opp_ppg) AS cluster_no",
        "if(off_eff > def_eff, 'Offensive', 'Defensive') AS style",
        f"CASE {strength_cases} ELSE '{LOWEST_STRENGTH}' END AS strength",
    )


def with_cluster_distances(clustered_df: DataFrame) -> DataFrame:
    """Add each team's ``cluster_no`` and its Euclidean ``distance`` to the centroid, in standardized space."""
    centroids_df = summarise_clusters(clustered_df).selectExpr(
        "gender",
        "cluster",
        "cluster_no",
        *[f"{name} AS centre_{name}" for name in COORDINATES],
    )
    squared_distance_sql = " + ".join(
        f"pow({name} - centre_{name}, 2)" for name in COORDINATES
    )
    return join_summary(clustered_df, centroids_df, ["gender", "cluster"]).selectExpr(
        *clustered_df.columns, "cluster_no", f"sqrt({squared_distance_sql}) AS distance"
    )


def with_principal_components(styles_df: DataFrame) -> DataFrame:
    """Add the per-gender principal component scores ``pc1`` and ``pc2`` to the output of :func:`compute_team_styles`.

    A single aggregation computes the covariance matrices for all genders, each only 7x7.
    """
    index_pairs = list(combinations_with_replacement(range(len(COORDINATES)), 2))
    covariance_sql = ", ".join(
        f"avg({COORDINATES[row]} * {COORDINATES[column]})"
        for row, column in index_pairs
    )
    covariances = (
        styles_df.groupBy("gender")
        .agg(*named_exprs(upper_triangle=f"array({covariance_sql})"))
        .collect()
    )
    axes_df = create_small_df(
        styles_df.sparkSession,
        [
            (gender, *_compute_principal_axes(upper_triangle))
            for gender, upper_triangle in covariances
        ],
        "gender string, axis1 array<double>, axis2 array<double>",
    )
    projections = [
        f"{' + '.join(f'{name} * axis{axis}[{i}]' for i, name in enumerate(COORDINATES))} AS pc{axis}"
        for axis in (1, 2)
    ]
    return styles_df.join(axes_df, "gender").selectExpr(
        *styles_df.columns, *projections
    )


def _compute_principal_axes(upper_triangle: list[float]) -> list[list[float]]:
    """Return the top two unit eigenvectors, each with its largest loading positive, or zeroed if it has no variance."""
    covariance = np.zeros((len(COORDINATES), len(COORDINATES)))
    covariance[np.triu_indices_from(covariance)] = upper_triangle
    eigenvalues, eigenvectors = np.linalg.eigh(covariance, UPLO="U")
    axes = []
    for i in (-1, -2):
        axis = eigenvectors[:, i]
        axes.append(
            (
                axis
                * np.sign(axis[np.abs(axis).argmax()])
                * (eigenvalues[i] > _VARIANCE_TOLERANCE)
            ).tolist()
        )
    return axes

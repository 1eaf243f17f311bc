"""Clustering and PCA of team playing styles, based on the latest season's statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchcast.ml import clusters
from matchcast.sources.tables import read_tables


def _load_team_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.compute_team_styles(
        *read_tables(spark, data_dir, "regular_results", "teams")
    )


def cluster_teams(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Group each gender's teams into ``count`` clusters by strength and style, numbered from strongest to weakest."""
    clustered_df = clusters.with_cluster_distances(
        clusters.assign_clusters(_load_team_styles(spark, data_dir), count)
    )
    return clustered_df.select(
        "team_id", "gender", "win_pct", "ppg", "opp_ppg", "cluster_no", "distance"
    )


def cluster_profiles(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Summarise each team cluster by its size, mean statistics, playing style and strength."""
    profiles_df = clusters.summarise_clusters(
        clusters.assign_clusters(_load_team_styles(spark, data_dir), count)
    )
    return profiles_df.select(
        "gender", "cluster_no", "team_count", *clusters.STYLE_STATS, "style", "strength"
    )


def project_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each gender's teams onto the first two principal components of their statistics."""
    return clusters.with_principal_components(
        _load_team_styles(spark, data_dir)
    ).select("team_id", "gender", "pc1", "pc2")

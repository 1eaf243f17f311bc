"""Streaming jobs that process all available files of a source table and return the table they maintain.

Rerunning a job with the same ``output_dir`` resumes it and reads only new files. To run one
continuously, call ``start`` on the corresponding table in :mod:`matchcast.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchcast.runtime import resolve_output_dir
from matchcast.sources.tables import read_table, stream_table
from matchcast.streaming.leaderboard import LiveLeaderboard
from matchcast.streaming.ratings import LiveRatings
from matchcast.streaming.standings import LiveStandings
from matchcast.streaming.updates import LiveUpdates


def stream_standings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain team standings from a stream of game results with late and duplicate records."""
    table = LiveStandings(
        spark, resolve_output_dir(spark, "live-standings", output_dir)
    )
    return table.catch_up(
        stream_table(spark, data_dir, "regular_results", files_per_batch)
    )


def stream_elo(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain Elo ratings from a stream of game results, correcting them when a game arrives out of order."""
    table = LiveRatings(spark, resolve_output_dir(spark, "live-ratings", output_dir))
    return table.catch_up(
        stream_table(spark, data_dir, "regular_results", files_per_batch)
    )


def stream_result_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the latest version of each corrected game from a change stream with duplicate and out-of-order events."""
    table = LiveUpdates(spark, resolve_output_dir(spark, "live-updates", output_dir))
    return table.catch_up(
        stream_table(spark, data_dir, "result_updates", files_per_batch)
    )


def stream_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a daily model leaderboard from a stream of tournament results."""
    forecasts = read_table(spark, data_dir, "game_forecasts")
    table = LiveLeaderboard(
        spark, resolve_output_dir(spark, "live-leaderboard", output_dir), forecasts
    )
    return table.catch_up(
        stream_table(spark, data_dir, "tourney_results", files_per_batch)
    )

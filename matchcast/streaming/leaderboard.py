"""A model leaderboard for every tournament day, refreshed as results come in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchcast.functions import named_exprs
from matchcast.operators.games import with_canonical_matchup
from matchcast.operators.metrics import join_forecasts_to_results
from matchcast.sources.season_folders import SeasonTable
from matchcast.streaming.live_table import LiveTable

SCHEMA = "model_name string, season int, day_num int, games bigint, games_to_date bigint, brier_to_date double, place int"


class LiveLeaderboard(LiveTable):
    """Maintains each model's season-to-date Brier score and rank for each day.

    The state holds one row per model and day, regardless of the number of games. Every micro-batch rebuilds
    the leaderboard from that state, so a late result updates its own day and all subsequent days.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str, forecasts: DataFrame):
        super().__init__(spark, folder)
        self.forecasts = forecasts
        self.leaderboard = SeasonTable(spark, f"{folder}/leaderboard", SCHEMA)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        by_model_day = join_forecasts_to_results(
            self.forecasts, with_canonical_matchup(stream_df)
        ).groupBy("model_name", "season", "day_num")
        return by_model_day.agg(
            *named_exprs(
                games="count(*)", squared_error="sum((pred - label) * (pred - label))"
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        running_window = "PARTITION BY season, model_name ORDER BY day_num"
        rank_window = (
            "PARTITION BY season, day_num ORDER BY round(brier_to_date, 9), model_name"
        )
        cumulative_df = batch_df.selectExpr(
            "*",
            f"sum(games) OVER ({running_window}) AS games_to_date",
            f"sum(squared_error) OVER ({running_window}) / sum(games) OVER ({running_window}) AS brier_to_date",
        )
        self.leaderboard.replace(
            cumulative_df.selectExpr("*", f"row_number() OVER ({rank_window}) AS place")
        )

    def read(self) -> DataFrame:
        return self.leaderboard.read()

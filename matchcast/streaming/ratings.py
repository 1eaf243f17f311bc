"""Live Elo ratings that are recomputed when a game arrives out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchcast.functions import named_exprs
from matchcast.operators.elo import daily_ratings
from matchcast.operators.games import (
    LEAGUE_SEASON_KEYS,
    TEAM_SEASON_KEYS,
    group_by_league_season,
    collect_seasons,
)
from matchcast.operators.skew import join_summary
from matchcast.runtime import materialize
from matchcast.sources.season_folders import BatchArchive, SeasonTable
from matchcast.streaming.live_table import LiveTable

GAMES_SCHEMA = "league_id bigint, season int, day_num int, w_team_id bigint, l_team_id bigint, w_score int, l_score int"
RATINGS_SCHEMA = "league_id bigint, season int, team_id bigint, games bigint, last_day_num int, elo double"
_TEAM_DAY_KEY = [*TEAM_SEASON_KEYS, "last_day_num"]


class LiveRatings(LiveTable):
    """Maintains each team's Elo rating over all games reported so far.

    A late-arriving game changes every subsequent rating in its season, so all games must be retained. They
    are stored in a table rather than in streaming state, where a large league's season would be a single value.
    Daily rating snapshots are also stored in a table, so a micro-batch can recompute each affected league
    season starting from its earliest day with new games.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.games = BatchArchive(spark, f"{folder}/games", GAMES_SCHEMA)
        self.days = SeasonTable(spark, f"{folder}/days", RATINGS_SCHEMA)
        self.ratings = SeasonTable(spark, f"{folder}/ratings", RATINGS_SCHEMA)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.games.add(batch_df, batch_id)
        affected_df = materialize(
            batch_df.groupBy(*LEAGUE_SEASON_KEYS).agg(
                *named_exprs(first_new_day="min(day_num)")
            )
        )
        seasons = collect_seasons(affected_df)
        games, snapshots = (
            join_summary(table.read(seasons), affected_df, LEAGUE_SEASON_KEYS)
            for table in (self.games, self.days)
        )
        prior_ratings = materialize(
            _get_latest_ratings(snapshots.filter("last_day_num < first_new_day"))
        )
        updated_ratings = materialize(
            daily_ratings(
                group_by_league_season(games.filter("day_num >= first_new_day")),
                prior_ratings,
            )
        )
        self.days.upsert(updated_ratings, _TEAM_DAY_KEY)
        self.ratings.upsert(_get_latest_ratings(updated_ratings), TEAM_SEASON_KEYS)

    def read(self) -> DataFrame:
        return self.ratings.read()


def _get_latest_ratings(snapshots: DataFrame) -> DataFrame:
    agg_exprs = named_exprs(
        games="max(games)",
        last_day_num="max(last_day_num)",
        elo="max_by(elo, last_day_num)",
    )
    return snapshots.groupBy(*TEAM_SEASON_KEYS).agg(*agg_exprs)

"""Regular-season team statistics: records, form, efficiency and ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchcast.operators import conferences, elo, games, profiles, records, schedule
from matchcast.operators.games import TEAM_SEASON_KEYS
from matchcast.operators.skew import SizedGroups
from matchcast.sources.tables import read_table, read_tables


def _read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "regular_results")


def _read_league_seasons(spark: SparkSession, data_dir: str) -> SizedGroups:
    return games.group_by_league_season(_read_results(spark, data_dir))


def team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two rows per game, one from each team's perspective."""
    return games.team_games(_read_results(spark, data_dir)).select(
        *["league_id", "gender", "season", "day_num", "team_id", "opponent_id"],
        *["points_for", "points_against", "margin", "win", "venue"],
    )


def season_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's season record, scoring averages and margin standard deviation."""
    stats_df = records.compute_season_stats(_read_results(spark, data_dir))
    return stats_df.select(
        *TEAM_SEASON_KEYS,
        *records.build_record_aggs(),
        "margin_total",
        *records.PER_GAME_EXPRS,
        "margin_std",
    )


def venue_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's games, wins and win rate by venue (home, away and neutral)."""
    count_cols = [
        f"{venue}_{stat}" for venue in records.VENUES for stat in ("games", "wins")
    ]
    rate_cols = [f"{venue}_win_pct" for venue in records.VENUES]
    return records.compute_season_stats(_read_results(spark, data_dir)).select(
        *TEAM_SEASON_KEYS, *count_cols, *rate_cols
    )


def recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's end-of-season win streak and win rate over its last ten games."""
    form_df = schedule.season_form(_read_league_seasons(spark, data_dir))
    return form_df.select(
        *TEAM_SEASON_KEYS, "games", "win_streak", "recent_games", "recent_form"
    )


def adjusted_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute strength of schedule from opponents' pre-game records, plus raw and adjusted efficiency."""
    return schedule.season_form(_read_league_seasons(spark, data_dir)).select(
        *TEAM_SEASON_KEYS,
        "games",
        "sos",
        "off_eff",
        "def_eff",
        "net_eff",
        "adj_off_eff",
        "adj_def_eff",
        "adj_net_eff",
    )


def momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's end-of-season momentum from recent wins and opponent-weighted margins."""
    return schedule.momentum(_read_league_seasons(spark, data_dir))


def game_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ordered arrays per team and season: the last ten results, all margins and all opponent strengths."""
    return schedule.game_logs(_read_league_seasons(spark, data_dir))


def opponents_faced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return game logs of any length in long format: one row per team and game, with the opponent's pre-game win rate."""
    return schedule.opponents_faced(_read_league_seasons(spark, data_dir))


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's end-of-season Elo rating, giving more weight to late games and large margins."""
    return elo.elo_ratings(_read_league_seasons(spark, data_dir)).drop("last_day_num")


def elo_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' pre-game Elo ratings, the expected result and the rating change for each game."""
    return elo.elo_history(_read_league_seasons(spark, data_dir))


def team_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full statistics table used by the models, for every listed team and season of its league."""
    return profiles.team_season_stats(
        _read_league_seasons(spark, data_dir), read_table(spark, data_dir, "teams")
    )


def imputed_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's latest-season profile, imputing league averages for teams with no games."""
    return profiles.imputed_profiles(
        *read_tables(spark, data_dir, "regular_results", "teams")
    )


def team_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's percentile within its league and season for seven statistics."""
    return profiles.team_percentiles(
        _read_league_seasons(spark, data_dir), read_table(spark, data_dir, "teams")
    )


def approx_stat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of team statistics by gender and season."""
    return profiles.approx_stat_quantiles(_read_results(spark, data_dir))


def box_score_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tempo, effective field-goal rate and efficiency per estimated possession from box scores."""
    return records.compute_box_score_efficiency(
        read_table(spark, data_dir, "box_scores")
    )


def conference_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each league's conferences from 0 to 1 based on inter-conference results."""
    return conferences.conference_strength(
        *read_tables(spark, data_dir, "regular_results", "team_conferences")
    )

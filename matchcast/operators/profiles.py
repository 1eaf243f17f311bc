"""Full season statistics and percentiles for all teams in the teams table, including those with no games."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.functions import double, doubles, named_exprs
from matchcast.functions.seeds import MIDDLE_SEED
from matchcast.operators.elo import elo_ratings
from matchcast.operators.elo_fold import INITIAL_RATING
from matchcast.operators.games import (
    LEAGUE_SEASON_KEYS,
    TEAM_SEASON_KEYS,
    filter_to_league_seasons,
)
from matchcast.operators.ordering import running_totals
from matchcast.operators.records import PER_GAME_EXPRS, compute_season_stats
from matchcast.operators.schedule import season_form
from matchcast.operators.skew import SizedGroups
from matchcast.runtime import materialize

SEASON_COLUMNS = [
    *[
        "games",
        "wins",
        "win_streak",
        "win_pct",
        "ppg",
        "opp_ppg",
        "margin_pg",
        "margin_std",
    ],
    *["home_win_pct", "away_win_pct", "neutral_win_pct", "recent_form", "sos"],
    *[
        "off_eff",
        "def_eff",
        "net_eff",
        "adj_off_eff",
        "adj_def_eff",
        "adj_net_eff",
        "elo",
    ],
]

# Fallback values for a team whose league has no games to impute from.
PROFILE_DEFAULTS = {
    "win_pct": 0.5,
    "ppg": 70,
    "opp_ppg": 70,
    "margin_pg": 0,
    "margin_std": 10,
    "neutral_win_pct": 0.5,
}

PERCENTILE_METRICS = [
    "win_pct",
    "ppg",
    "margin_pg",
    "off_eff",
    "def_eff",
    "neutral_win_pct",
    "sos",
]
_PEER_GROUP_KEYS = [*LEAGUE_SEASON_KEYS, "metric"]


def fill_missing_team_seasons(
    stats: DataFrame, results: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return a ``stats`` row for every team in ``teams`` and every season in which its league has results.

    Teams with no games get zeros and the initial Elo rating. Nulls are preserved for teams that played.
    """
    seasons = results.select(*LEAGUE_SEASON_KEYS).distinct()
    # Without the merge hint, Spark broadcasts teams and builds every team-season in the one task holding the seasons.
    team_seasons = teams.select("league_id", "team_id").join(
        seasons.hint("merge"), "league_id"
    )
    stat_columns = [name for name in stats.columns if name not in TEAM_SEASON_KEYS]
    return team_seasons.join(
        stats.selectExpr("*", "true AS played"), TEAM_SEASON_KEYS, "left"
    ).selectExpr(
        *TEAM_SEASON_KEYS,
        *[
            f"if(played, {name}, {double(INITIAL_RATING) if name == 'elo' else 0}) AS {name}"
            for name in stat_columns
        ],
    )


def compute_form_and_ratings(seasons: SizedGroups) -> DataFrame:
    """Compute all statistics for teams that played. The window functions and the Elo fold share one shuffle."""
    ratings = elo_ratings(seasons, also_read=["w_loc"]).drop("games")
    # An inner join would push a filter down into only one branch's scan, preventing exchange reuse.
    return (
        season_form(seasons)
        .join(ratings, TEAM_SEASON_KEYS, "left")
        .select(*TEAM_SEASON_KEYS, *SEASON_COLUMNS)
    )


def team_season_stats(seasons: SizedGroups, teams: DataFrame) -> DataFrame:
    """Compute all statistics per team in ``teams`` and league season from :func:`.games.group_by_league_season`."""
    with seasons.bounded_splits():
        stats = materialize(compute_form_and_ratings(seasons))
    return fill_missing_team_seasons(stats, stats, teams)


def get_latest_seasons(results: DataFrame) -> DataFrame:
    """Return each league's latest season with results, materialized to avoid recomputation."""
    return materialize(
        results.groupBy("league_id").agg(*named_exprs(season="max(season)"))
    )


def filter_to_latest_seasons(rows: DataFrame) -> DataFrame:
    """Filter games or statistics to each league's latest season."""
    return filter_to_league_seasons(rows, get_latest_seasons(rows))


def in_newest_season(results: DataFrame) -> Column:
    """Return a predicate for the latest season across all leagues. It uses a literal so that scans can skip files."""
    return F.col("season") == F.lit(results.agg(F.max("season")).first()[0])


def imputed_profiles(results: DataFrame, teams: DataFrame) -> DataFrame:
    """Return latest-season profiles, imputing teams with no games from the league means over ``teams`` that played."""
    latest_seasons = get_latest_seasons(results)
    stats = compute_season_stats(
        filter_to_league_seasons(results, latest_seasons), ["league_id", "team_id"]
    )
    profiles = teams.select("league_id", "team_id").join(
        stats.select("league_id", "team_id", *PROFILE_DEFAULTS),
        ["league_id", "team_id"],
        "left",
    )
    means = profiles.groupBy("league_id").agg(
        *named_exprs(**{f"mean_{name}": f"avg({name})" for name in PROFILE_DEFAULTS})
    )
    league_stats = means.join(latest_seasons, "league_id", "left")
    by_league = SizedGroups.measure(teams, ["league_id"]).with_rows(profiles)
    return by_league.lookup(league_stats, "left").selectExpr(
        "team_id",
        *LEAGUE_SEASON_KEYS,
        "win_pct IS NULL AS imputed",
        *[
            f"coalesce({name}, mean_{name}, {double(default)}) AS {name}"
            for name, default in PROFILE_DEFAULTS.items()
        ],
        f"{MIDDLE_SEED} AS seed",
    )


def team_percentiles(seasons: SizedGroups, teams: DataFrame) -> DataFrame:
    """Compute the fraction of a league's teams at or below each team per season and metric, inverted for defence.

    Values are rounded to nine decimals so that floating-point summation order cannot break a tie.
    Leagues with very many teams are ranked in slices instead of in a single window partition.
    """
    stats = fill_missing_team_seasons(
        season_form(seasons).select(*TEAM_SEASON_KEYS, *PERCENTILE_METRICS),
        seasons.rows,
        teams,
    )
    unpivoted = stats.unpivot(
        TEAM_SEASON_KEYS, PERCENTILE_METRICS, "metric", "metric_value"
    )
    rounded = unpivoted.selectExpr("*", "round(metric_value, 9) AS level")
    regular, large = (
        SizedGroups.measure(teams, ["league_id"]).with_rows(rounded).split()
    )
    ranked = regular.selectExpr(
        "*",
        f"cume_dist() OVER (PARTITION BY {', '.join(_PEER_GROUP_KEYS)} ORDER BY level) AS share",
    )
    if large is not None:
        ranked = ranked.unionByName(_compute_sliced_percentiles(materialize(large)))
    return ranked.selectExpr(
        *unpivoted.columns, "if(metric = 'def_eff', 1 - share, share) AS percentile"
    )


def _compute_sliced_percentiles(df: DataFrame) -> DataFrame:
    value_counts = df.groupBy(*_PEER_GROUP_KEYS, "level").agg(
        *named_exprs(teams="count(*)")
    )
    running_counts = running_totals(
        value_counts, _PEER_GROUP_KEYS, ["level"], ["teams"]
    )
    percentiles = running_counts.selectExpr(
        *_PEER_GROUP_KEYS, "level", "(teams_before + teams) / teams_total AS share"
    )
    return df.join(percentiles, [*_PEER_GROUP_KEYS, "level"])


def approx_stat_quantiles(
    results: DataFrame,
    percents: Sequence[int] = (10, 25, 50, 75, 90),
    accuracy: int = 1000,
) -> DataFrame:
    """Compute approximate quantiles of the per-game statistics by gender and season, across all leagues.

    Each quantile is an observed value with a rank error of at most ``records / accuracy``. Tasks
    build mergeable sketches, so the few large groups are never sorted.
    """
    stats = compute_season_stats(results, [*TEAM_SEASON_KEYS, "gender"])
    unpivoted = stats.unpivot(
        ["gender", "season"], list(PER_GAME_EXPRS), "metric", "value"
    )
    probabilities = doubles(percent / 100 for percent in percents)
    quantiles = unpivoted.groupBy("gender", "season", "metric").agg(
        *named_exprs(
            records="count(*)",
            cuts=f"percentile_approx(value, {probabilities}, {accuracy})",
        )
    )
    return quantiles.selectExpr("*", "posexplode(cuts) AS (at, cut_value)").selectExpr(
        "gender",
        "season",
        "metric",
        f"array({', '.join(map(str, percents))})[at] AS pct",
        "records",
        "cut_value",
    )

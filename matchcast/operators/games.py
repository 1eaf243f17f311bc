"""Reshape games between winner/loser, one-row-per-team and canonical (lower team id first) layouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.operators.skew import SizedGroups, collect_if_small

LEAGUE_SEASON_KEYS = ["league_id", "season"]
TEAM_SEASON_KEYS = [*LEAGUE_SEASON_KEYS, "team_id"]
PAIR_KEYS = ["team1_id", "team2_id"]
SIDES = ("team1", "team2")

# Games have no id or time of day, so these columns define their sort order within a season.
GAME_ORDER = ["day_num", "w_team_id", "l_team_id", "w_score", "l_score"]
LAST_REGULAR_DAY = 132

_EXPLODE_TEAMS_EXPR = "explode(array(team1_id, team2_id)) AS team_id"


def explode_sides(games: DataFrame) -> DataFrame:
    """Explode each game into one row per team, adding ``win``, ``team_id`` and ``opponent_id``.

    The games are scanned once, and column pruning still applies to the scan.
    """
    return games.selectExpr("*", "explode(array(1, 0)) AS win").selectExpr(
        "*",
        "if(win = 1, w_team_id, l_team_id) AS team_id",
        "if(win = 1, l_team_id, w_team_id) AS opponent_id",
    )


def with_points(sides: DataFrame) -> DataFrame:
    """Add each side's ``points_for``, ``points_against`` and ``margin``."""
    return sides.selectExpr(
        "*",
        "if(win = 1, w_score, l_score) AS points_for",
        "if(win = 1, l_score, w_score) AS points_against",
        "if(win = 1, w_score - l_score, l_score - w_score) AS margin",
    )


def team_games(results: DataFrame) -> DataFrame:
    """Apply :func:`explode_sides` and add points and ``venue``. Location codes other than ``H`` and ``A`` are neutral."""
    return with_points(explode_sides(results)).selectExpr(
        "*",
        "CASE w_loc WHEN 'H' THEN if(win = 1, 'H', 'A') WHEN 'A' THEN if(win = 1, 'A', 'H') ELSE 'N' END AS venue",
    )


def with_canonical_matchup(games: DataFrame) -> DataFrame:
    """Add ``team1_id`` (the lower id), ``team2_id`` and ``label``, which is 1 if team 1 won.

    Ordering by id prevents a team's position from leaking the label to the model.
    """
    return games.selectExpr(
        "*",
        "least(w_team_id, l_team_id) AS team1_id",
        "greatest(w_team_id, l_team_id) AS team2_id",
        "int(w_team_id <= l_team_id) AS label",
    )


def with_is_men(df: DataFrame) -> DataFrame:
    """Add the ``is_men`` feature: 1 if ``gender`` is exactly ``M``, otherwise 0."""
    return df.selectExpr("*", "int(gender <=> 'M') AS is_men")


def group_by_league_season(results: DataFrame) -> SizedGroups:
    """Group results by league and season, the scope within which games are ordered, and flag the large groups."""
    return SizedGroups.measure(results, LEAGUE_SEASON_KEYS)


def collect_seasons(df: DataFrame) -> list[int]:
    """Collect the sorted distinct ``season`` values. Cardinality is low regardless of the number of leagues."""
    return sorted(row.season for row in df.select("season").distinct().collect())


def filter_to_league_seasons(df: DataFrame, reference: DataFrame) -> DataFrame:
    """Filter to the league seasons in ``reference``. Seasons are passed as literals to enable file skipping."""
    league_seasons = reference.select(*LEAGUE_SEASON_KEYS).distinct()
    if (collected := collect_if_small(league_seasons)) is None:
        filtered = group_by_league_season(
            df.filter(F.col("season").isin(collect_seasons(reference)))
        ).lookup(league_seasons, "left_semi")
    else:
        seasons = sorted({row.season for row in collected.collect()})
        filtered = df.filter(F.col("season").isin(seasons)).join(
            F.broadcast(collected), LEAGUE_SEASON_KEYS, "left_semi"
        )
    return filtered.select(*df.columns)


def rename_for_side(
    teams: DataFrame, side: str, shared_keys: Sequence[str] = ()
) -> DataFrame:
    """Prefix all columns except ``shared_keys`` with ``side``, e.g. ``team_id`` to ``team1_id``, ``elo`` to ``team1_elo``."""
    return teams.toDF(
        *[
            name if name in shared_keys else f"{side}_{name.removeprefix('team_')}"
            for name in teams.columns
        ]
    )


def join_sides(
    matchups: DataFrame,
    teams: DataFrame,
    shared_keys: Sequence[str] = (),
    how: str = "left",
    skew_source: DataFrame | None = None,
) -> DataFrame:
    """Join both sides to ``teams``, which has one row per ``shared_keys`` and ``team_id``, salting hot keys.

    If ``matchups`` is expensive to compute, pass its upstream rows as ``skew_source`` to detect hot keys from those.
    ``teams`` is never broadcast, since a few megabytes on disk can hold millions of teams.
    """
    sides = (matchups if skew_source is None else skew_source).selectExpr(
        *shared_keys, _EXPLODE_TEAMS_EXPR
    )
    appearances = SizedGroups.measure(sides, sides.columns)
    for side in SIDES:
        team_groups = SizedGroups(
            matchups,
            [*shared_keys, f"{side}_id"],
            appearances.large,
            appearances.size / len(SIDES),
        )
        matchups = team_groups.lookup(
            rename_for_side(teams, side, shared_keys), how, broadcast=False
        )
    return matchups


def count_team_appearances(matchups: DataFrame) -> DataFrame:
    """Count each team's appearances in ``matchups``, returned in the ``mentions`` column."""
    teams = matchups.selectExpr(_EXPLODE_TEAMS_EXPR)
    return teams.groupBy("team_id").count().toDF("team_id", "mentions")

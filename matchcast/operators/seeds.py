"""Parse tournament seeds, join them to games and aggregate results by seed matchup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.functions import named_exprs
from matchcast.functions.seeds import MIDDLE_SEED, WORST_SEED, seed_line, seed_value
from matchcast.operators.games import (
    LEAGUE_SEASON_KEYS,
    TEAM_SEASON_KEYS,
    with_canonical_matchup,
    join_sides,
    with_is_men,
)


def with_seed_numbers(seeds: DataFrame) -> DataFrame:
    """Add ``seed_value`` and ``seed_line``, parsed from ``seed_code``."""
    return seeds.withColumns(
        {"seed_value": seed_value("seed_code"), "seed_line": seed_line("seed_code")}
    )


def parse_seeds(seeds: DataFrame) -> DataFrame:
    """Deduplicate the seed rows of each team and season, and parse their codes into numbers."""
    return with_seed_numbers(seeds.select(*TEAM_SEASON_KEYS, "seed_code").distinct())


def seed_matchups(
    games: DataFrame, parsed_seeds: DataFrame, scope: Sequence[str] = LEAGUE_SEASON_KEYS
) -> DataFrame:
    """Return labelled games with ``is_men``, both seeds and their difference. Unseeded teams get ``MIDDLE_SEED``.

    ``parsed_seeds`` must have one row per ``scope`` and team.
    """
    seeds = parsed_seeds.selectExpr(*scope, "team_id", "seed_value AS seed")
    matchups = join_sides(with_is_men(with_canonical_matchup(games)), seeds, scope)
    return matchups.fillna(MIDDLE_SEED, ["team1_seed", "team2_seed"]).selectExpr(
        "*", "team1_seed - team2_seed AS seed_diff"
    )


def seed_matrix(games: DataFrame, parsed_seeds: DataFrame) -> DataFrame:
    """Compute games, wins and win rate for each seed line against every seed line it has played."""
    seed_lines = parsed_seeds.selectExpr(
        *TEAM_SEASON_KEYS, f"least(seed_line, {WORST_SEED}) AS line"
    )
    matchups = join_sides(with_canonical_matchup(games), seed_lines, LEAGUE_SEASON_KEYS)
    sides = matchups.fillna(WORST_SEED, ["team1_line", "team2_line"]).select(
        F.expr(
            "stack(2, team1_line, team2_line, label, team2_line, team1_line, 1 - label)"
            " AS (seed_line, opponent_line, win)"
        )
    )
    by_seed_pair = sides.groupBy("seed_line", "opponent_line")
    return by_seed_pair.agg(
        *named_exprs(games="count(*)", wins="sum(win)", win_rate="sum(win) / count(*)")
    )

"""Knockout brackets: slot assignments and each team's exact advancement and title probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from matchcast.functions import named_exprs
from matchcast.functions.matchup_ids import matchup_id
from matchcast.functions.probability import favourite_tier
from matchcast.operators.bracket_odds import ODDS_SCHEMA, slot_odds
from matchcast.operators.games import (
    LEAGUE_SEASON_KEYS,
    PAIR_KEYS,
    TEAM_SEASON_KEYS,
    rename_for_side,
)
from matchcast.operators.submissions import exact_pairs, with_forecast
from matchcast.runtime import materialize, task_count

SLOT_KEYS = [*LEAGUE_SEASON_KEYS, "slot_code"]

# Tournament stages, mapped to the number of wins needed to reach the final.
STAGES = {
    "last_64": 5,
    "last_32": 4,
    "last_16": 3,
    "last_8": 2,
    "last_4": 1,
    "last_2": 0,
}


def resolve_slot_sides(slots_df: DataFrame, seeds_df: DataFrame) -> DataFrame:
    """Resolve both sides of every slot to the winner of a ``feeder`` slot, falling back to a ``team_id`` or null.

    If several teams share a seed code, the lowest team id is used.
    """
    join_keys = [*LEAGUE_SEASON_KEYS, "code"]
    sides_df = slots_df.selectExpr(
        *SLOT_KEYS, "stack(2, 'strong', strong_seed, 'weak', weak_seed) AS (side, code)"
    )
    feeders_df = slots_df.selectExpr(
        *LEAGUE_SEASON_KEYS, "slot_code AS code", "slot_code AS feeder"
    )
    deduped_seeds_df = seeds_df.groupBy(
        *LEAGUE_SEASON_KEYS, *named_exprs(code="seed_code")
    ).agg(*named_exprs(holder="min(team_id)"))
    return (
        sides_df.join(feeders_df, join_keys, "left")
        .join(deduped_seeds_df, join_keys, "left")
        .selectExpr(
            *SLOT_KEYS, "side", "feeder", "if(feeder IS NULL, holder, NULL) AS team_id"
        )
    )


def get_opening_games(
    slots_df: DataFrame,
    seeds_df: DataFrame,
    forecasts_df: DataFrame,
    teams_df: DataFrame,
) -> DataFrame:
    """Return both sides of each slot whose teams are already known, with win probabilities and favourite tiers."""
    matchups_df = (
        resolve_slot_sides(slots_df, seeds_df)
        .filter("team_id IS NOT NULL")
        .groupBy(*SLOT_KEYS)
        .agg(
            *named_exprs(
                strong="max(if(side = 'strong', team_id, NULL))",
                weak="max(if(side = 'weak', team_id, NULL))",
            )
        )
        .dropna()
        .withColumn("matchup_id", matchup_id("season", "strong", "weak"))
    )
    sides_df = with_forecast(matchups_df, forecasts_df).selectExpr(
        *SLOT_KEYS,
        "pred",
        "stack(2, 'strong', strong, weak, 'weak', weak, strong) AS (side, team_id, opponent_id)",
    )
    win_probs_df = sides_df.join(
        teams_df.select("team_id", "team_name"), "team_id", "left"
    ).selectExpr(
        *SLOT_KEYS,
        "side",
        "team_id",
        "team_name",
        "opponent_id",
        "if(team_id < opponent_id, pred, 1 - pred) AS win_prob",
    )
    return win_probs_df.withColumn("tier", favourite_tier("win_prob"))


def advancement_odds(
    slots_df: DataFrame, seeds_df: DataFrame, forecasts_df: DataFrame
) -> DataFrame:
    """Run :func:`compute_odds_from_pairs` on forecasts keyed by matchup id."""
    return compute_odds_from_pairs(slots_df, seeds_df, exact_pairs(forecasts_df))


def compute_odds_from_pairs(
    slots_df: DataFrame, seeds_df: DataFrame, pairs_df: DataFrame
) -> DataFrame:
    """Compute each team's exact probability of reaching and of winning every slot it can reach.

    Each pair's ``pred`` is joined to the bracket of its ``season`` that contains both teams, and the brackets are
    then solved in parallel. A matchup without a forecast defaults to 0.5, and an unopposed side gets a bye.
    """
    sides_df = materialize(resolve_slot_sides(slots_df, seeds_df).drop("side"))
    entrants_df = sides_df.filter("team_id IS NOT NULL").select(
        *LEAGUE_SEASON_KEYS, "team_id"
    )
    matchups_df = (
        pairs_df.join(
            rename_for_side(entrants_df, "team1", LEAGUE_SEASON_KEYS),
            ["season", "team1_id"],
        )
        .join(
            rename_for_side(entrants_df, "team2", LEAGUE_SEASON_KEYS),
            [*LEAGUE_SEASON_KEYS, "team2_id"],
            "left_semi",
        )
        .select(
            *[F.col(name).alias(name) for name in LEAGUE_SEASON_KEYS],
            *PAIR_KEYS,
            "pred",
        )
    )

    def group_by_bracket(df: DataFrame) -> GroupedData:
        return df.repartition(task_count(df.sparkSession), *LEAGUE_SEASON_KEYS).groupBy(
            *LEAGUE_SEASON_KEYS
        )

    return (
        group_by_bracket(sides_df)
        .cogroup(group_by_bracket(matchups_df))
        .applyInArrow(slot_odds, ODDS_SCHEMA)
    )


def compute_title_odds(odds_df: DataFrame, teams_df: DataFrame) -> DataFrame:
    """Pivot :func:`advancement_odds` output into each team's probability of reaching every stage, ranked by title odds.

    Stages that a team skips, because of a bye or a small bracket, get probability 1.
    """
    stage_exprs = {
        stage: f"coalesce(max(if(games_to_final = {games_to_final}, reach_prob, NULL)), 1D)"
        for stage, games_to_final in STAGES.items()
    }
    team_odds_df = odds_df.groupBy(*TEAM_SEASON_KEYS).agg(
        *named_exprs(**stage_exprs, champion="min_by(win_prob, games_to_final)")
    )
    rank_window = (
        "PARTITION BY league_id, season ORDER BY round(champion, 12) DESC, team_id"
    )
    # Take a running minimum so that rounding error cannot make a later stage more likely than an earlier one.
    stage_cols = [*STAGES, "champion"]
    monotonic_exprs = [
        f"least(1D, {', '.join(stage_cols[: i + 1])}) AS {name}"
        for i, name in enumerate(stage_cols)
    ]
    return team_odds_df.join(
        teams_df.select("team_id", "team_name"), "team_id", "left"
    ).selectExpr(
        *TEAM_SEASON_KEYS,
        "team_name",
        *monotonic_exprs,
        f"row_number() OVER ({rank_window}) AS place",
    )

"""Feature sets: seed (4 features), basic (17), advanced (49) and career (19).

Each set is built for labelled tournament games (training) and for all possible pairs (scoring).
Both use the same projection, which prevents training-serving skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.functions import double
from matchcast.functions.probability import elo_probability
from matchcast.functions.seeds import MIDDLE_SEED, WORST_SEED
from matchcast.operators import careers, profiles
from matchcast.operators.games import (
    LEAGUE_SEASON_KEYS,
    PAIR_KEYS,
    SIDES,
    TEAM_SEASON_KEYS,
    with_canonical_matchup,
    filter_to_league_seasons,
    join_sides,
    group_by_league_season,
    with_is_men,
)
from matchcast.operators.pairs import DIVISION_KEYS, generate_league_pairs
from matchcast.operators.records import compute_season_stats
from matchcast.operators.seeds import parse_seeds, seed_matchups
from matchcast.operators.skew import SizedGroups
from matchcast.runtime import materialize

EXAMPLE_KEYS = ["game_id", *LEAGUE_SEASON_KEYS, *PAIR_KEYS, "label"]

SEED_FEATURES = ["is_men", "team1_seed", "team2_seed", "seed_diff"]

BASIC_STATS = [
    "win_pct",
    "ppg",
    "opp_ppg",
    "margin_pg",
    "neutral_win_pct",
    "margin_std",
]
_BASIC_DIFF_STATS = ["seed", "win_pct", "ppg", "opp_ppg"]
BASIC_FEATURES = [
    *[f"{stat}_diff" for stat in _BASIC_DIFF_STATS],
    *[f"{side}_{stat}" for stat in BASIC_STATS for side in SIDES],
    "is_men",
]

# Statistics in the advanced set, mapped to the defaults used to fill nulls.
ADVANCED_DEFAULTS = {
    "seed": WORST_SEED,
    "win_pct": 0.5,
    "ppg": 70,
    "opp_ppg": 70,
    "margin_pg": 0,
    "neutral_win_pct": 0.5,
    "recent_form": 0.5,
    "off_eff": 100,
    "def_eff": 100,
    "net_eff": 0,
    "sos": 0.5,
    "adj_off_eff": 100,
    "adj_def_eff": 100,
    "adj_net_eff": 0,
    "elo": 1500,
}
_ADVANCED_DIFF_STATS = [stat for stat in ADVANCED_DEFAULTS if stat != "neutral_win_pct"]
ADVANCED_FEATURES = [
    *[f"{stat}_diff" for stat in _ADVANCED_DIFF_STATS],
    *[f"{side}_{stat}" for side in SIDES for stat in ADVANCED_DEFAULTS],
    *["elo_x_win_pct", "off_vs_def", "def_vs_off", "elo_prob", "upset_potential"],
]

_CAREER_STATS = [
    *careers.RECORD_COLUMNS,
    *careers.EFFICIENCY_COLUMNS,
    *careers.HISTORY_COLUMNS,
]
CAREER_FEATURES = [f"{stat}_diff" for stat in _CAREER_STATS]

# Feature sets built from regular-season results, tournament games, seeds and teams.
SEASON_FEATURE_SETS = {
    "seed": SEED_FEATURES,
    "basic": BASIC_FEATURES,
    "advanced": [*ADVANCED_FEATURES, "is_men"],
}


def build_season_examples(
    feature_set: str,
    results: DataFrame,
    tourney: DataFrame,
    seeds: DataFrame,
    teams: DataFrame,
) -> DataFrame:
    """Build labelled training examples for one of the ``SEASON_FEATURE_SETS``."""
    _validate_season_feature_set(feature_set)
    if feature_set == "seed":
        return seed_matchups(tourney, parse_seeds(seeds)).select(
            *EXAMPLE_KEYS, *SEED_FEATURES
        )
    return (basic_examples if feature_set == "basic" else advanced_examples)(
        results, tourney, seeds, teams
    )


def build_season_pair_features(
    feature_set: str, results: DataFrame, seeds: DataFrame, teams: DataFrame
) -> DataFrame:
    """Build one of the ``SEASON_FEATURE_SETS`` for every possible pair from the latest season's results and seeds."""
    _validate_season_feature_set(feature_set)
    is_latest_season = profiles.in_newest_season(results)
    results = results.filter(is_latest_season)
    seeds = seeds.filter(is_latest_season)
    if feature_set == "advanced":
        return build_advanced_pair_features(
            teams,
            build_advanced_profiles(group_by_league_season(results), seeds, teams),
        )
    if feature_set == "basic":
        return build_basic_pair_features(results, teams, seeds)
    seed_values = _select_seeds(seeds, "seed_value").drop("season")
    team_features = teams.select(*DIVISION_KEYS, "team_id").join(
        seed_values, ["league_id", "team_id"], "left"
    )
    pairs = generate_league_pairs(
        materialize(team_features.fillna({"seed": MIDDLE_SEED}))
    )
    return _with_stat_diffs(pairs, ["seed"]).select(
        *DIVISION_KEYS, *PAIR_KEYS, *SEED_FEATURES
    )


def basic_examples(
    results: DataFrame, tourney: DataFrame, seeds: DataFrame, teams: DataFrame
) -> DataFrame:
    """Build basic features for tournament games between teams in ``teams``, in seasons with regular-season results."""
    stats = profiles.fill_missing_team_seasons(
        compute_season_stats(results).select(*TEAM_SEASON_KEYS, *BASIC_STATS),
        results,
        teams,
    )
    team_features = stats.join(
        _select_seeds(seeds, "seed_line"), TEAM_SEASON_KEYS, "left"
    ).fillna({"seed": WORST_SEED})
    games = join_sides(
        with_canonical_matchup(tourney), team_features, LEAGUE_SEASON_KEYS, "inner"
    )
    return _with_stat_diffs(games, _BASIC_DIFF_STATS).select(
        *EXAMPLE_KEYS, *BASIC_FEATURES
    )


def build_basic_pair_features(
    results: DataFrame, teams: DataFrame, seeds: DataFrame | None = None
) -> DataFrame:
    """Build basic features for every possible pair from its league's latest season.

    Forecasts are usually due before seeds are announced, so all teams get the same seed
    unless ``seeds`` is given.
    """
    keys = ["league_id", "team_id"]
    latest_seasons = profiles.get_latest_seasons(results)
    stats = compute_season_stats(
        filter_to_league_seasons(results, latest_seasons), keys
    ).select(*keys, *BASIC_STATS)
    team_features = (
        teams.select(*DIVISION_KEYS, "team_id")
        .join(stats, keys, "left")
        .fillna(0.0, BASIC_STATS)
    )
    if seeds is None:
        team_features = team_features.withColumn("seed", F.lit(MIDDLE_SEED))
    else:
        seed_lines = _select_seeds(
            seeds.join(latest_seasons, LEAGUE_SEASON_KEYS, "left_semi"), "seed_line"
        ).drop("season")
        team_features = team_features.join(seed_lines, keys, "left").fillna(
            {"seed": WORST_SEED}
        )
    return _with_stat_diffs(
        generate_league_pairs(materialize(team_features)), _BASIC_DIFF_STATS
    ).select(*DIVISION_KEYS, *PAIR_KEYS, *BASIC_FEATURES)


def build_advanced_profiles(
    seasons: SizedGroups, seeds: DataFrame, teams: DataFrame
) -> DataFrame:
    """Build the statistics and seed per team and season that the advanced features are derived from."""
    stats = profiles.team_season_stats(seasons, teams)
    return stats.join(
        _select_seeds(seeds, "seed_value"), TEAM_SEASON_KEYS, "full"
    ).select(*TEAM_SEASON_KEYS, *ADVANCED_DEFAULTS)


def build_advanced_examples(tourney: DataFrame, team_profiles: DataFrame) -> DataFrame:
    """Build advanced features and ``is_men`` for every tournament game from :func:`build_advanced_profiles` output."""
    games = join_sides(
        with_canonical_matchup(tourney), team_profiles, LEAGUE_SEASON_KEYS
    )
    return _build_advanced_features(games, EXAMPLE_KEYS)


def advanced_examples(
    results: DataFrame, tourney: DataFrame, seeds: DataFrame, teams: DataFrame
) -> DataFrame:
    """Run :func:`build_advanced_examples` from the input tables, skipping seasons without a tournament."""
    team_profiles = build_advanced_profiles(
        group_by_league_season(filter_to_league_seasons(results, tourney)), seeds, teams
    )
    return build_advanced_examples(tourney, materialize(team_profiles))


def build_advanced_pair_features(
    teams: DataFrame,
    season_profiles: DataFrame,
    team_cols: Sequence[str] = (),
    known: DataFrame | None = None,
) -> DataFrame:
    """Build advanced features and ``is_men`` for every possible pair from one season of :func:`build_advanced_profiles`.

    The ``team_cols`` of ``teams`` are passed through for both sides, as are the columns of ``known`` for matching pairs.
    """
    team_features = teams.select(*DIVISION_KEYS, "team_id", *team_cols).join(
        season_profiles.drop("season"), ["league_id", "team_id"], "left"
    )
    passthrough_cols = [f"{side}_{name}" for side in SIDES for name in team_cols]
    passthrough_cols += (
        []
        if known is None
        else [name for name in known.columns if name not in PAIR_KEYS]
    )
    return _build_advanced_features(
        generate_league_pairs(materialize(team_features), known=known),
        [*DIVISION_KEYS, *PAIR_KEYS, *passthrough_cols],
    )


def build_career_examples(career_stats: DataFrame, tourney: DataFrame) -> DataFrame:
    """Build career features for every tournament game, using tournament history from earlier seasons only."""
    team_features = careers.earlier_tournament_history(tourney).join(
        career_stats, "team_id"
    )
    games = join_sides(with_canonical_matchup(tourney), team_features, ["season"])
    return _with_stat_diffs(games.fillna(0), _CAREER_STATS).select(
        "game_id", "season", *PAIR_KEYS, "label", *CAREER_FEATURES
    )


def build_career_pair_features(
    career_stats: DataFrame, tourney: DataFrame, teams: DataFrame
) -> DataFrame:
    """Build career features, with both team names, for every possible pair using the full tournament history."""
    team_features = (
        teams.select(*DIVISION_KEYS, "team_id", "team_name")
        .join(career_stats, "team_id")
        .join(careers.tournament_history(tourney), "team_id", "left")
        .fillna(0)
    )
    pairs = _with_stat_diffs(
        generate_league_pairs(materialize(team_features)), _CAREER_STATS
    )
    return pairs.select(
        "league_id", *PAIR_KEYS, "team1_name", "team2_name", *CAREER_FEATURES
    )


def _validate_season_feature_set(feature_set: str) -> None:
    if feature_set not in SEASON_FEATURE_SETS:
        raise ValueError(
            f"The feature set is {feature_set!r}, but must be one of {list(SEASON_FEATURE_SETS)}"
        )


def _select_seeds(seeds: DataFrame, seed_col: str) -> DataFrame:
    return parse_seeds(seeds).selectExpr(*TEAM_SEASON_KEYS, f"{seed_col} AS seed")


def _with_stat_diffs(matchups: DataFrame, stats: Sequence[str]) -> DataFrame:
    return with_is_men(matchups).selectExpr(
        "*", *[f"double(team1_{stat} - team2_{stat}) AS {stat}_diff" for stat in stats]
    )


def _build_advanced_features(matchups: DataFrame, keys: Sequence[str]) -> DataFrame:
    imputed = matchups.selectExpr(
        *dict.fromkeys([*keys, "gender"]),
        *[
            f"coalesce({side}_{stat}, {double(default)}) AS {side}_{stat}"
            for side in SIDES
            for stat, default in ADVANCED_DEFAULTS.items()
        ],
    )
    interactions = _with_stat_diffs(imputed, _ADVANCED_DIFF_STATS).withColumns(
        {
            "elo_x_win_pct": F.expr("elo_diff * win_pct_diff"),
            "off_vs_def": F.expr("team1_off_eff - team2_def_eff"),
            "def_vs_off": F.expr("team1_def_eff - team2_off_eff"),
            "elo_prob": elo_probability("elo_diff"),
            "upset_potential": F.expr(
                "if(seed_diff > 0, adj_net_eff_diff * seed_diff, 0D)"
            ),
        }
    )
    return interactions.selectExpr(*keys, *ADVANCED_FEATURES, "is_men")

"""Seeds, features and train/test splits for tournament games and possible team pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matchcast.ml.scaling import compute_scaling_stats, standardize
from matchcast.operators import as_of, conferences, features, pairs, seeds, splits
from matchcast.operators.features import SEED_FEATURES
from matchcast.operators.games import (
    PAIR_KEYS,
    with_canonical_matchup,
    group_by_league_season,
    with_is_men,
)
from matchcast.operators.profiles import in_newest_season
from matchcast.runtime import resolve_output_dir
from matchcast.sources import sinks
from matchcast.sources.tables import read_table, read_tables

FEATURE_TABLES = ("regular_results", "tourney_results", "tourney_seeds", "teams")


def labelled_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tournament games with the lower id as team 1, the outcome as the label and a numeric gender flag."""
    games = with_is_men(
        with_canonical_matchup(read_table(spark, data_dir, "tourney_results"))
    )
    return games.select(*features.EXAMPLE_KEYS, "is_men")


def parse_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse tournament seed codes into numbers, with and without the play-in adjustment."""
    return seeds.parse_seeds(read_table(spark, data_dir, "tourney_seeds"))


def seed_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tournament games with the lower id as team 1, the outcome as the label and both seeds."""
    matchups = seeds.seed_matchups(
        read_table(spark, data_dir, "tourney_results"), parse_seeds(spark, data_dir)
    )
    return matchups.select(*features.EXAMPLE_KEYS, *SEED_FEATURES)


def seed_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute games, wins and win rate for each seed line against every seed line it has played."""
    return seeds.seed_matrix(
        read_table(spark, data_dir, "tourney_results"), parse_seeds(spark, data_dir)
    )


def basic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main training table: 17 features and a label per tournament game with both teams in ``teams``."""
    return features.basic_examples(*read_tables(spark, data_dir, *FEATURE_TABLES))


def basic_pair_features(
    spark: SparkSession, data_dir: str, year: int = pairs.FORECAST_YEAR
) -> DataFrame:
    """Build the scoring input: the 17 basic features for every possible pair, from its league's latest season."""
    matchups = features.build_basic_pair_features(
        *read_tables(spark, data_dir, "regular_results", "teams")
    )
    return pairs.with_matchup_id(matchups, year).select(
        "league_id", *PAIR_KEYS, "matchup_id", *features.BASIC_FEATURES
    )


def advanced_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the advanced training table: 49 rating, form, efficiency and interaction features per tournament game."""
    return features.advanced_examples(
        *read_tables(spark, data_dir, *FEATURE_TABLES)
    ).drop("is_men")


def head_to_head(
    spark: SparkSession, data_dir: str, chronological: bool = False
) -> DataFrame:
    """Compute the head-to-head history of every possible pair, with neutral defaults for pairs that never played."""
    results, teams = read_tables(spark, data_dir, "regular_results", "teams")
    return pairs.with_head_to_head(
        pairs.generate_league_pairs(teams).select("league_id", *PAIR_KEYS),
        results,
        chronological,
    )


def conference_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the same-conference flag and conference comparison features for every possible pair."""
    teams = conferences.with_conference(
        *read_tables(spark, data_dir, "teams", "regular_results", "team_conferences")
    )
    pair_features = conferences.compare_conferences(pairs.generate_league_pairs(teams))
    return pair_features.select(
        "league_id", *PAIR_KEYS, *conferences.CONFERENCE_FEATURES
    )


def asof_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time head-to-head and conference features from data before each tournament game, avoiding leakage."""
    tables = read_tables(
        spark, data_dir, "tourney_results", "regular_results", "team_conferences"
    )
    return as_of.history_examples(*tables).select(
        *features.EXAMPLE_KEYS, *as_of.HISTORY_FEATURES
    )


def scoring_features(
    spark: SparkSession, data_dir: str, year: int = pairs.FORECAST_YEAR
) -> DataFrame:
    """Build the advanced, conference and head-to-head features for every possible pair."""
    results, tourney_seeds, teams, team_conferences = read_tables(
        spark, data_dir, "regular_results", "tourney_seeds", "teams", "team_conferences"
    )
    is_latest = in_newest_season(results)
    profiles = features.build_advanced_profiles(
        group_by_league_season(results.filter(is_latest)),
        tourney_seeds.filter(is_latest),
        teams,
    )
    enriched_teams = conferences.with_conference(teams, results, team_conferences)
    histories = pairs.compute_head_to_head(results)
    matchups = features.build_advanced_pair_features(
        enriched_teams, profiles, list(conferences.UNKNOWN_CONFERENCE), histories
    )
    pair_features = pairs.with_matchup_id(
        conferences.compare_conferences(matchups), year
    ).fillna(pairs.HEAD_TO_HEAD_DEFAULTS)
    feature_columns = [
        *features.ADVANCED_FEATURES,
        *conferences.CONFERENCE_FEATURES,
        *pairs.HEAD_TO_HEAD_DEFAULTS,
    ]
    return pair_features.select(
        "league_id", *PAIR_KEYS, "matchup_id", "is_men", *feature_columns
    )


def scaled_season_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_seasons: Sequence[int] = splits.HOLDOUT_SEASONS,
) -> DataFrame:
    """Split the seed features by season and standardize them per segment, fitting on the training rows only.

    Each segment's means and scales are written to ``scalers`` for later scoring.
    """
    examples = splits.with_split(
        seed_matchups(spark, data_dir), splits.in_seasons(holdout_seasons)
    ).selectExpr(
        "*", "explode(array('all', if(is_men = 1, 'men', 'women'))) AS segment"
    )
    scalers = sinks.write_parquet(
        compute_scaling_stats(
            examples.filter("split = 'train'"), SEED_FEATURES, ["segment"]
        ),
        f"{resolve_output_dir(spark, 'season-split', output_dir)}/scalers",
    )
    return standardize(examples, scalers, SEED_FEATURES, ["segment"]).selectExpr(
        *["segment", "game_id", "split", "label"],
        "if(segment = 'all', z_is_men, NULL) AS z_is_men",
        *["z_team1_seed", "z_team2_seed", "z_seed_diff"],
    )


def random_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = 0.2,
    seed: int = splits.RANDOM_SEED,
) -> DataFrame:
    """Assign labelled games to a reproducible random train/test split."""
    assigned = splits.with_split(
        labelled_games(spark, data_dir), splits.in_random_sample(test_share, seed)
    )
    return assigned.select("game_id", "season", "label", "split")


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    folds: int = splits.FOLDS,
    seed: int = splits.RANDOM_SEED,
) -> DataFrame:
    """Assign labelled games to reproducible random cross-validation folds, stratified by label."""
    return splits.with_folds(
        labelled_games(spark, data_dir).select("game_id", "label"), folds, seed
    )

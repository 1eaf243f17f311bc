"""Validate matchup forecasts and publish them as files, tables and bracket odds.

Forecasts are read from the ``submissions`` table by default. Jobs that accept ``forecast_files`` can read
``ID,Pred`` files instead, such as the output of a forecasting job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.functions.probability import DEFAULT_PROBABILITY
from matchcast.operators import brackets, submissions
from matchcast.operators.games import PAIR_KEYS
from matchcast.operators.pairs import (
    DIVISION_KEYS,
    FORECAST_YEAR,
    generate_league_pairs,
    with_matchup_id,
)
from matchcast.runtime import materialize, resolve_output_dir
from matchcast.sources import sinks
from matchcast.sources.tables import read_submissions, read_table, read_tables


def _load_current_forecasts(
    spark: SparkSession, data_dir: str, forecast_files: str | None
) -> DataFrame:
    return submissions.current_forecasts(
        read_submissions(spark, data_dir, forecast_files)
    )


def submission_template(
    spark: SparkSession, data_dir: str, year: int = FORECAST_YEAR
) -> DataFrame:
    """Generate every possible matchup within each league, with its ID and the default probability."""
    pairs_df = generate_league_pairs(read_table(spark, data_dir, "teams")).select(
        *DIVISION_KEYS, *PAIR_KEYS
    )
    return with_matchup_id(pairs_df, year).withColumn(
        "pred", F.lit(DEFAULT_PROBABILITY)
    )


def parse_matchup_ids(
    spark: SparkSession, data_dir: str, forecast_files: str | None = None
) -> DataFrame:
    """Parse submitted matchup IDs into season and teams, flagging malformed IDs."""
    return submissions.parse_ids(read_submissions(spark, data_dir, forecast_files))


def submission_teams(
    spark: SparkSession, data_dir: str, forecast_files: str | None = None
) -> DataFrame:
    """Return the distinct teams referenced by submitted matchup IDs and whether each exists in ``teams``."""
    submissions_df = read_submissions(spark, data_dir, forecast_files)
    return submissions.named_teams(submissions_df, read_table(spark, data_dir, "teams"))


def validate_submission(
    spark: SparkSession,
    data_dir: str,
    year: int = FORECAST_YEAR,
    forecast_files: str | None = None,
) -> DataFrame:
    """Report per league whether the submissions contain a valid probability for every required pair."""
    submissions_df = read_submissions(spark, data_dir, forecast_files)
    return submissions.coverage(
        read_table(spark, data_dir, "teams"), submissions_df, year
    )


def write_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = FORECAST_YEAR,
    forecast_files: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write the final ``ID,Pred`` files, per gender and combined, with one row for each possible pair.

    Output is written to ``submission_by_gender`` and ``submission``. Set ``single_file`` to write the latter as one file.
    """
    teams_df = read_table(spark, data_dir, "teams")
    forecasts_df = submissions.pair_forecasts(
        teams_df, _load_current_forecasts(spark, data_dir, forecast_files), year
    )
    output_path = resolve_output_dir(spark, "submission", output_dir)
    written_df = sinks.write_forecasts_by_gender(
        forecasts_df, f"{output_path}/submission_by_gender"
    )
    sinks.write_forecasts(written_df, f"{output_path}/submission", single_file)
    return written_df


def named_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forecast_files: str | None = None,
) -> DataFrame:
    """Write forecasts with both team names and win probabilities to ``named_predictions``, most confident first."""
    teams_df = read_table(spark, data_dir, "teams")
    predictions_df = materialize(
        submissions.named_predictions(
            _load_current_forecasts(spark, data_dir, forecast_files), teams_df
        )
    )
    output_path = resolve_output_dir(spark, "predictions", output_dir)
    sinks.write_csv(
        predictions_df.orderBy("season", "place"), f"{output_path}/named_predictions"
    )
    return predictions_df


def probability_matrix(
    spark: SparkSession,
    data_dir: str,
    year: int = FORECAST_YEAR,
    forecast_files: str | None = None,
) -> DataFrame:
    """Build each league's pairwise win probability matrix in long format, with teams indexed in name order."""
    teams_df = read_table(spark, data_dir, "teams")
    return submissions.probability_matrix(
        teams_df, _load_current_forecasts(spark, data_dir, forecast_files), year
    )


def team_outlook(
    spark: SparkSession,
    data_dir: str,
    year: int = FORECAST_YEAR,
    forecast_files: str | None = None,
) -> DataFrame:
    """Return each team's opponents from hardest to easiest, with the mean and histogram of its win probabilities."""
    teams_df = read_table(spark, data_dir, "teams")
    return submissions.team_outlook(
        teams_df, _load_current_forecasts(spark, data_dir, forecast_files), year
    )


def score_submission(
    spark: SparkSession, data_dir: str, forecast_files: str | None = None
) -> DataFrame:
    """Compute the forecasts' Brier score per season against actual tournament results."""
    tourney_df = read_table(spark, data_dir, "tourney_results")
    return submissions.score_by_season(
        tourney_df, _load_current_forecasts(spark, data_dir, forecast_files)
    )


def bracket_edges(
    spark: SparkSession, data_dir: str, forecast_files: str | None = None
) -> DataFrame:
    """Return each bracket's opening matchups, with each team's win probability and favourite tier."""
    slots_df, seeds_df, teams_df = read_tables(
        spark, data_dir, "tourney_slots", "tourney_seeds", "teams"
    )
    return brackets.get_opening_games(
        slots_df,
        seeds_df,
        _load_current_forecasts(spark, data_dir, forecast_files),
        teams_df,
    )


def advancement_odds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forecast_files: str | None = None,
) -> DataFrame:
    """Write each team's exact probabilities of reaching and winning each bracket slot to ``advancement_odds``."""
    odds_df = _compute_advancement_odds(spark, data_dir, forecast_files).drop(
        "games_to_final"
    )
    return sinks.write_csv(
        odds_df, f"{resolve_output_dir(spark, 'odds', output_dir)}/advancement_odds"
    )


def title_odds(
    spark: SparkSession, data_dir: str, forecast_files: str | None = None
) -> DataFrame:
    """Return each tournament's team names and probabilities from the round of 64 to the title, favourite first."""
    return brackets.compute_title_odds(
        _compute_advancement_odds(spark, data_dir, forecast_files),
        read_table(spark, data_dir, "teams"),
    )


def _compute_advancement_odds(
    spark: SparkSession, data_dir: str, forecast_files: str | None
) -> DataFrame:
    slots_df, seeds_df = read_tables(spark, data_dir, "tourney_slots", "tourney_seeds")
    return brackets.advancement_odds(
        slots_df, seeds_df, _load_current_forecasts(spark, data_dir, forecast_files)
    )

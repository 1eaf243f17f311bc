"""Tests that task size is bounded by row count, regardless of table compression ratio."""

import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from matchcast.cli import discover_jobs
from matchcast.operators import elo_fold
from matchcast.operators.games import group_by_league_season
from matchcast.operators.profiles import fill_missing_team_seasons
from matchcast.operators.skew import LARGE_GROUP_SETTING

JOBS = discover_jobs()


def get_season_partition_count(df, capsys) -> int:
    df.explain()
    return int(
        re.search(
            r"hashpartitioning\(league_id#\w+, season#\w+, (\d+)\), REPART",
            capsys.readouterr().out,
        )[1]
    )


@pytest.mark.parametrize(
    "name", ["momentum", "game_logs", "team_percentiles", "elo_history"]
)
def test_season_partition_count_scales_with_game_count(
    spark, small_dir, configure, capsys, name
):
    num_games = spark.read.parquet(f"{small_dir}/regular_results.parquet").count()
    configure(
        {
            "spark.matchcast.taskRows": str(num_games // 40),
            LARGE_GROUP_SETTING: str(num_games),
        }
    )
    assert (
        30 < get_season_partition_count(JOBS[name](spark, str(small_dir)), capsys) < 50
    )


@pytest.mark.parametrize(
    "name", ["conference_strength", "seed_matchups", "seed_matrix"]
)
def test_team_tables_are_not_broadcast(spark, small_dir, capsys, name):
    result_df = JOBS[name](spark, str(small_dir))
    assert result_df.collect()
    result_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_matchups_are_not_shuffled_after_feature_joins(
    spark, small_dir, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    JOBS["scoring_features"](spark, str(small_dir)).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert shuffle_inputs and not any(
        "team1_elo" in columns and "team2_elo" in columns for columns in shuffle_inputs
    )


def test_pregame_elo_ratings_use_bounded_memory():
    def generate_batches():
        for game_ids in np.arange(300_000).reshape(30, -1):
            team_cols = {"w_team_id": game_ids % 400, "l_team_id": 400 + game_ids % 401}
            date_cols = {
                "season": game_ids // 10_000,
                "day_num": game_ids % 10_000 // 100,
            }
            yield pa.record_batch(
                {**date_cols, **team_cols, "stake": np.full(len(game_ids), 20.0)}
            )

    tracemalloc.start()
    try:
        num_games = sum(
            map(len, elo_fold.compute_pregame_ratings(generate_batches(), ["season"]))
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert num_games == 300_000 and peak_bytes < 40e6


def test_fill_missing_team_seasons_does_not_broadcast(spark, capsys):
    teams = spark.range(40).selectExpr("id % 4 AS league_id", "id AS team_id")
    stats = teams.selectExpr(
        "*", "explode(array(2024, 2025)) AS season", "1D AS elo"
    ).hint("merge")
    results = spark.range(8).selectExpr(
        "id % 4 AS league_id", "int(2024 + id DIV 4) AS season"
    )
    team_seasons = fill_missing_team_seasons(stats, results, teams)
    assert len(team_seasons.collect()) == 80
    team_seasons.explain()
    assert "Broadcast" not in capsys.readouterr().out

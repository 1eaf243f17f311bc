"""Test that skew handling for groups too large for one task gives the same results as the default code paths."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from matchcast.cli import discover_jobs
from matchcast.operators import elo_fold
from matchcast.operators.games import PAIR_KEYS, group_by_league_season
from matchcast.operators.ordering import running_totals
from matchcast.operators.pairs import generate_league_pairs
from matchcast.operators.skew import LARGE_GROUP_SETTING, SizedGroups
from matchcast.sources.tables import read_table
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.tables import frame, to_pandas, write_tables

JOBS = discover_jobs()

# One query per skew-handling code path, with a size threshold that leaves some groups above it and some below.
SPLIT_QUERIES = {
    **dict.fromkeys(
        ["team_season_stats", "momentum", "game_logs", "opponents_faced"], 110
    ),
    **dict.fromkeys(["seed_matchups", "basic_features", "imputed_profiles"], 2),
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_distributes_hot_keys_across_partitions(
    spark, configure, many_partitions, how
):
    configure(
        {LARGE_GROUP_SETTING: "500", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    skewed_df = spark.range(0, 9000, 1, 16).selectExpr(
        "if(id % 3 < 2, id % 3, id) AS key"
    )
    lookup_df = spark.range(0, 9000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = SizedGroups.measure(skewed_df, ["key"]).lookup(lookup_df, how)
    assert_same_rows(
        joined_df.toArrow(), skewed_df.join(lookup_df, "key", how).toArrow()
    )
    hot_key_rows = to_pandas(
        joined_df.withColumn("task", F.spark_partition_id())
    ).query("key < 2")
    assert hot_key_rows.groupby("key").task.nunique().min() >= 3


def test_sampling_detects_large_groups(spark, configure):
    configure({LARGE_GROUP_SETTING: "10000"})
    df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, -1, if(id % 7 = 0, -2, id DIV 900)) AS key"
    )
    groups = SizedGroups.measure(df, ["key"])
    assert groups.large == pytest.approx({(-1,): 100_000, (-2,): 28_571}, rel=0.15)
    assert [split_df.count() for split_df in groups.split(above=50_000)] == [
        200_000,
        100_000,
    ]


def test_running_totals_match_window_functions(spark, many_partitions):
    df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 20, id % 50) AS key", "id % 7 AS amount"
    )
    window = Window.partitionBy("key").orderBy(F.desc("id"))
    expected_df = df.select(
        "*",
        (F.sum("amount").over(window) - F.col("amount")).alias("amount_before"),
        F.sum("amount").over(Window.partitionBy("key")).alias("amount_total"),
    )
    assert_same_rows(
        running_totals(df, ["key"], [F.desc("id")], ["amount"]).toArrow(),
        expected_df.toArrow(),
    )


def test_running_totals_distribute_one_group_across_partitions(spark, many_partitions):
    df = spark.range(8000).selectExpr("id", "1 AS key", "1 AS amount")
    totals_df = running_totals(df, ["key"], ["id"], ["amount"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert to_pandas(totals_df).task.value_counts().max() < 8000 / 4


@pytest.mark.parametrize("name", ["elo_ratings", "elo_history"])
@pytest.mark.parametrize("block_games, wave_games", [(7, 16), (500, 2)])
def test_elo_across_arrow_batches(
    spark, awkward_dir, configure, monkeypatch, name, block_games, wave_games
):
    monkeypatch.setattr(elo_fold, "BLOCK_GAMES", block_games)
    monkeypatch.setattr(elo_fold, "MIN_WAVE_GAMES", wave_games)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    assert_matches_sql(JOBS[name](spark, str(awkward_dir)), name, awkward_dir)


def test_elo_updates_are_sequential_only_for_a_skewed_team(monkeypatch):
    rng = random.Random(1)
    days = [(day, rng.sample(range(1, 2001), 2000)) for day in range(5)]
    rows = [
        (day, teams[i] if i % 20 else 0, teams[-i - 1])
        for day, teams in days
        for i in range(1000)
    ]
    columns = dict(zip(["day_num", "w_team_id", "l_team_id"], zip(*sorted(rows))))
    games = pa.record_batch(
        {"season": [1] * len(rows), "stake": [30.0] * len(rows), **columns}
    )
    update_ratings = elo_fold._play_in_turn
    sequential_games = []
    monkeypatch.setattr(
        elo_fold,
        "_play_in_turn",
        lambda *arrays: sequential_games.extend(arrays[-1]) or update_ratings(*arrays),
    )
    vectorised_ratings = list(elo_fold.compute_final_ratings([games], ["season"]))
    assert len(sequential_games) <= len(rows) / 20
    monkeypatch.setattr(elo_fold, "MIN_WAVE_GAMES", len(rows))
    assert (
        list(elo_fold.compute_final_ratings([games], ["season"])) == vectorised_ratings
    )


def test_large_league_pairs_are_distributed_across_partitions(spark):
    teams_df = frame(spark, "teams", [(team, None, 1, "M") for team in range(400)])
    pairs = to_pandas(
        generate_league_pairs(teams_df).select(
            *PAIR_KEYS, F.spark_partition_id().alias("task")
        ),
        *PAIR_KEYS,
    )
    assert list(pairs.index) == list(combinations(range(400), 2))
    assert pairs.task.value_counts().max() < len(pairs) / 3

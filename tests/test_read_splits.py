"""Tests that the number of games per input split is bounded, regardless of file compression ratio."""

from matchcast.operators import profiles, skew
from matchcast.operators.games import group_by_league_season

MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


def test_large_input_is_read_with_more_partitions_than_cores(
    spark, small_dir, configure, monkeypatch
):
    path = f"{small_dir}/regular_results.parquet"
    cores = spark.sparkContext.defaultParallelism
    games = spark.read.parquet(path)
    teams = spark.read.parquet(f"{small_dir}/teams.parquet")
    expected = profiles.team_season_stats(group_by_league_season(games), teams).count()
    num_games = games.count()
    original_materialize = profiles.materialize
    partition_counts = []
    configure(
        {
            skew.TASK_ROWS_SETTING: str(num_games // (15 * cores)),
            skew.LARGE_GROUP_SETTING: str(num_games),
        }
    )
    configure({"spark.sql.files.openCostInBytes": "1"})

    def record_partition_count(df):
        partition_counts.append(spark.read.parquet(path).rdd.getNumPartitions())
        return original_materialize(df)

    monkeypatch.setattr(profiles, "materialize", record_partition_count)
    assert (
        profiles.team_season_stats(group_by_league_season(games), teams).count()
        == expected
    )
    assert (
        partition_counts[0] >= 2 * cores
        and spark.conf.get(MIN_PARTITIONS_SETTING, None) is None
    )

"""Scalability checks on physical plans: scans, shuffles, join strategies and column pruning."""

import re

import pytest

from matchcast.cli import discover_jobs
from matchcast.operators import features
from matchcast.operators.games import group_by_league_season
from matchcast.operators.profiles import compute_form_and_ratings
from matchcast.sources.tables import read_table

JOBS = discover_jobs()


@pytest.fixture
def plan_of(spark, small_dir, capsys, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )

    def explain(job_name: str) -> str:
        JOBS[job_name](spark, str(small_dir)).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name, shuffles",
    [
        *[
            (name, 0)
            for name in (
                "team_games",
                "labelled_games",
                "random_split",
                "parse_matchup_ids",
            )
        ],
        *[
            (name, 1)
            for name in (
                "recent_form",
                "adjusted_efficiency",
                "momentum",
                "game_logs",
                "opponents_faced",
            )
        ],
        *[(name, 1) for name in ("elo_ratings", "elo_history", "blend_and_sharpen")],
    ],
)
def test_plan_has_one_scan_and_expected_shuffle_count(plan_of, name, shuffles):
    plan = plan_of(name)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)


@pytest.mark.parametrize(
    "name",
    [
        "team_percentiles",
        "basic_features",
        "head_to_head",
        "probability_matrix",
        "bracket_edges",
    ],
)
def test_plan_uses_equi_joins_and_no_python_udfs(plan_of, name):
    assert not re.findall(
        "Cartesian|NestedLoop|SinglePartition|Broadcast|EvalPython|InArrow",
        plan_of(name),
    )


def test_scan_prunes_unused_columns(plan_of):
    schema = re.search(r"ReadSchema: struct<(.*)>", plan_of("season_record"))[1]
    assert re.findall(r"(\w+):", schema) == [
        "league_id",
        "season",
        "w_team_id",
        "w_score",
        "l_team_id",
        "l_score",
    ]


def test_form_and_ratings_share_one_scan_and_shuffle(spark, small_dir, capsys):
    stats_df = compute_form_and_ratings(
        group_by_league_season(read_table(spark, str(small_dir), "regular_results"))
    )
    stats_df.collect()
    stats_df.explain()
    final_plan = capsys.readouterr().out.split("Initial Plan")[0]
    assert (final_plan.count("FileScan"), final_plan.count("ReusedExchange")) == (1, 1)

"""Test each formula against hand-calculated results on small inputs."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from matchcast.functions import probability
from matchcast.functions.matchup_ids import matchup_id, parse_matchup_id
from matchcast.functions.seeds import seed_line, seed_value
from matchcast.operators import features, metrics, pairs, profiles
from matchcast.operators.games import PAIR_KEYS, group_by_league_season
from tests.tables import frame, make_game, to_pandas

SEASON_GAMES = [
    make_game(10, 1101, 80, 1102, 70, "H"),
    make_game(20, 1103, 65, 1104, 64, "N"),
    make_game(30, 1101, 75, 1103, 72, "A"),
    make_game(40, 1102, 90, 1104, 60, "H"),
    make_game(50, 1102, 68, 1101, 66, "N"),
    make_game(60, 1103, 71, 1102, 70, "H"),
]


def near(values):
    return pytest.approx(values, abs=1e-6)


@pytest.fixture(scope="module")
def results(spark):
    return frame(spark, "regular_results", SEASON_GAMES)


@pytest.fixture(scope="module")
def teams(spark):
    return frame(
        spark,
        "teams",
        [(team_id, None, 900, "M") for team_id in (1103, 1101, 1105, 1102, 1104)],
    )


def evaluate_expression(spark, expression_fn, data_type, values):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression_fn("value")).collect()]


def test_season_statistics(results, teams):
    stats = to_pandas(
        profiles.team_season_stats(group_by_league_season(results), teams), "team_id"
    )
    assert list(stats.games) == [3, 4, 3, 2, 0]
    assert list(stats.wins) == [2, 2, 2, 0, 0]
    assert list(stats.win_streak) == [0, 0, 1, 0, 0]
    assert list(stats.margin_std) == near([4.921608, 14.956186, 1.885618, 14.5, 0])
    assert list(stats.off_eff) == near(
        [210.476190, 212.857143, 198.095238, 177.142857, 0]
    )
    assert list(stats.sos) == near([0.666667, 0.5, 0.722222, 0.25, 0])
    assert list(stats.adj_def_eff) == near([150, 197.857143, 137.802198, 442.857143, 0])
    assert list(stats.elo) == near(
        [1516.272533, 1507.295867, 1501.629519, 1474.802081, 1500]
    )


def test_head_to_head(results, teams):
    history = to_pandas(
        pairs.with_head_to_head(
            pairs.generate_league_pairs(teams).select(*PAIR_KEYS), results
        ),
        *PAIR_KEYS,
    )
    assert len(history) == 10
    assert list(history.loc[(1101, 1102), :]) == [2, 0.5, 4, 82, -1]
    assert list(history.loc[(1101, 1104), :]) == [0, 0.5, 0, 999, 0]


@pytest.mark.parametrize(
    "chronological, last_meeting", [(False, (82, -1)), (True, (135, 1))]
)
def test_rematch_on_an_earlier_day_of_a_later_season(
    spark, chronological, last_meeting
):
    games_df = frame(
        spark,
        "regular_results",
        [*SEASON_GAMES, make_game(-3, 1101, 60, 1102, 50, season=2025)],
    )
    pair_df = spark.createDataFrame([(1101, 1102)], PAIR_KEYS)
    history = pairs.with_head_to_head(pair_df, games_df, chronological).first()
    assert (history.h2h_day_gap, history.h2h_last_winner) == last_meeting


def test_pair_features_use_latest_season_seeds(spark, results, teams):
    seed_rows = [
        (900, 2024, "W01", 1101),
        (900, 2024, "X11a", 1102),
        (900, 2023, "W02", 1103),
    ]
    seeds_df = frame(spark, "tourney_seeds", seed_rows)
    seed_diffs = to_pandas(
        features.build_basic_pair_features(results, teams, seeds_df), *PAIR_KEYS
    ).seed_diff
    assert (seed_diffs[1101, 1102], seed_diffs[1101, 1103], seed_diffs[1103, 1104]) == (
        -10,
        -15,
        0,
    )


def test_seed_codes(spark):
    codes = ["W01", "X16a", "Y11b", "Y02 (2)", None, "none"]
    assert evaluate_expression(spark, seed_value, "string", codes) == [
        1,
        15.75,
        10.5,
        2,
        16,
        16,
    ]
    assert evaluate_expression(spark, seed_line, "string", codes) == [
        1,
        16,
        11,
        22,
        16,
        16,
    ]


def test_matchup_ids(spark):
    matchup_ids = evaluate_expression(
        spark,
        lambda team_col: matchup_id(F.lit(2025), team_col, F.lit(10)),
        "int",
        [9, 11],
    )
    assert matchup_ids == ["2025_9_10", "2025_10_11"]
    assert evaluate_expression(
        spark, parse_matchup_id, "string", ["2025_9_010", "2025_9"]
    ) == [(2025, 9, 10), None]
    with pytest.raises(SparkRuntimeException, match="Malformed matchup id: 2025_9"):
        evaluate_expression(
            spark,
            lambda id_col: parse_matchup_id(id_col, strict=True),
            "string",
            ["2025_9"],
        )


def test_probability_functions(spark):
    probs = [0.0, 0.2, 0.5, 0.8, 1.0]
    assert evaluate_expression(spark, probability.sharpen, "double", probs) == near(
        [0, 0.111111, 0.5, 0.888889, 1]
    )
    assert evaluate_expression(spark, probability.predicted_class, "double", probs) == [
        0,
        0,
        0,
        1,
        1,
    ]
    assert evaluate_expression(
        spark, probability.class_probabilities, "double", [0.25]
    ) == [[0.75, 0.25]]
    assert evaluate_expression(
        spark, probability.elo_probability, "double", [0.0, 400.0]
    ) == near([0.5, 10 / 11])
    assert evaluate_expression(
        spark, probability.favourite_tier, "double", [1 - 0.7, 0.6, 0.71]
    ) == [
        "strong_underdog",
        "toss_up",
        "strong_favourite",
    ]


def test_metrics(spark):
    scored_df = spark.createDataFrame(
        [(0.1, 0), (0.3, 0), (0.3, 1), (0.5, 1), (0.75, 0), (0.9, 1)], ["pred", "label"]
    )
    assert metrics.evaluate(scored_df, [], metrics.METRICS).first().asDict() == near(
        {
            "games": 6,
            "accuracy": 0.5,
            "brier": 0.235417,
            "log_loss": 0.641802,
            "auc": 0.722222,
        }
    )
    with pytest.raises(ValueError, match="Unknown metrics"):
        metrics.evaluate(scored_df, [], ["luck"])

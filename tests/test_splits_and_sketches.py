"""Tests that random splits are balanced and reproducible, and approximations stay within their error bounds."""

import math

import numpy as np
import pytest

from matchcast.operators import metrics, splits
from matchcast.operators.games import TEAM_SEASON_KEYS
from matchcast.operators.records import compute_season_stats
from matchcast.plans import matchups, seasons
from matchcast.sources.tables import read_table
from tests.tables import stored, to_pandas


def test_random_split_holds_out_20_percent_per_season_and_label(spark, medium_dir):
    games = to_pandas(matchups.random_split(spark, str(medium_dir)), "game_id")
    assert len(games) == len(stored(medium_dir, "tourney_results"))
    for _, group in [(None, games), *games.groupby("season"), *games.groupby("label")]:
        assert abs((group.split == "test").sum() - 0.2 * len(group)) <= 2 * math.sqrt(
            len(group)
        )
    assert not games.equals(
        to_pandas(matchups.random_split(spark, str(medium_dir), seed=7), "game_id")
    )


def test_folds_are_balanced_and_shuffled(spark, medium_dir):
    games = to_pandas(matchups.stratified_folds(spark, str(medium_dir)), "game_id")
    assert len(games) == len(stored(medium_dir, "tourney_results"))
    for _, group in games.groupby("label"):
        assert list(
            group.fold.value_counts().sort_index()
        ) == splits.compute_fold_sizes(len(group), 5)
        assert (group.fold.diff().dropna() % 5).value_counts(normalize=True).max() < 0.3


def test_fold_assignment_is_independent_of_partitioning(spark, small_dir, configure):
    games = matchups.labelled_games(spark, str(small_dir))
    expected = to_pandas(splits.with_folds(games), "game_id")
    configure({"spark.sql.shuffle.partitions": "70"})
    assert expected.equals(
        to_pandas(splits.with_folds(games.repartition(5)), "game_id")
    )


def test_approx_auc_handles_clustered_and_tied_predictions(spark):
    games = spark.range(60_000).selectExpr(
        "rand(1) AS skill", "int(rand(200) < skill) AS label"
    )
    scored_df = games.selectExpr(
        "label",
        "stack(3, 'crowded', 0.5D + skill / 1e9, 'tied', round(skill), 'mixed', greatest(skill, 0.4D))"
        " AS (model_name, pred)",
    )
    estimated, exact = (
        to_pandas(metric(scored_df), "model_name")
        for metric in (metrics.approx_auc, metrics.evaluate)
    )
    assert list(estimated.auc) == pytest.approx(list(exact.auc), abs=0.0015)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, medium_dir):
    quantiles = to_pandas(
        seasons.approx_stat_quantiles(spark, str(medium_dir)),
        "gender",
        "season",
        "metric",
        "pct",
    )
    results = read_table(spark, str(medium_dir), "regular_results")
    groups = to_pandas(
        compute_season_stats(results, [*TEAM_SEASON_KEYS, "gender"])
    ).groupby(["gender", "season"])
    assert len(quantiles) == len(groups) * 4 * 5
    for (gender, season, metric, percent), count, quantile in quantiles.itertuples():
        values = np.sort(groups.get_group((gender, season))[metric])
        assert count == len(values)
        assert (
            np.abs(np.flatnonzero(values == quantile) + 1 - count * percent / 100).min()
            <= 0.001 * count + 1
        )

"""Test jobs whose fit has a unique solution against brute-force implementations on the edge-case tables."""

import numpy as np
import pandas as pd
import pytest

from matchcast.ml import clusters
from matchcast.operators.features import BASIC_FEATURES
from matchcast.operators.splits import HOLDOUT_SEASONS
from matchcast.plans import blending, matchups, styles, training
from matchcast.plans.sql import statement
from tests import brute_force
from tests.comparison import run_sql
from tests.tables import read_csv_rows, make_game, stored, to_pandas, write_tables

PENALTY_SHARES = {"l1": (1, 0), "l2": (0, 1), "mixed": (0.5, 0.5), "none": (0, 0)}


def run_reference_query(data_dir, query_name, *keys):
    return (
        run_sql(data_dir, statement(query_name))
        .to_pandas()
        .set_index(list(keys))
        .sort_index()
    )


@pytest.fixture(scope="module")
def examples(awkward_dir):
    return run_reference_query(awkward_dir, "basic_features", "game_id")


@pytest.fixture(scope="module")
def standardised(examples):
    """Return (standardised features, labels) for the training and holdout splits."""
    splits = [
        split for _, split in examples.groupby(examples.season.isin(HOLDOUT_SEASONS))
    ]
    mean = splits[0][BASIC_FEATURES].mean()
    scale = splits[0][BASIC_FEATURES].std(ddof=0).replace(0.0, 1.0)
    return [
        (((split[BASIC_FEATURES] - mean) / scale).to_numpy(), split.label.to_numpy())
        for split in splits
    ]


@pytest.fixture(scope="module")
def valid_forecasts(awkward_dir):
    return pd.DataFrame(stored(awkward_dir, "game_forecasts")).query("0 <= pred <= 1")


@pytest.fixture(scope="module")
def standardised_styles(awkward_dir):
    stats = run_reference_query(awkward_dir, "team_season_stats", "team_id").query(
        "season == season.max()"
    )
    genders = pd.DataFrame(stored(awkward_dir, "teams")).set_index("team_id").gender
    groups = stats[clusters.STYLE_STATS].groupby(genders)
    return {
        gender: ((group - group.mean()) / group.std(ddof=0)).fillna(0)
        for gender, group in groups
    }


def test_logistic_holdout_forecasts_match_reference(spark, awkward_dir, examples):
    is_holdout = examples.season.isin(HOLDOUT_SEASONS)
    actual = to_pandas(training.fit_logistic(spark, str(awkward_dir)), "game_id")
    assert actual[["season", "label"]].equals(
        examples.loc[is_holdout, ["season", "label"]]
    )
    expected = brute_force.logistic_forecast(
        examples[~is_holdout], examples[is_holdout], BASIC_FEATURES
    )
    assert actual.pred.to_numpy() == pytest.approx(expected, abs=1e-6)


def test_every_model_on_the_regularisation_path_is_optimal(
    spark, awkward_dir, standardised
):
    (x_train, y_train), (x_holdout, y_holdout) = standardised
    actual = to_pandas(
        training.logistic_path(spark, str(awkward_dir)), "penalty", "c", "balanced"
    )
    assert len(actual) == 38 and len(actual.loc["none", "none"]) == 2
    for (penalty, c, balanced), row in actual.iterrows():
        c, (l1, l2) = float(c.replace("none", "1")), PENALTY_SHARES[penalty]
        weights = (
            len(y_train) / 2 / np.bincount(y_train)[y_train]
            if balanced
            else np.ones(len(y_train))
        )
        coefs = row.coefficients
        probs = brute_force.sigmoid(x_train @ row.coefficients + row.intercept)
        errors = c * weights * (probs - y_train)
        losses = -c * weights * np.log(np.abs(1 - y_train - probs))
        gradient = errors @ x_train + l2 * coefs
        min_subgradient = np.where(
            coefs == 0,
            np.maximum(np.abs(gradient) - l1, 0),
            gradient + l1 * np.sign(coefs),
        )
        norm = np.abs([*min_subgradient, errors.sum()]).max() / (c * len(y_train))
        assert row.gradient_norm == pytest.approx(norm, abs=1e-11) and norm < 1e-8
        assert row.objective == pytest.approx(
            losses.sum() + l1 * np.abs(coefs).sum() + l2 * coefs @ coefs / 2
        )
        holdout_errors = (
            brute_force.sigmoid(x_holdout @ coefs + row.intercept) - y_holdout
        )
        assert row.brier == pytest.approx(np.mean(holdout_errors**2))
    expected = brute_force.logistic_coefficients(x_train, y_train, 10.0)[:-1]
    assert actual.coefficients["l2", "10", False] == pytest.approx(expected, abs=1e-5)


def test_network_weights_reproduce_reported_metrics(spark, awkward_dir, standardised):
    (x_train, y_train), (x_holdout, y_holdout) = standardised
    actual = to_pandas(
        training.penalised_networks(spark, str(awkward_dir)), "activation", "alpha"
    )
    assert len(actual) == 9 and actual.train_loss.max() < 0.6
    for (activation, alpha), row in actual.iterrows():
        activate = {
            "relu": lambda values: values.clip(0),
            "tanh": np.tanh,
            "logistic": brute_force.sigmoid,
        }[activation]
        hidden_outputs = [
            activate(x @ row.hidden_weights.reshape(17, 100) + row.hidden_biases)
            for x in (x_train, x_holdout)
        ]
        train_probs, holdout_probs = (
            brute_force.sigmoid(hidden @ row.output_weights + row.output_bias)
            for hidden in hidden_outputs
        )
        squared_norm = (row.hidden_weights**2).sum() + (row.output_weights**2).sum()
        assert row.train_loss == pytest.approx(
            -np.log(np.abs(1 - y_train - train_probs)).mean()
        )
        assert row.objective == pytest.approx(
            row.train_loss + alpha * squared_norm / (2 * min(200, len(y_train)))
        )
        assert row.brier == pytest.approx(np.mean((holdout_probs - y_holdout) ** 2))


def test_walk_forward_backtest_trains_on_earlier_seasons_only(
    spark, awkward_dir, examples
):
    actual = to_pandas(
        training.walk_forward_backtest(spark, str(awkward_dir)), "season"
    )
    assert list(actual.index) == sorted(set(examples.season))[1:]
    for season, row in actual.iterrows():
        train = examples[examples.season < season]
        test = examples[examples.season == season]
        scored = test.assign(
            pred=brute_force.logistic_forecast(train, test, BASIC_FEATURES)
        )
        assert (row.train_rows, row.games) == (len(train), len(test))
        assert row.brier == pytest.approx(brute_force.brier(scored), abs=1e-6)


def test_logistic_blend_weights(spark, awkward_dir, valid_forecasts, tmp_path):
    games = to_pandas(matchups.labelled_games(spark, str(awkward_dir)), "game_id")
    actual = to_pandas(
        blending.blend_logistic(spark, str(awkward_dir), str(tmp_path)), "model_name"
    )
    assert set(actual.index) == {
        row["model_name"] for row in stored(awkward_dir, "game_forecasts")
    }
    base_preds = valid_forecasts.pivot(
        index="game_id", columns="model_name", values="pred"
    )
    base_preds = base_preds.reindex(index=games.index, columns=actual.index).fillna(0.5)
    expected = brute_force.logistic_coefficients(
        base_preds, games.label, 1.0, intercept=False
    )
    assert actual.coefficient.to_numpy() == pytest.approx(expected, abs=1e-6)
    assert actual.weight.to_numpy() == pytest.approx(
        np.abs(expected) / np.abs(expected).sum(), abs=1e-6
    )
    ranked = actual.assign(weight=actual.weight.round(9)).sort_values(
        ["weight", "model_name"], ascending=[False, True]
    )
    assert list(ranked.place) == list(range(1, len(actual) + 1))
    (scores,) = read_csv_rows(tmp_path / "blend_scores")
    assert float(scores["brier"]) == pytest.approx(
        brute_force.brier(games.assign(pred=base_preds @ actual.weight))
    )


def test_isotonic_calibration_of_external_models(spark, awkward_dir, valid_forecasts):
    games = to_pandas(matchups.labelled_games(spark, str(awkward_dir)), "game_id")
    labelled = valid_forecasts.join(
        games.label[games.season.isin(HOLDOUT_SEASONS)], on="game_id"
    )
    actual = to_pandas(
        blending.calibrate_holdout(spark, str(awkward_dir)), "model_name", "game_id"
    )
    assert len(actual) == len(labelled)
    for name, group in labelled.sort_values("game_id").groupby("model_name"):
        expected = (
            brute_force.isotonic(group.dropna(), group.pred)
            if group.label.notna().any()
            else group.pred.to_numpy()
        )
        assert list(actual.in_validation[name]) == list(group.label.notna())
        assert actual.calibrated[name].to_numpy() == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    "job",
    [
        *[training.logistic_path, training.leafwise_trees, training.penalised_networks],
        *[
            blending.blend_logistic,
            blending.calibrate_holdout,
            styles.cluster_teams,
            styles.project_teams,
        ],
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, str(empty_dir)).collect() == []


def test_teams_with_identical_stats_share_a_cluster(spark, tmp_path):
    tables = {
        "teams": [(team, None, 900, "M" if team < 20 else "W") for team in range(23)],
        "regular_results": [make_game(1, 1, 70, 2, 60), make_game(1, 3, 70, 4, 60)],
    }
    profiles_df = styles.cluster_profiles(spark, str(write_tables(tmp_path, tables)))
    assert sorted(profiles_df.select("gender", "team_count").collect()) == [
        ("M", 2),
        ("M", 2),
        ("M", 16),
        ("W", 3),
    ]

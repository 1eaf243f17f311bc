"""End-to-end tests for the training, tuning and forecasting jobs, evaluated on held-out games."""

import json
import math

import numpy as np
import pytest
from matchcast.ml import presets
from matchcast.ml.bundle import MANIFEST_FILE, Bundle
from matchcast.operators.brackets import STAGES
from matchcast.operators.features import ADVANCED_FEATURES
from matchcast.operators.games import PAIR_KEYS
from matchcast.operators.splits import HOLDOUT_SEASONS
from matchcast.plans import training
from matchcast.plans.sql import statement
from matchcast.sources.schemas import SCHEMAS
from tests import brute_force
from tests.comparison import run_sql
from tests.tables import read_csv_rows, stored, to_pandas, write_tables

pytestmark = pytest.mark.slow

# A baseline that always predicts 0.5 has a Brier score of 0.25.
MAX_BRIER_SCORE = 0.23

SINGLE_LOGISTIC_GRID = {"logistic": {"c": [0.1]}}


@pytest.fixture(scope="module")
def data(medium_dir):
    return str(medium_dir)


@pytest.fixture(scope="module")
def examples(medium_dir):
    return (
        run_sql(medium_dir, statement("basic_features"))
        .to_pandas()
        .set_index("game_id")
        .sort_index()
    )


@pytest.fixture(scope="module")
def held_out(examples):
    return examples[examples.season.isin(HOLDOUT_SEASONS)]


@pytest.fixture(scope="module")
def pairs(medium_dir):
    return (
        run_sql(medium_dir, statement("basic_pair_features"))
        .to_pandas()
        .set_index(PAIR_KEYS)
        .sort_index()
    )


def assert_brier_below_threshold(predictions, games):
    assert predictions.label.equals(games.label)
    assert predictions.pred.between(0, 1).all()
    assert brute_force.brier(predictions) < MAX_BRIER_SCORE


def assert_favours_stronger_teams(probs, pairs, min_correlation=0.5):
    assert probs.index.equals(pairs.index)
    assert probs.between(0, 1).all()
    assert (
        probs.rank().corr((pairs.team1_margin_pg - pairs.team2_margin_pg).rank())
        > min_correlation
    )


def saved(output_dir):
    return json.loads((output_dir / "models" / MANIFEST_FILE).read_text())["bundle"]


def tree_counts(spark, output_dir):
    """Return the number of trees in each saved forest and boosted model, including calibration fold models."""
    segments = Bundle.load(spark, str(output_dir / "models")).segments.values()
    models = [
        model
        for segment in segments
        for name, model in segment.models.items()
        if name != "logistic"
    ]
    ensembles_by_model = [
        (
            [fold.base for fold in model.members.values()]
            if hasattr(model, "members")
            else [model]
        )
        for model in models
    ]
    return [len(trees) for ensembles in ensembles_by_model for trees in ensembles]


def write_reversed_outcomes(data_dir, seasons, output_dir):
    tables = {name: stored(data_dir, name) for name in SCHEMAS}
    for game in tables["tourney_results"]:
        if game["season"] in seasons:
            game["w_team_id"], game["l_team_id"] = game["l_team_id"], game["w_team_id"]
    return write_tables(output_dir, tables)


@pytest.fixture
def small_panel(monkeypatch):
    monkeypatch.setattr(
        presets,
        "PANEL",
        {name: presets.PANEL[name] for name in ("logistic", "boosted_sampled")},
    )
    monkeypatch.setattr(presets, "CALIBRATED_IN_PANEL", ())


def test_fit_forest(spark, data, held_out):
    predictions = to_pandas(training.fit_forest(spark, data, trees=12), "game_id")
    assert_brier_below_threshold(predictions, held_out)
    assert set(predictions.trees) == {12}


def test_fit_boosted_variants(spark, data, held_out):
    predictions = to_pandas(
        training.fit_boosted(spark, data, trees=10), "variant", "game_id"
    )
    for variant in training.BOOSTED_VARIANTS:
        assert_brier_below_threshold(predictions.loc[variant], held_out)
    assert predictions.pred.groupby("variant").sum().nunique() == 3 and set(
        predictions.rounds
    ) == {10}


def test_leafwise_trees_can_be_reconstructed_from_node_table(
    spark, data, examples, held_out, tmp_path
):
    nodes = to_pandas(
        training.leafwise_trees(spark, data, str(tmp_path)), "tree_no", "path"
    )
    games = examples.drop(held_out.index).round(9)
    log_odds = np.full(
        len(games), np.log(games.label.mean() / (1 - games.label.mean()))
    )
    for tree_no in range(1, 201):
        tree, probs, masks = (
            nodes.loc[tree_no],
            brute_force.sigmoid(log_odds),
            {"T": np.ones(len(games), bool)},
        )
        row_stats = np.array(
            [np.ones(len(games)), probs - games.label, probs * (1 - probs)]
        )
        for path, feature, threshold, value in tree[
            ["feature", "threshold", "value"]
        ].itertuples():
            if feature is None:
                log_odds[masks[path]] += value
            else:
                left_mask = games[feature].to_numpy() <= threshold
                masks[path + "L"], masks[path + "R"] = (
                    masks[path] & left_mask,
                    masks[path] & ~left_mask,
                )
        expected = [row_stats @ masks[path] for path in tree.index]
        np.testing.assert_allclose(
            tree[["node_rows", "grad", "hess"]], expected, atol=1e-7
        )
        assert (
            sorted(tree.split_no.dropna()) == list(range(1, 31))
            and tree.feature.nunique() <= 14
        )
    assert (
        nodes.node_rows.min() >= 20
        and nodes.index.get_level_values("path").str.len().max() > 1 + 5
    )

    scored_df = (
        Bundle.load(spark, str(tmp_path / "models"))
        .segments["all"]
        .score(spark.createDataFrame(games))
    )
    assert to_pandas(scored_df).boosted_leafy.to_numpy() == pytest.approx(
        brute_force.sigmoid(log_odds), abs=1e-9
    )
    (scores,) = read_csv_rows(tmp_path / "holdout_scores")
    assert float(scores["brier"]) < MAX_BRIER_SCORE and float(scores["auc"]) > 0.7


@pytest.mark.parametrize("passes", [15, 1000])
def test_fit_neural_net(spark, data, held_out, passes):
    assert_brier_below_threshold(
        to_pandas(training.fit_neural_net(spark, data, passes=passes), "game_id"),
        held_out,
    )


def test_cross_validation(spark, data, examples):
    cv_scores = to_pandas(training.cross_validate(spark, data), "metric")
    assert (
        cv_scores.mean_score["brier"] < MAX_BRIER_SCORE
        and cv_scores.mean_score["auc"] > 0.7
    )
    for row in cv_scores.itertuples():
        assert row.examples == row.fold_rows.sum() == len(examples)
        assert (row.mean_score, row.std_score) == pytest.approx(
            (row.fold_scores.mean(), row.fold_scores.std())
        )


def test_out_of_fold_predictions(spark, data, examples, tmp_path):
    predictions = to_pandas(
        training.out_of_fold(spark, data, str(tmp_path), trees=10),
        "model_name",
        "game_id",
    )
    reported_brier = {
        row["model_name"]: float(row["brier"])
        for row in read_csv_rows(tmp_path / "out_of_fold_scores")
    }
    for member in presets.STACK_MEMBERS:
        assert_brier_below_threshold(predictions.loc[member], examples)
        assert reported_brier[member] == pytest.approx(
            brute_force.brier(predictions.loc[member])
        )
    assert predictions.fold.groupby("game_id").nunique().max() == 1


@pytest.mark.parametrize("family", ["logistic", "boosted"])
def test_cross_validated_calibration(spark, data, held_out, family):
    predictions = to_pandas(
        training.calibrate_cv(spark, data, family=family, trees=2), "game_id"
    )
    assert_brier_below_threshold(predictions, held_out)
    assert np.stack(predictions.fold_preds) @ np.full(5, 0.2) == pytest.approx(
        predictions.pred.to_numpy()
    )
    assert predictions.pred.mean() == pytest.approx(predictions.label.mean(), abs=0.1)


def test_holdout_labels_do_not_leak_into_predictions(spark, small_dir, tmp_path):
    original, flipped = (
        to_pandas(training.calibrate_cv(spark, str(data_dir)), "game_id")
        for data_dir in (
            small_dir,
            write_reversed_outcomes(small_dir, HOLDOUT_SEASONS, tmp_path),
        )
    )
    assert list(original.label) == list(1 - flipped.label)
    assert list(original.pred) == pytest.approx(list(flipped.pred), abs=1e-5)


def test_stacking_ensemble(spark, data, held_out, tmp_path):
    predictions = to_pandas(
        training.stack_models(spark, data, str(tmp_path), trees=10), "game_id"
    )
    assert_brier_below_threshold(predictions, held_out)
    meta_features = predictions[
        [f"{member}_pred" for member in presets.STACK_MEMBERS]
    ].assign(intercept=1.0)
    coefficients, residual, *_ = np.linalg.lstsq(
        meta_features, np.log(predictions.pred / (1 - predictions.pred))
    )
    assert residual < 1e-18
    importances = {
        row["feature"]: float(row["importance"])
        for row in read_csv_rows(tmp_path / "member_ranking")
    }
    assert importances == pytest.approx(
        dict(zip(presets.STACK_MEMBERS, np.abs(coefficients)))
    )

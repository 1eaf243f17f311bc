"""Unit tests for model training components, using small random datasets."""

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from matchcast.ml import presets
from matchcast.ml.bundle import Bundle, ModelSet
from matchcast.ml.calibration import apply_calibrators, fit_isotonic_calibrators
from matchcast.ml.fitting import fit, fit_all
from matchcast.ml.forecasters import ConstantModel, LogisticModel
from matchcast.ml.learners import Learner
from matchcast.ml.scaling import Scaler
from matchcast.ml.training_set import TrainingSet
from matchcast.ml.trees import QUANTISATION_STEP
from matchcast.ml.validation import cross_validate, out_of_fold
from tests import brute_force
from tests.tables import to_pandas

FEATURES = ["attack", "defence", "gap", "noise", "constant"]
SMALL_MODELS = {
    "logistic": Learner("logistic"),
    "forest": Learner("forest", trees=3, max_depth=2),
    "boosted": Learner("boosted", rounds=2, max_depth=2),
}


@pytest.fixture(scope="module")
def table():
    """Return labelled games that include a constant, an uninformative and a collinear feature."""
    rng = np.random.default_rng(1)
    games = pd.DataFrame(
        rng.normal([70, 65, 0], [8, 5, 1], (403, 3)),
        columns=["attack", "defence", "noise"],
    )
    games = games.assign(
        game_id=games.index, gap=games.attack - games.defence, constant=0.25
    )
    return games.assign(
        label=(rng.random(len(games)) < brute_force.sigmoid(games.gap / 5)).astype(
            "int32"
        )
    )


@pytest.fixture(scope="module")
def examples(spark, table):
    return spark.createDataFrame(table)


@pytest.fixture(scope="module")
def train(examples):
    return TrainingSet.build(examples, FEATURES, folds=3)


def chances(train, learner, examples):
    return to_pandas(
        ModelSet(train.scaler, {"pred": fit(train, learner)}).score(examples), "game_id"
    ).pred.to_numpy()


def test_features_are_standardised_with_population_stddev(train, table):
    train_pdf = to_pandas(train.rows, "game_id")
    values = np.stack(train_pdf.features)
    assert values.mean(axis=0) == pytest.approx(0, abs=1e-9)
    assert values.std(axis=0) == pytest.approx([1, 1, 1, 1, 0])
    assert train.fold_labels == {
        fold: ((y == 0).sum(), y.sum()) for fold, y in train_pdf.groupby("fold").label
    }
    assert (train.size, train.positives) == (len(table), table.label.sum())


def test_features_are_matched_by_name_and_default_to_zero(spark):
    models = ModelSet(
        Scaler(["a", "b", "c"], [1, 2, 3], [2, 2, 2]),
        {"pred": LogisticModel([1.0, 0.1, 0.01], 0.5)},
    )
    actual = (
        models.score(spark.sql("SELECT 5 AS c, 'extra' AS name, 3 AS a")).first().pred
    )
    assert actual == pytest.approx(brute_force.sigmoid(0.5 + 1 - 0.1 + 0.01))


@pytest.mark.parametrize("balanced", [False, True])
def test_logistic_model_converges_to_optimum(train, examples, table, balanced):
    weights = (
        (len(table) / 2 / table.groupby("label").label.transform("count")).to_numpy()
        if balanced
        else 1.0
    )
    expected = brute_force.logistic_forecast(table, table, FEATURES, weights)
    assert chances(
        train, Learner("logistic", balanced=balanced), examples
    ) == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    "penalty, l1_share, c", [("l1", 1.0, 0.1), ("l1", 1.0, 10), ("mixed", 0.5, 1)]
)
def test_l1_and_elastic_net_converge_to_optimum(
    train, examples, table, penalty, l1_share, c
):
    scaled_pdf = (
        (table[FEATURES] - table[FEATURES].mean()) / table[FEATURES].std(ddof=0)
    ).fillna(0)
    expected = brute_force.sparse_logistic_probabilities(
        scaled_pdf, table.label, c, l1_share
    )
    assert chances(
        train, Learner("logistic", c=c, penalty=penalty), examples
    ) == pytest.approx(expected, abs=2e-5)


def test_select_matches_training_on_feature_subset(train, examples, table):
    expected = brute_force.logistic_forecast(table, table, ["noise", "defence"])
    actual = chances(train.select(["noise", "defence"]), Learner("logistic"), examples)
    assert actual == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("penalty", ["l1", "mixed"])
def test_l1_and_elastic_net_drop_uninformative_feature(train, penalty):
    weights = fit(train, Learner("logistic", c=0.02, penalty=penalty)).weights(FEATURES)
    assert weights["noise"] == 0 < weights["gap"]


@pytest.mark.parametrize("condition, chance", [("label = 1", 1.0), ("false", 0.5)])
def test_single_class_or_empty_input_yields_constant_models(
    examples, condition, chance
):
    degenerate_train = TrainingSet.build(examples.where(condition), FEATURES)
    assert (
        list(fit_all(degenerate_train, SMALL_MODELS).values())
        == [ConstantModel(chance)] * 3
    )


def test_seeded_fit_is_independent_of_input_partitioning(train, examples):
    repartitioned = TrainingSet.build(examples.repartition(3), FEATURES, folds=3)
    forest = SMALL_MODELS["forest"]
    assert chances(repartitioned, forest, examples) == pytest.approx(
        chances(train, forest, examples)
    )


def test_tree_size_on_large_input_depends_on_min_leaf_not_parallelism(
    spark, monkeypatch
):
    noise_exprs = [f"hash(id, {n}) AS x{n}" for n in range(4)]
    df = spark.range(60_000).selectExpr(
        "id AS game_id", "hash(id) & 1 AS label", *noise_exprs
    )

    def count_nodes(cores, min_leaf):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        large_train = TrainingSet.build(df, df.columns[2:], folds=1, standardize=False)
        return len(
            fit(
                large_train, Learner("forest", trees=1, max_depth=15, min_leaf=min_leaf)
            ).nodes
        )

    assert (
        count_nodes(cores=2, min_leaf=1)
        == count_nodes(cores=8, min_leaf=1)
        != count_nodes(cores=8, min_leaf=2)
    )


def test_boosting_round_scales_newton_step_by_learning_rate(spark):
    # 55 of 100 home games and 45 of 100 away games are wins. A full Newton step from p = 0.5 is 0.05 / 0.25.
    games = spark.range(200).selectExpr(
        "id AS game_id", "int(id < 100) AS home", "int(id < 55 OR id >= 155) AS label"
    )
    booster = Learner("boosted", rounds=2, rate=0.1, max_depth=1, row_share=1.0, l2=0.0)
    home_prob = chances(TrainingSet.build(games, ["home"], folds=1), booster, games)[0]
    first_prob = brute_force.sigmoid(0.1 * 0.2)
    second_step = (0.55 - first_prob) / (first_prob * (1 - first_prob))
    assert home_prob == pytest.approx(
        brute_force.sigmoid(0.1 * 0.2 + 0.1 * second_step), abs=QUANTISATION_STEP
    )


@pytest.mark.parametrize(
    "family, settings",
    [("magic", {}), ("forest", {"solver": "fast"}), ("logistic", {"penalty": "l3"})],
)
def test_unknown_families_and_settings_are_rejected(family, settings):
    with pytest.raises(ValueError):
        Learner(family, **settings)


def test_tree_counts_change_only_when_overridden_and_stay_distinct():
    forest = Learner("forest")
    grid = presets.EXPERIMENT_GRIDS["forest"]
    assert (
        forest.with_trees(None).settings == forest.settings
        and presets.scale_tree_counts(grid, None) == grid
    )
    assert forest.with_trees(3).settings == {**forest.settings, "trees": 3}
    assert presets.scale_tree_counts(grid, 30) == {**grid, "trees": [10, 20, 30]}


def test_batched_isotonic_calibration_is_exact_across_partitions(
    spark, table, configure, many_partitions, count_jobs
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    probs = brute_force.sigmoid(table.gap / 9)
    forecasts = [probs.round(0), probs.round(2), probs, 1 - probs, probs * 0]
    scored_pdf = pd.concat(
        table[["label"]].assign(model=model, pred=preds)
        for model, preds in enumerate(forecasts)
    )
    df = spark.createDataFrame(scored_pdf)
    jobs, calibrators = count_jobs(lambda: fit_isotonic_calibrators(df, "model"))
    assert count_jobs(
        lambda: fit_isotonic_calibrators(df.where("model = 2"), "model")
    ) == (jobs, {2: calibrators[2]})
    for model, model_pdf in scored_pdf.groupby("model"):
        test_probs = np.array([*np.linspace(0, 1, 201), *model_pdf.pred])
        test_df = spark.createDataFrame(
            pd.DataFrame({"model": model, "pred": test_probs})
        )
        calibrated_df = apply_calibrators(
            test_df, calibrators, "model", "mapped"
        ).select("mapped")
        for actual in (
            to_pandas(calibrated_df).mapped.to_numpy(),
            calibrators[model].at(test_probs),
        ):
            assert actual == pytest.approx(
                brute_force.isotonic(model_pdf, test_probs), abs=1e-9
            )


def test_each_fold_is_scored_by_model_trained_on_other_folds(train, table):
    cv_result = cross_validate(
        train, {"pred": Learner("logistic")}, ["brier", "auc"], train_scores=True
    )["pred"]
    oof_pdf = to_pandas(out_of_fold(train, {"pred": cv_result.fold_models}), "game_id")
    assert len(oof_pdf) == len(table)
    for fold, fold_pdf in oof_pdf.groupby("fold"):
        train_weights = (oof_pdf.fold != fold).to_numpy(float)
        expected = table.assign(
            pred=brute_force.logistic_forecast(table, table, FEATURES, train_weights)
        )
        assert fold_pdf.pred.to_numpy() == pytest.approx(
            expected.pred[fold_pdf.index].to_numpy(), abs=1e-6
        )
        assert cv_result.test["brier"].values[fold] == pytest.approx(
            brute_force.brier(fold_pdf)
        )
        assert cv_result.test["auc"].values[fold] == pytest.approx(
            brute_force.auc(fold_pdf)
        )
        assert cv_result.train["brier"].values[fold] == pytest.approx(
            brute_force.brier(expected.drop(fold_pdf.index))
        )


def test_truncated_booster_scores_match_standalone_fit(train):
    booster = Learner("boosted_sampled", rounds=2, max_depth=2)
    standalone_brier = cross_validate(train, {"short": booster}, ["brier"])[
        "short"
    ].test["brier"]
    cv_results = cross_validate(
        train, {"short": booster, "long": booster.using(rounds=4)}, ["brier"]
    )
    assert cv_results["short"].test["brier"].values == pytest.approx(
        standalone_brier.values, abs=1e-12
    )
    assert cv_results["long"].test["brier"].mean != pytest.approx(
        standalone_brier.mean, abs=1e-6
    )


def test_loading_missing_bundle_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no saved model bundle"):
        Bundle.load(spark, str(tmp_path))

"""Fit, validate, calibrate and stack individual models on the basic features.

In jobs that accept ``trees``, it overrides each model's default number of trees or boosting rounds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.ml import boosting, presets, tuning, validation
from matchcast.ml.bundle import Bundle, ModelSet
from matchcast.ml.calibration import CrossCalibration
from matchcast.ml.ensembles import Stacking
from matchcast.ml.fitting import fit, fit_all, fit_each
from matchcast.ml.learners import Learner, ModelSpec
from matchcast.ml.network import compute_weight_penalty
from matchcast.ml.reports import importance_table
from matchcast.ml.training_set import TrainingSet
from matchcast.operators import metrics, splits
from matchcast.operators.features import BASIC_FEATURES
from matchcast.operators.games import collect_seasons
from matchcast.operators.splits import FOLDS, HOLDOUT_SEASONS, RANDOM_SEED
from matchcast.plans.matchups import basic_features
from matchcast.runtime import (
    map_concurrently,
    materialize,
    resolve_output_dir,
    run_concurrently,
    create_small_df,
)
from matchcast.sources import sinks

BOOSTED_VARIANTS = ("boosted", "boosted_sampled", "boosted_leafy")
_GAME_COLUMNS = ["game_id", "season", "label"]


def build_basic_training_set(
    spark: SparkSession, data_dir: str, folds: int = FOLDS
) -> TrainingSet:
    """Build a training set from all examples, using the basic features."""
    return TrainingSet.build(
        materialize(basic_features(spark, data_dir)), BASIC_FEATURES, folds
    )


def split_basic_holdout(
    spark: SparkSession,
    data_dir: str,
    holdout_seasons: Sequence[int] = HOLDOUT_SEASONS,
    folds: int = FOLDS,
) -> tuple[TrainingSet, DataFrame]:
    """Split the basic examples by season into a training set and a holdout DataFrame."""
    train_df, holdout_df = splits.split(
        materialize(basic_features(spark, data_dir)), splits.in_seasons(holdout_seasons)
    )
    return TrainingSet.build(train_df, BASIC_FEATURES, folds), holdout_df


def _forecast_holdout(
    train: TrainingSet, holdout_df: DataFrame, model_specs: Mapping[str, ModelSpec]
) -> DataFrame:
    return ModelSet(train.scaler, fit_all(train, model_specs)).score(holdout_df)


def _holdout_brier_scores(models: ModelSet, holdout_df: DataFrame) -> dict[str, float]:
    """Return each model's holdout Brier score, or an empty dict if the holdout set is empty."""
    predictions_df = validation.unpivot_predictions(
        models.score(holdout_df), list(models.models)
    )
    return dict(
        metrics.evaluate(predictions_df, metrics=["brier"]).drop("games").collect()
    )


def fit_logistic(
    spark: SparkSession,
    data_dir: str,
    holdout_seasons: Sequence[int] = HOLDOUT_SEASONS,
    c: float = 0.1,
    penalty: str = "l2",
    l1_share: float = 0.5,
    balanced: bool = False,
) -> DataFrame:
    """Fit a regularised logistic regression and predict the holdout games.

    ``c`` is the inverse regularisation strength. ``penalty`` is ``l2``, ``l1``, ``none``, or ``mixed``
    (elastic net with L1 ratio ``l1_share``). ``balanced`` gives both classes the same total weight.
    Returns no rows unless the training set contains both classes.
    """
    learner = Learner(
        "logistic", c=c, penalty=penalty, l1_share=l1_share, balanced=balanced
    )
    train, holdout_df = split_basic_holdout(spark, data_dir, holdout_seasons, folds=1)
    predictions_df = _forecast_holdout(train, holdout_df, {"pred": learner})
    return predictions_df.filter(F.lit(train.has_both_labels)).select(
        *_GAME_COLUMNS, "pred"
    )


def logistic_path(
    spark: SparkSession, data_dir: str, holdout_seasons: Sequence[int] = HOLDOUT_SEASONS
) -> DataFrame:
    """Fit each distinct logistic regression in the experiment grid to compare penalties and class weights.

    ``objective`` is the minimum of ``c`` times the weighted total log loss plus the penalty. ``gradient_norm``
    verifies convergence: it is the largest entry of the minimum-norm subgradient at the solution, normalised by
    ``c`` and the row count. A fit that does not reach a tolerance of 1e-6 raises an error.
    Returns no rows unless the training set contains both classes.
    """
    schema = (
        "penalty string, c string, balanced boolean, train_rows bigint, intercept double, "
        "coefficients array<double>, objective double, gradient_norm double, brier double"
    )
    train, holdout_df = split_basic_holdout(spark, data_dir, holdout_seasons, folds=1)
    if not train.has_both_labels:
        return create_small_df(spark, [], schema)
    grid = tuning.combinations(
        Learner("logistic"), presets.EXPERIMENT_GRIDS["logistic"], train.width
    )
    learners = {f"model_{i}": learner for i, learner in enumerate(grid)}
    models = fit_all(train, learners)
    brier_scores = _holdout_brier_scores(ModelSet(train.scaler, models), holdout_df)

    def build_summary_row(name: str) -> tuple:
        settings = learners[name].effective()
        model = models[name]
        objective = model.loss * train.size * (settings["c"] or 1)
        key = settings["penalty"], str(settings["c"]).lower(), settings["balanced"]
        return (
            *key,
            train.size,
            model.intercept,
            model.coefficients,
            objective,
            model.gradient_norm,
            brier_scores.get(name),
        )

    return create_small_df(spark, map(build_summary_row, models), schema)


def fit_forest(
    spark: SparkSession,
    data_dir: str,
    holdout_seasons: Sequence[int] = HOLDOUT_SEASONS,
    trees: int | None = None,
) -> DataFrame:
    """Fit a random forest and predict the holdout games."""
    learner = Learner("forest").with_trees(trees)
    predictions_df = _forecast_holdout(
        *split_basic_holdout(spark, data_dir, holdout_seasons, folds=1),
        {"pred": learner},
    )
    return predictions_df.select(
        *_GAME_COLUMNS, F.lit(learner.settings["trees"]).alias("trees"), "pred"
    )


def fit_boosted(
    spark: SparkSession,
    data_dir: str,
    holdout_seasons: Sequence[int] = HOLDOUT_SEASONS,
    trees: int | None = None,
) -> DataFrame:
    """Fit three variants of gradient-boosted trees and predict the holdout games with each."""
    learners = {
        variant: Learner(variant).with_trees(trees) for variant in BOOSTED_VARIANTS
    }
    predictions_df = _forecast_holdout(
        *split_basic_holdout(spark, data_dir, holdout_seasons, folds=1), learners
    )
    return predictions_df.unpivot(
        _GAME_COLUMNS, list(learners), "variant", "pred"
    ).select(
        "game_id",
        "variant",
        "season",
        "label",
        F.lit(learners["boosted"].settings["rounds"]).alias("rounds"),
        "pred",
    )


def leafwise_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_seasons: Sequence[int] = HOLDOUT_SEASONS,
    rounds: int = 200,
    rate: float = 0.1,
    leaves: int = 31,
    max_depth: int | None = None,
    min_leaf: int = 20,
    min_gain: float = 0.0,
    l1: float = 1.0,
    l2: float = 1.0,
    row_share: float = 1.0,
    feature_share: float = 0.8,
    seed: int = RANDOM_SEED,
) -> DataFrame:
    """Fit gradient-boosted trees with leaf-wise (best-first) growth and return one row per tree node.

    A row goes left if its ``feature`` is at most the ``threshold``. Features are unscaled and rounded to nine
    decimals, so thresholds are interpretable and reusable elsewhere. ``l1`` shrinks a leaf's gradient sum and ``l2``
    is added to its Hessian sum. The model is saved to ``models`` and its holdout metrics to ``holdout_scores``.
    """
    tree_params = {
        "leaves": leaves,
        "max_depth": max_depth,
        "min_leaf": min_leaf,
        "min_gain": min_gain,
        "l1": l1,
        "l2": l2,
    }
    sampling_params = {
        "row_share": row_share,
        "feature_share": feature_share,
        "seed": seed,
    }
    learner = Learner(
        "boosted_leafy", rounds=rounds, rate=rate, **tree_params, **sampling_params
    )
    examples_df = basic_features(spark, data_dir).withColumns(
        {name: F.round(name, 9) for name in BASIC_FEATURES}
    )
    train_df, holdout_df = splits.split(
        materialize(examples_df), splits.in_seasons(holdout_seasons)
    )
    train = TrainingSet.build(train_df, BASIC_FEATURES, folds=1, standardize=False)
    if not train.has_both_labels:
        return create_small_df(spark, [], boosting.NODE_TABLE_SCHEMA)

    model = fit(train, learner)
    output_path = resolve_output_dir(spark, "leafwise", output_dir)
    models = ModelSet(train.scaler, {learner.family: model})
    predictions_df = validation.unpivot_predictions(
        models.score(holdout_df), [learner.family]
    )
    nodes_df, *_ = run_concurrently(
        spark,
        lambda: boosting.compute_node_stats(
            model, train, boosting.booster_rules(learner.settings, train.width)
        ),
        lambda: Bundle({"all": models}, {learner.family: learner.settings}).save(
            spark, f"{output_path}/models"
        ),
        lambda: sinks.write_summary(
            metrics.evaluate(predictions_df), f"{output_path}/holdout_scores"
        ),
    )
    return nodes_df


def fit_neural_net(
    spark: SparkSession,
    data_dir: str,
    holdout_seasons: Sequence[int] = HOLDOUT_SEASONS,
    hidden_layers: Sequence[int] = (50,),
    passes: int = 1000,
) -> DataFrame:
    """Fit a small feed-forward neural network and predict the holdout games."""
    learner = Learner("neural", hidden_layers=hidden_layers, passes=passes)
    predictions_df = _forecast_holdout(
        *split_basic_holdout(spark, data_dir, holdout_seasons, folds=1),
        {"pred": learner},
    )
    return predictions_df.select(
        *_GAME_COLUMNS, F.lit(list(hidden_layers)).alias("hidden_layers"), "pred"
    )


def penalised_networks(
    spark: SparkSession,
    data_dir: str,
    holdout_seasons: Sequence[int] = HOLDOUT_SEASONS,
    hidden_layers: Sequence[int] = (100,),
    optimiser: str = "adam",
    schedule: str = "constant",
    passes: int = 1000,
    seed: int = RANDOM_SEED,
) -> DataFrame:
    """Train a network for each activation and weight penalty, and return their weights and holdout Brier scores.

    ``optimiser`` is ``adam`` or ``sgd``, and the learning rate ``schedule`` is ``constant`` or ``adaptive``. Hidden
    weights are flattened by layer, then by input. ``objective`` is the mean training log loss plus the penalty.
    Returns no rows unless the training set contains both classes.
    """
    schema = (
        "activation string, alpha double, train_rows bigint, hidden_weights array<double>, "
        "hidden_biases array<double>, output_weights array<double>, output_bias double, "
        "train_loss double, objective double, brier double"
    )
    training_params = {
        "optimiser": optimiser,
        "schedule": schedule,
        "passes": passes,
        "seed": seed,
    }
    base_learner = Learner("neural", hidden_layers=hidden_layers, **training_params)
    train, holdout_df = split_basic_holdout(spark, data_dir, holdout_seasons, folds=1)
    if not train.has_both_labels:
        return create_small_df(spark, [], schema)
    grid = {
        name: presets.EXPERIMENT_GRIDS["neural"][name]
        for name in ("activation", "alpha")
    }
    learners = {
        f"network_{i}": learner
        for i, learner in enumerate(
            tuning.combinations(base_learner, grid, train.width)
        )
    }
    networks = fit_all(train, learners)
    train_scores, brier_scores = run_concurrently(
        spark,
        lambda: validation.measure(
            {name: (network, train) for name, network in networks.items()}, ["log_loss"]
        ),
        lambda: _holdout_brier_scores(ModelSet(train.scaler, networks), holdout_df),
    )

    def build_summary_row(name: str) -> tuple:
        network = networks[name]
        alpha = learners[name].settings["alpha"]
        loss = train_scores[name]["log_loss"]
        *hidden, output = network.layers
        weights = [weight for layer in hidden for weight in layer[:-1].ravel().tolist()]
        biases = [bias for layer in hidden for bias in layer[-1].tolist()]
        scores = (
            loss,
            loss + compute_weight_penalty(network.layers, alpha, train.size),
            brier_scores.get(name),
        )
        return (
            network.activation,
            alpha,
            train.size,
            weights,
            biases,
            output[:-1, 0].tolist(),
            output[-1, 0],
            *scores,
        )

    return create_small_df(spark, map(build_summary_row, networks), schema)


def cross_validate(
    spark: SparkSession,
    data_dir: str,
    family: str = "logistic",
    trees: int | None = None,
) -> DataFrame:
    """Estimate a model's accuracy, Brier score, log loss and AUC by five-fold stratified cross-validation."""
    model_specs = {family: Learner(family).with_trees(trees)}
    train = build_basic_training_set(spark, data_dir)
    scores = validation.cross_validate(train, model_specs, metrics.METRICS)[family].test
    return create_small_df(
        spark,
        [
            (
                metric,
                train.size,
                train.fold_rows,
                score.values,
                score.mean,
                score.deviation,
            )
            for metric, score in scores.items()
        ],
        "metric string, examples bigint, fold_rows array<bigint>, fold_scores array<double>, "
        "mean_score double, std_score double",
    )


def out_of_fold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int | None = None,
) -> DataFrame:
    """Generate out-of-fold predictions for every game from logistic, random forest and boosted models.

    Each model's Brier score and log loss are written to ``out_of_fold_scores``.
    """
    train = build_basic_training_set(spark, data_dir)
    base_learners = presets.with_trees(presets.STACK_MEMBERS, trees)
    fold_models = validation.fit_folds(
        {name: (learner, train) for name, learner in base_learners.items()}
    )
    oof_df = materialize(validation.out_of_fold(train, fold_models))
    predictions_df = validation.unpivot_predictions(
        oof_df, list(base_learners), ["game_id", "label", "fold"]
    )
    scores_df = metrics.evaluate(predictions_df, metrics=["brier", "log_loss"])
    sinks.write_summary(
        scores_df,
        f"{resolve_output_dir(spark, 'out-of-fold', output_dir)}/out_of_fold_scores",
    )
    return predictions_df.select("game_id", "model_name", "label", "fold", "pred")


def calibrate_cv(
    spark: SparkSession,
    data_dir: str,
    holdout_seasons: Sequence[int] = HOLDOUT_SEASONS,
    family: str = "logistic",
    trees: int | None = None,
) -> DataFrame:
    """Fit a model of any family with five-fold isotonic calibration and predict the holdout games."""
    model_spec = CrossCalibration(Learner(family).with_trees(trees))
    train, holdout_df = split_basic_holdout(spark, data_dir, holdout_seasons)
    calibrated_model = fit(train, model_spec)
    predictions_df = ModelSet(
        train.scaler, {**calibrated_model.members, "pred": calibrated_model}
    ).score(holdout_df)
    return predictions_df.select(
        *_GAME_COLUMNS, F.array(*calibrated_model.members).alias("fold_preds"), "pred"
    )


def stack_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_seasons: Sequence[int] = HOLDOUT_SEASONS,
    trees: int | None = None,
) -> DataFrame:
    """Stack logistic, random forest and boosted models with a logistic meta-model and predict the holdout games.

    The ranking of base models by absolute meta-model coefficient is written to ``member_ranking``.
    """
    train, holdout_df = split_basic_holdout(spark, data_dir, holdout_seasons)
    stack = fit(train, Stacking(presets.with_trees(presets.STACK_MEMBERS, trees)))
    ranking_df = importance_table(spark, ModelSet(train.scaler, {"stack": stack}))
    sinks.write_summary(
        ranking_df, f"{resolve_output_dir(spark, 'stack', output_dir)}/member_ranking"
    )
    models = {
        **{f"{name}_pred": base_model for name, base_model in stack.members.items()},
        "pred": stack,
    }
    return (
        ModelSet(train.scaler, models).score(holdout_df).select(*_GAME_COLUMNS, *models)
    )


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    family: str = "logistic",
    trees: int | None = None,
) -> DataFrame:
    """Run an expanding-window backtest, evaluating each season with a model trained on all earlier tournaments."""
    learner = Learner(family).with_trees(trees)
    examples_df = materialize(basic_features(spark, data_dir))

    def build_training_set_before(season: int) -> TrainingSet:
        return TrainingSet.build(
            examples_df.filter(f"season < {season}"), BASIC_FEATURES, folds=1
        )

    seasons = collect_seasons(examples_df)[1:]
    training_sets = dict(
        zip(seasons, map_concurrently(spark, build_training_set_before, seasons))
    )
    models = fit_each(
        {
            season: (learner, train)
            for season, train in training_sets.items()
            if train.has_both_labels
        }
    )

    def evaluate_season(season: int) -> tuple:
        predictions_df = ModelSet(
            training_sets[season].scaler, {"pred": models[season]}
        ).score(examples_df.filter(f"season = {season}"))
        return (
            season,
            training_sets[season].size,
            *metrics.evaluate(predictions_df, [], ["brier", "log_loss"]).first(),
        )

    rows = map_concurrently(spark, evaluate_season, models)
    return create_small_df(
        spark,
        rows,
        "season int, train_rows bigint, games bigint, brier double, log_loss double",
    )

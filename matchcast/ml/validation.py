"""Cross-validation and out-of-fold predictions.

All model specs and folds are fitted in shared passes over the data and evaluated in a single aggregation.
"""

from __future__ import annotations

import statistics
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from matchcast.ml.fitting import Key, fit_each
from matchcast.ml.forecasters import Forecaster, score
from matchcast.ml.learners import ModelSpec
from matchcast.ml.scoring import score_each
from matchcast.ml.training_set import TrainingSet
from matchcast.operators.metrics import evaluate
from matchcast.runtime import union_all

FoldModels = dict[int, Forecaster]


@dataclass(frozen=True)
class FoldScores:
    """Per-fold values of a metric; ``None`` where it is undefined, e.g. for an empty fold."""

    values: list[float | None]

    @property
    def mean(self) -> float | None:
        return statistics.fmean(self._known) if self._known else None

    @property
    def deviation(self) -> float | None:
        return statistics.pstdev(self._known) if self._known else None

    @property
    def _known(self) -> list[float]:
        return [value for value in self.values if value is not None]


@dataclass(frozen=True)
class CrossValidationResult:
    """One spec's per-fold models, with metrics on the held-out fold (``test``) and the training folds (``train``)."""

    fold_models: FoldModels
    test: dict[str, FoldScores]
    train: dict[str, FoldScores]


def fit_folds(
    requests: Mapping[Key, tuple[ModelSpec, TrainingSet]],
) -> dict[Key, FoldModels]:
    """Fit each model spec once per fold of its training set, holding out that fold."""
    models = fit_each(
        {
            (key, fold): (spec, train_split)
            for key, (spec, train) in requests.items()
            for fold, train_split in leave_one_fold_out(train).items()
        }
    )
    return {
        key: {fold: models[key, fold] for fold in train.folds}
        for key, (_, train) in requests.items()
    }


def leave_one_fold_out(train: TrainingSet) -> dict[int, TrainingSet]:
    """Map each fold to the training set that excludes it."""
    if len(train.folds) < 2:
        raise ValueError(
            "Cross-validation needs a training set with at least two folds"
        )
    return {fold: train.without(fold) for fold in train.folds}


def out_of_fold(train: TrainingSet, fold_models: Mapping[str, FoldModels]) -> DataFrame:
    """Return the training rows with one column of out-of-fold predicted probabilities per model."""

    def score_fold(fold: int) -> DataFrame:
        return score(
            train.only(fold).rows,
            {name: models[fold] for name, models in fold_models.items()},
        )

    return union_all(map(score_fold, train.folds)).drop("features")


def unpivot_predictions(
    scored_df: DataFrame, model_cols: Sequence[str], id_cols: Sequence[str] = ("label",)
) -> DataFrame:
    """Unpivot per-model columns into the long format that metrics expect: ``model_name`` and ``pred``."""
    return scored_df.unpivot(list(id_cols), list(model_cols), "model_name", "pred")


def measure(
    pairs: Mapping[Key, tuple[Forecaster, TrainingSet]], metrics: Sequence[str]
) -> dict[Key, dict]:
    """Evaluate each model on its paired dataset. Undefined metrics are ``None``."""
    results = {
        row.pair: row.asDict()
        for row in evaluate(score_each(pairs.values()), ["pair"], metrics).collect()
    }
    return {
        key: {name: results.get(pair_idx, {}).get(name) for name in metrics}
        for pair_idx, key in enumerate(pairs)
    }


def validate(
    fitted: Mapping[Key, tuple[FoldModels, TrainingSet]],
    metrics: Sequence[str],
    train_scores: bool = False,
) -> dict[Key, CrossValidationResult]:
    """Evaluate fold models on their held-out folds, and also on their training folds if ``train_scores`` is set."""
    splits = {"test": TrainingSet.only} | (
        {"train": TrainingSet.without} if train_scores else {}
    )
    results = measure(
        {
            (key, fold, split): (model, select_split(train, fold))
            for key, (models, train) in fitted.items()
            for fold, model in models.items()
            for split, select_split in splits.items()
        },
        metrics,
    )

    def get_scores(key: Hashable, split: str) -> dict[str, FoldScores]:
        fold_results = [results.get((key, fold, split), {}) for fold in fitted[key][0]]
        return {
            metric: FoldScores([result.get(metric) for result in fold_results])
            for metric in metrics
        }

    return {
        key: CrossValidationResult(
            models, get_scores(key, "test"), get_scores(key, "train")
        )
        for key, (models, _) in fitted.items()
    }


def cross_validate(
    train: TrainingSet,
    specs: Mapping[Key, ModelSpec],
    metrics: Sequence[str],
    train_scores: bool = False,
) -> dict[Key, CrossValidationResult]:
    """Fit and :func:`validate` every model spec on the same folds."""
    fitted = fit_folds({key: (spec, train) for key, spec in specs.items()})
    return validate(
        {key: (models, train) for key, models in fitted.items()}, metrics, train_scores
    )

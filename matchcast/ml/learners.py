"""Model families and their hyperparameter settings."""

from __future__ import annotations

import math
from collections.abc import Hashable, Mapping
from dataclasses import dataclass
from typing import Any, Protocol

from matchcast.ml.forecasters import ACTIVATIONS, Forecaster
from matchcast.ml.forests import FEATURE_SUBSETS
from matchcast.ml.network import OPTIMISER_LEARNING_RATES, LEARNING_RATE_SCHEDULES
from matchcast.ml.training_set import TrainingSet
from matchcast.operators.splits import RANDOM_SEED

# ``min_leaf`` is a leaf's minimum row count and ``min_leaf_weight`` its minimum Hessian sum. ``None`` means no limit.
_BOOSTING_DEFAULTS = {
    "rounds": 200,
    "rate": 0.1,
    "max_depth": 5,
    "leaves": None,
    "min_leaf": 1,
    "min_leaf_weight": 0,
    "min_gain": 0.0,
    "l1": 0.0,
    "l2": 1.0,
    "row_share": 0.8,
    "feature_share": 1.0,
    "seed": RANDOM_SEED,
}

# The supported settings for each family, with their defaults.
FAMILY_DEFAULTS = {
    "logistic": {
        "c": 0.1,
        "penalty": "l2",
        "l1_share": 0.5,
        "balanced": False,
        "intercept": True,
    },
    "forest": {
        "trees": 300,
        "max_depth": 20,
        "min_leaf": 2,
        "feature_subset": "sqrt",
        "seed": RANDOM_SEED,
    },
    "boosted": _BOOSTING_DEFAULTS,
    "boosted_sampled": {
        **_BOOSTING_DEFAULTS,
        "feature_share": 0.8,
        "min_leaf_weight": 1,
    },
    "boosted_leafy": {
        **_BOOSTING_DEFAULTS,
        "feature_share": 0.8,
        "max_depth": None,
        "leaves": 31,
        "min_leaf": 20,
        "l1": 1.0,
    },
    "boosted_smooth": {**_BOOSTING_DEFAULTS, "min_leaf": 50, "l2": 3.0},
    "neural": {
        "hidden_layers": (50,),
        "activation": "logistic",
        "alpha": 0.3,
        "optimiser": "adam",
        "rate": None,
        "schedule": "constant",
        "passes": 1000,
        "seed": RANDOM_SEED,
    },
}
# Settings that control the number of trees in a model.
ENSEMBLE_SIZE_SETTINGS = ("trees", "rounds")
# Allowed values for categorical settings.
SETTING_CHOICES = {
    "penalty": ("l2", "l1", "mixed", "none"),
    "feature_subset": tuple(FEATURE_SUBSETS),
    "activation": tuple(ACTIVATIONS),
    "optimiser": tuple(OPTIMISER_LEARNING_RATES),
    "schedule": tuple(LEARNING_RATE_SCHEDULES),
}
_COUNT_SETTINGS = (*ENSEMBLE_SIZE_SETTINGS, "max_depth", "leaves", "min_leaf", "passes")

# The column type of each setting in a hyperparameter search report.
SETTING_TYPES = {
    **dict.fromkeys([*_COUNT_SETTINGS, "seed"], "int"),
    **dict.fromkeys(
        ["c", "l1_share", "rate", "row_share", "feature_share", "alpha"], "double"
    ),
    **dict.fromkeys(["min_leaf_weight", "min_gain", "l1", "l2"], "double"),
    **dict.fromkeys(SETTING_CHOICES, "string"),
    **dict.fromkeys(["balanced", "intercept"], "boolean"),
    "hidden_layers": "array<int>",
}


@dataclass(frozen=True)
class FitRequest:
    """A request to fit one model on all rows of ``train``.

    A booster warm-starts from ``start``, the same model fitted with fewer rounds. If ``calibrate_on`` is set,
    an isotonic calibrator is fitted on those held-out rows.
    """

    learner: Learner
    train: TrainingSet
    start: Forecaster | None = None
    calibrate_on: TrainingSet | None = None


class ModelSpec(Protocol):
    """A learner or an ensemble of learners. It declares its fits up front so that they can share passes over the data."""

    def orders(self, train: TrainingSet) -> Mapping[Hashable, FitRequest]:
        """Return a fit request for each component model."""

    def combine(
        self, train: TrainingSet, fitted: Mapping[Hashable, Forecaster]
    ) -> Forecaster:
        """Combine the models fitted for :meth:`orders` into one forecaster."""


class Learner:
    """A model family with its settings, such as ``Learner("forest", trees=100)``."""

    def __init__(self, family: str, **settings: Any):
        if family not in FAMILY_DEFAULTS:
            raise ValueError(
                f"Unknown model family {family!r}; choose from {list(FAMILY_DEFAULTS)}"
            )
        if unknown := settings.keys() - FAMILY_DEFAULTS[family].keys():
            raise ValueError(
                f"{family} has no setting {sorted(unknown)}; it has {list(FAMILY_DEFAULTS[family])}"
            )
        for name, value in settings.items():
            if name in SETTING_CHOICES and value not in SETTING_CHOICES[name]:
                raise ValueError(
                    f"Unknown {name} {value!r}; choose from {SETTING_CHOICES[name]}"
                )
            if name in _COUNT_SETTINGS and value is not None and value < 1:
                raise ValueError(f"{name} must be at least 1, not {value}")
        self.family = family
        self.settings = {**FAMILY_DEFAULTS[family], **settings}
        if "hidden_layers" in settings:
            self.settings["hidden_layers"] = tuple(settings["hidden_layers"])

    def __repr__(self) -> str:
        return f"Learner({self.family!r}, {', '.join(f'{name}={value!r}' for name, value in self.settings.items())})"

    def using(self, **overrides: Any) -> Learner:
        """Return a copy with the given settings overridden."""
        return Learner(self.family, **{**self.settings, **overrides})

    def with_trees(self, num_trees: int | None) -> Learner:
        """Return a copy with exactly ``num_trees`` trees or rounds, if it is given and the family is tree-based."""
        return self.using(
            **{
                name: num_trees
                for name in ENSEMBLE_SIZE_SETTINGS
                if num_trees is not None and name in self.settings
            }
        )

    def effective(self) -> dict[str, Any]:
        """Return the settings, with ``None`` for those that cannot affect the model."""
        settings, unused = self.settings, []
        if self.family == "logistic":
            unused = {"none": ["c", "l1_share"], "mixed": []}.get(
                settings["penalty"], ["l1_share"]
            )
        elif (
            settings.get("leaves")
            and settings["max_depth"]
            and settings["leaves"] >= 2 ** settings["max_depth"]
        ):
            unused = ["leaves"]
        return {**settings, **dict.fromkeys(unused)}

    def identity(self, num_features: int) -> Hashable:
        """Return a deduplication key, equal for learners that produce the same model on ``num_features`` features."""
        settings = self.effective()
        if self.family == "forest":
            settings["feature_subset"] = FEATURE_SUBSETS[settings["feature_subset"]](
                num_features
            )
        return self.family, *settings.items()

    def most_nodes(self, num_rows: int) -> float:
        """Return an upper bound on the number of tree nodes in a model fitted on ``num_rows`` rows."""
        settings = self.settings
        if not (
            num_trees := sum(settings.get(name, 0) for name in ENSEMBLE_SIZE_SETTINGS)
        ):
            return 0
        leaves_at_max_depth = (
            2 ** settings["max_depth"] if settings["max_depth"] else math.inf
        )
        return (
            2
            * num_trees
            * min(
                leaves_at_max_depth,
                settings.get("leaves") or math.inf,
                max(1, num_rows / settings["min_leaf"]),
            )
        )

    def orders(self, train: TrainingSet) -> dict[str, FitRequest]:
        return {self.family: FitRequest(self, train)}

    def combine(
        self, train: TrainingSet, fitted: Mapping[str, Forecaster]
    ) -> Forecaster:
        return fitted[self.family]

"""Default models and hyperparameter search spaces for the training jobs."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from matchcast.ml.learners import ENSEMBLE_SIZE_SETTINGS, Learner

_NO_SUBSAMPLING = {"row_share": 1.0, "feature_share": 1.0}

# The five models trained for each segment of the all-pairs forecast.
PANEL = {
    "logistic": Learner("logistic", c=0.1),
    "forest": Learner("forest", trees=300, max_depth=10, min_leaf=1),
    "boosted": Learner(
        "boosted", rounds=300, max_depth=5, rate=0.05, **_NO_SUBSAMPLING
    ),
    "boosted_sampled": Learner("boosted_sampled", rounds=300, max_depth=5, rate=0.05),
    "boosted_leafy": Learner("boosted_leafy", rounds=300, max_depth=5, rate=0.05),
}
CALIBRATED_IN_PANEL = ("logistic", "forest", "boosted")

# Base learners for the voting and stacking ensembles on career features.
VOTING_MEMBERS = {
    "forest": Learner("forest", trees=200, max_depth=10, min_leaf=1),
    "boosted": Learner("boosted", rounds=200, rate=0.1, **_NO_SUBSAMPLING),
    "boosted_sampled": Learner("boosted_sampled", rounds=200, rate=0.1),
    "boosted_leafy": Learner("boosted_leafy", rounds=200, rate=0.1),
}

# Base learners for the stacking ensemble on basic features.
STACK_MEMBERS = {
    "logistic": Learner("logistic"),
    "forest": Learner("forest", trees=200, max_depth=8),
    "boosted": Learner("boosted", max_depth=3),
}

_SAMPLE_FRACTIONS = [0.8, 0.9, 1.0]
_SUBSETS = ["sqrt", "log2", "all"]
_LEAF_COUNTS = [31, 63, 127]

# Parameter grids for the holdout forecast's tuned suite, scored by log loss.
_SUITE_BOOSTING = {
    "rounds": [200, 300, 500],
    "rate": [0.01, 0.05, 0.1],
    "max_depth": [3, 5, 8],
    "row_share": _SAMPLE_FRACTIONS,
}
SUITE_GRIDS = {
    "logistic": {"c": [0.01, 0.1, 1, 10], "penalty": ["l1", "l2"]},
    "forest": {
        "trees": [200, 300, 500],
        "max_depth": [5, 8, 10, 15],
        "min_leaf": [1, 2, 4],
    },
    "boosted": _SUITE_BOOSTING,
    "boosted_sampled": {**_SUITE_BOOSTING, "feature_share": _SAMPLE_FRACTIONS},
    "boosted_leafy": {
        **_SUITE_BOOSTING,
        "max_depth": [3, 5, 8, None],
        "leaves": _LEAF_COUNTS,
    },
    "boosted_smooth": {**_SUITE_BOOSTING, "l2": [1, 3, 5, 10]},
}

# Parameter grids for the model comparison, evaluated by Brier score.
_EXPERIMENT_BOOSTING = {
    "rounds": [100, 200, 300],
    "rate": [0.01, 0.05, 0.1, 0.2],
    "max_depth": [3, 5, 7],
    "row_share": _SAMPLE_FRACTIONS,
}
EXPERIMENT_GRIDS = {
    "logistic": {
        "c": [0.001, 0.01, 0.1, 1, 10, 100],
        "penalty": ["l1", "l2", "mixed", "none"],
        "balanced": [False, True],
    },
    "forest": {
        "trees": [100, 200, 300],
        "max_depth": [5, 10, 15, 20, None],
        "min_leaf": [1, 2, 4],
        "feature_subset": _SUBSETS,
    },
    "boosted": {**_EXPERIMENT_BOOSTING, "min_leaf": [1, 2, 4]},
    "boosted_sampled": {
        **_EXPERIMENT_BOOSTING,
        "min_leaf_weight": [1, 3, 5],
        "min_gain": [0, 0.1, 0.2],
        "feature_share": _SAMPLE_FRACTIONS,
    },
    "boosted_leafy": {
        **_EXPERIMENT_BOOSTING,
        "max_depth": [3, 5, 7, None],
        "leaves": _LEAF_COUNTS,
        "min_leaf": [20, 40, 60],
        "feature_share": _SAMPLE_FRACTIONS,
    },
    "neural": {
        "hidden_layers": [(50,), (100,), (50, 50), (100, 50)],
        "activation": ["relu", "tanh", "logistic"],
        "alpha": [0.0001, 0.001, 0.01],
        "schedule": ["constant", "adaptive"],
        "optimiser": ["adam", "sgd"],
    },
}

# Search spaces for a single model on career features, keyed by tuning method. All are scored by accuracy.
_GRID_BOOSTING = {**_EXPERIMENT_BOOSTING, "rate": [0.01, 0.05, 0.1]}
_WIDE_SAMPLE_FRACTIONS = [0.5, 0.6, 0.7, 0.8, 0.9, 1.0]
_WIDE_BOOSTING = {
    "rounds": range(100, 1000, 50),
    "rate": [10 ** (step / 3 - 3) for step in range(10)],
    "max_depth": range(3, 12),
    "row_share": _WIDE_SAMPLE_FRACTIONS,
}
_RANGE_BOOSTING = {"rounds": (100, 500), "rate": (0.01, 0.3), "row_share": (0.7, 1.0)}
SINGLE_MODEL_SPACES = {
    "grid": {
        "forest": {**EXPERIMENT_GRIDS["forest"], "max_depth": [10, 20, 30]},
        "boosted": _GRID_BOOSTING,
        "boosted_sampled": {
            **_GRID_BOOSTING,
            "min_leaf_weight": [1, 3, 5],
            "feature_share": _SAMPLE_FRACTIONS,
        },
        "boosted_leafy": {
            **_GRID_BOOSTING,
            "max_depth": [3, 5, 7, None],
            "leaves": _LEAF_COUNTS,
            "feature_share": _SAMPLE_FRACTIONS,
        },
    },
    "random": {
        "forest": {
            "trees": range(100, 1000, 50),
            "max_depth": range(5, 35, 5),
            "min_leaf": range(1, 10),
            "feature_subset": _SUBSETS,
        },
        "boosted": {
            **_WIDE_BOOSTING,
            "rounds": range(100, 500, 50),
            "max_depth": range(3, 10),
        },
        "boosted_sampled": {
            **_WIDE_BOOSTING,
            "min_leaf_weight": range(1, 10),
            "min_gain": [0, 0.2, 0.4, 0.6, 0.8, 1.0],
            "feature_share": _WIDE_SAMPLE_FRACTIONS,
        },
        "boosted_leafy": {
            **_WIDE_BOOSTING,
            "max_depth": [*range(3, 12), None],
            "leaves": [15, 31, 63, 127, 255],
            "feature_share": _WIDE_SAMPLE_FRACTIONS,
        },
    },
    "adaptive": {
        "forest": {"trees": (100, 500), "max_depth": (5, 30), "min_leaf": (1, 5)},
        "boosted": {**_RANGE_BOOSTING, "max_depth": (3, 10)},
        "boosted_sampled": {
            **_RANGE_BOOSTING,
            "max_depth": (3, 10),
            "min_leaf_weight": (1, 10),
            "min_gain": (0.0, 1.0),
            "feature_share": (0.7, 1.0),
        },
        "boosted_leafy": {
            **_RANGE_BOOSTING,
            "leaves": (31, 255),
            "feature_share": (0.7, 1.0),
        },
    },
}

# Parameter ranges for the adaptive search over boosted trees, evaluated by Brier score.
_ADAPTIVE_BOOSTING = {
    "rounds": (100, 1000),
    "max_depth": (3, 10),
    "rate": (0.01, 0.3),
    "row_share": (0.6, 1.0),
    "feature_share": (0.6, 1.0),
}
_LEAF_PENALTIES = {"l1": (0.0, 10.0), "l2": (0.0, 10.0)}
ADAPTIVE_RANGES = {
    "boosted_sampled": {
        **_ADAPTIVE_BOOSTING,
        "min_leaf_weight": (1, 10),
        "min_gain": (0.0, 1.0),
        **_LEAF_PENALTIES,
    },
    "boosted_leafy": {
        **_ADAPTIVE_BOOSTING,
        "max_depth": [*range(1, 16), None],
        "leaves": (15, 255),
        "min_leaf": (5, 100),
        **_LEAF_PENALTIES,
    },
    "boosted_smooth": _ADAPTIVE_BOOSTING,
}


def with_trees(
    learners: Mapping[str, Learner], trees: int | None
) -> dict[str, Learner]:
    """Return the learners with their tree or round count set to ``trees``, or unchanged if it is ``None``."""
    return {name: learner.with_trees(trees) for name, learner in learners.items()}


def scale_tree_counts(
    space: Mapping[str, Sequence], trees: int | None
) -> dict[str, Sequence]:
    """Return the search space with its tree or round counts scaled so that the largest is ``trees``, if given."""
    counts = {
        name: space[name]
        for name in ENSEMBLE_SIZE_SETTINGS
        if trees is not None and name in space
    }
    return {
        **space,
        **{
            name: [math.ceil(n * trees / max(sizes)) for n in sizes]
            for name, sizes in counts.items()
        },
    }

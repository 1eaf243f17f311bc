"""Fitted models and DataFrame scoring. Scoring needs no shuffle, except with :mod:`.stored_trees`.

Linear models are evaluated as SQL expressions inside the JVM. Hundreds of deep trees far exceed what the JVM
can compile, so all other models score whole Arrow batches in one shared UDF that receives only the features.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.functions import double
from matchcast.ml.stored_trees import TreeSpan, StoredNodes, with_leaf_sums
from matchcast.ml.trees import binned, prune_to_depth, leaf_sums, find_root_indices


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def to_feature_matrix(features: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of feature vectors to a matrix of shape (features, rows)."""
    return np.ascontiguousarray(
        features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1).T
    )


def _sigmoid_in_place(inputs: np.ndarray) -> np.ndarray:
    inputs *= 0.5
    np.tanh(inputs, out=inputs)
    inputs *= 0.5
    inputs += 0.5
    return inputs


# Each activation function and its derivative in terms of its output. Either may modify its argument in place.
ACTIVATIONS = {
    "relu": (
        lambda inputs: np.maximum(inputs, 0, out=inputs),
        lambda outputs: outputs > 0,
    ),
    "tanh": (
        lambda inputs: np.tanh(inputs, out=inputs),
        lambda outputs: np.subtract(1, outputs**2, out=outputs),
    ),
    "logistic": (
        _sigmoid_in_place,
        lambda outputs: np.subtract(outputs, outputs**2, out=outputs),
    ),
}


class ScoringBatch:
    """A batch to score, with ``values`` of shape (features, rows) and a cache of results shared between models.

    ``sums`` are the leaf sum columns that :func:`with_stored_forest_sums` added for ``spans``.
    """

    def __init__(
        self,
        values: np.ndarray,
        spans: Sequence[tuple[Trees, TreeSpan]] = (),
        sums: Sequence[pa.Array] = (),
    ):
        self.values = values
        self.stored = dict(
            zip(
                spans,
                (
                    span_sums
                    for column in sums
                    for span_sums in to_feature_matrix(column)
                ),
                strict=True,
            )
        )
        self._known: dict[int, np.ndarray] = {}

    def once(self, component: object, compute: Callable[[], np.ndarray]) -> np.ndarray:
        """Return ``compute()``, cached by the identity of a component that models may share."""
        if id(component) not in self._known:
            self._known[id(component)] = compute()
        return self._known[id(component)]


class Forecaster(ABC):
    """A model that predicts the probability that team 1 wins from the ``features`` array."""

    @abstractmethod
    def chances(self, batch: ScoringBatch) -> np.ndarray:
        """Return the predicted probability for each row."""

    def sql(self) -> str | None:
        """Return the probability as a SQL expression, or ``None`` if the model does not support one."""
        return None

    def weights(self, features: Sequence[str]) -> dict[str, float]:
        """Return each input's importance or signed coefficient; empty if the model defines neither."""
        return {}

    def stored_spans(self) -> list[tuple[Trees, TreeSpan]]:
        """Return the table-backed tree spans whose leaf sums Spark must compute before :meth:`chances` is called."""
        return []


@dataclass
class ConstantModel(Forecaster):
    """Predicts the same probability for every game. Used when the training data has a single class."""

    value: float

    def chances(self, batch: ScoringBatch) -> np.ndarray:
        return np.full(batch.values.shape[1], self.value)

    def sql(self) -> str:
        return double(self.value)


@dataclass
class PassthroughModel(Forecaster):
    """Passes through a feature that is already a probability, such as another model's prediction."""

    feature: int

    def chances(self, batch: ScoringBatch) -> np.ndarray:
        return batch.values[self.feature]


@dataclass
class LogisticModel(Forecaster):
    """A logistic regression model, with the final mean penalised ``loss`` and ``gradient_norm`` from training."""

    coefficients: list[float]
    intercept: float
    loss: float | None = None
    gradient_norm: float | None = None

    def chances(self, batch: ScoringBatch) -> np.ndarray:
        return self.chances_from(batch.values)

    def chances_from(self, inputs: Iterable[np.ndarray]) -> np.ndarray:
        """Compute probabilities from one input array per coefficient."""
        terms = (
            weight * values
            for weight, values in zip(self.coefficients, inputs, strict=True)
        )
        return sigmoid(sum(terms, self.intercept))

    def sql(self) -> str:
        terms = [
            f"features[{i}] * {double(weight)}"
            for i, weight in enumerate(self.coefficients)
        ]
        return f"(1 / (1 + exp(-({' + '.join([double(self.intercept), *terms])}))))"

    def weights(self, features: Sequence[str]) -> dict[str, float]:
        return dict(zip(features, self.coefficients))


@dataclass(eq=False)
class Trees(Forecaster):
    """A tree ensemble in the :mod:`.trees` node layout, with split gains per tree and feature.

    A feature's importance is its fraction of the total gain.
    """

    thresholds: np.ndarray
    nodes: np.ndarray | StoredNodes
    gains: np.ndarray

    def __len__(self) -> int:
        return len(self.gains)

    def bins(self, batch: ScoringBatch) -> np.ndarray:
        """Return the batch's bin indices, with shape (features, rows)."""
        return batch.once(
            self.thresholds, lambda: binned(batch.values, self.thresholds)
        )

    def leaf_sums(self, batch: ScoringBatch) -> np.ndarray:
        """Return the sum of leaf values for each row."""
        if spans := self.stored_spans():
            return batch.stored[spans[0]]
        return batch.once(self.nodes, lambda: leaf_sums(self.nodes, self.bins(batch)))

    def span_sums(self, batch: ScoringBatch, span: TreeSpan) -> np.ndarray:
        """Return each row's sum of leaf values over the trees in ``span``, pruned to the span's depth."""
        if self.stored_spans():
            return batch.stored[self, span]
        (start, end, depth), offsets = span, np.append(
            find_root_indices(self.nodes), len(self.nodes)
        )
        return leaf_sums(
            prune_to_depth(self.nodes[offsets[start] : offsets[end]], depth),
            self.bins(batch),
        )

    def stored_spans(self) -> list[tuple[Trees, TreeSpan]]:
        return (
            []
            if isinstance(self.nodes, np.ndarray)
            else [(self, (0, len(self), math.inf))]
        )

    def chances(self, batch: ScoringBatch) -> np.ndarray:
        return self.chances_from(self.leaf_sums(batch), len(self))

    @abstractmethod
    def chances_from(self, sums: np.ndarray, num_trees: int) -> np.ndarray:
        """Convert leaf value sums over the first ``num_trees`` trees to probabilities."""

    def weights(self, features: Sequence[str]) -> dict[str, float]:
        return dict(
            zip(features, (self.gains.sum(axis=0) / (self.gains.sum() or 1.0)).tolist())
        )


@dataclass(eq=False)
class RandomForestModel(Trees):
    """A random forest that averages its trees' predictions. Each leaf stores its win rate minus 0.5."""

    def chances_from(self, sums: np.ndarray, num_trees: int) -> np.ndarray:
        return 0.5 + sums / num_trees


@dataclass(eq=False)
class GradientBoostedModel(Trees):
    """Gradient-boosted trees whose leaf values are added to the ``base`` log odds."""

    base: float

    def chances_from(self, sums: np.ndarray, num_trees: int) -> np.ndarray:
        return sigmoid(self.base + sums)

    def after_rounds(self, rounds: int) -> GradientBoostedModel:
        """Return the model truncated to at most ``rounds`` boosting rounds."""
        if rounds >= len(self):
            return self
        return replace(
            self,
            nodes=self.nodes[: find_root_indices(self.nodes)[rounds]],
            gains=self.gains[:rounds],
        )


@dataclass(eq=False)
class NeuralNetworkModel(Forecaster):
    """A feed-forward network. Each layer is a weight matrix with one row per input and a final row of biases."""

    layers: list[np.ndarray]
    activation: str
    passes: int

    def chances(self, batch: ScoringBatch) -> np.ndarray:
        activations, (activate, _) = batch.values.T, ACTIVATIONS[self.activation]
        for layer in self.layers[:-1]:
            activations = activate(activations @ layer[:-1] + layer[-1])
        # Round because the low-order bits of a matrix product depend on the row's position in its batch.
        return sigmoid(
            activations @ self.layers[-1][:-1, 0] + self.layers[-1][-1, 0]
        ).round(12)


@dataclass
class Isotonic:
    """A non-decreasing probability mapping: linear between its ``knots`` and constant outside their range."""

    knots: list[float]
    rates: list[float]

    @classmethod
    def mean(cls, calibrators: Sequence[Isotonic]) -> Isotonic:
        """Average several calibrators. The result is also isotonic."""
        knots = np.unique(
            np.concatenate([calibrator.knots for calibrator in calibrators])
        )
        return cls(
            knots.tolist(),
            np.mean(
                [calibrator.at(knots) for calibrator in calibrators], axis=0
            ).tolist(),
        )

    def at(self, probabilities: np.ndarray) -> np.ndarray:
        """Return the calibrated probabilities."""
        return np.interp(probabilities, self.knots, self.rates).clip(0.0, 1.0)


@dataclass
class CalibratedModel(Forecaster):
    """Applies isotonic calibration to a base forecaster's probabilities."""

    base: Forecaster
    isotonic: Isotonic

    def chances(self, batch: ScoringBatch) -> np.ndarray:
        return self.isotonic.at(self.base.chances(batch))

    def weights(self, features: Sequence[str]) -> dict[str, float]:
        return self.base.weights(features)

    def stored_spans(self) -> list[tuple[Trees, TreeSpan]]:
        return self.base.stored_spans()


@dataclass
class Average(Forecaster):
    """An ensemble that predicts the unweighted mean of its members' probabilities."""

    members: dict[str, Forecaster]

    def chances(self, batch: ScoringBatch) -> np.ndarray:
        return np.minimum(
            sum(member.chances(batch) for member in self.members.values())
            / len(self.members),
            1.0,
        )

    def sql(self) -> str | None:
        terms = [member.sql() for member in self.members.values()]
        return (
            None
            if None in terms
            else f"least(({' + '.join(terms)}) / {len(terms)}, 1D)"
        )

    def stored_spans(self) -> list[tuple[Trees, TreeSpan]]:
        return [
            span for member in self.members.values() for span in member.stored_spans()
        ]


@dataclass
class StackingModel(Forecaster):
    """A logistic meta-model whose inputs are the members' probabilities."""

    members: dict[str, Forecaster]
    meta: LogisticModel

    def chances(self, batch: ScoringBatch) -> np.ndarray:
        return self.meta.chances_from(
            member.chances(batch) for member in self.members.values()
        )

    def weights(self, features: Sequence[str]) -> dict[str, float]:
        return self.meta.weights(list(self.members))

    def stored_spans(self) -> list[tuple[Trees, TreeSpan]]:
        return [
            span for member in self.members.values() for span in member.stored_spans()
        ]


def with_stored_forest_sums(
    df: DataFrame, forecasters: Iterable[Forecaster]
) -> tuple[DataFrame, list[tuple[Trees, TreeSpan]]]:
    """Add a leaf sum column per required stored forest. Return the DataFrame and the spans those columns cover."""
    spans_by_forest = defaultdict(list)
    for forest, span in dict.fromkeys(
        pair for forecaster in forecasters for pair in forecaster.stored_spans()
    ):
        spans_by_forest[forest].append(span)
    for i, (forest, spans) in enumerate(spans_by_forest.items()):
        df = with_leaf_sums(
            df,
            forest.nodes,
            spans,
            partial(_bin_features, forest.thresholds),
            f"_sums_{i}",
        )
    return df, [
        (forest, span) for forest, spans in spans_by_forest.items() for span in spans
    ]


def _bin_features(thresholds: np.ndarray, features: pa.Array) -> np.ndarray:
    return binned(to_feature_matrix(features), thresholds)


def with_probabilities(
    df: DataFrame, forecasters: Sequence[Forecaster], output_col: str = "chances"
) -> DataFrame:
    """Set ``output_col`` to an array of each forecaster's probability. Requires a ``features`` column."""
    expressions = [forecaster.sql() for forecaster in forecasters]
    if None not in expressions:
        return df.withColumn(output_col, F.expr(f"array({', '.join(expressions)})"))
    leaf_sums_df, spans = with_stored_forest_sums(df, forecasters)
    sum_cols = leaf_sums_df.columns[len(df.columns) :]

    def predict_batch(features: pa.Array, *sums: pa.Array) -> pa.Array:
        batch = ScoringBatch(to_feature_matrix(features), spans, sums)
        probs = np.column_stack(
            [forecaster.chances(batch) for forecaster in forecasters]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(probs) + 1, dtype=np.int32) * len(forecasters), probs.ravel()
        )

    return leaf_sums_df.withColumn(
        output_col, F.arrow_udf(predict_batch, "array<double>")("features", *sum_cols)
    ).drop(*sum_cols)


def score(df: DataFrame, forecasters: Mapping[str, Forecaster]) -> DataFrame:
    """Add a probability column named after each forecaster. Requires a ``features`` column."""
    scored_df = with_probabilities(df, list(forecasters.values()), "_chances")
    return scored_df.selectExpr(
        *df.columns,
        *[f"_chances[{i}] AS `{name}`" for i, name in enumerate(forecasters)],
    )


def get_feature_importances(
    forecaster: Forecaster, features: Sequence[str]
) -> list[tuple[str, float]]:
    """Return a forecaster's inputs with their absolute weights, in descending order of weight."""
    importances = [
        (name, abs(weight)) for name, weight in forecaster.weights(features).items()
    ]
    return sorted(importances, key=lambda item: (-item[1], item[0]))

"""Feed-forward neural networks with L2 regularisation.

Each pass sums the loss and its gradient over all rows, and the optimiser takes one full-batch step. No step
depends on how the rows are partitioned or ordered. Training stops when the objective plateaus or the pass limit
is reached, and returns the best weights seen.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from copy import copy
from itertools import pairwise

import numpy as np

from matchcast.ml.forecasters import ACTIVATIONS, sigmoid
from matchcast.ml.passes import BLOCK_ROWS, Fit, ShardState, Shard

# Default learning rates for Adam (Kingma and Ba, 2015) and gradient descent with Nesterov momentum.
OPTIMISER_LEARNING_RATES = {"adam": 0.003, "sgd": 0.1}
# On a plateau, a constant schedule stops training. An adaptive one first divides the rate by five, this many times.
LEARNING_RATE_SCHEDULES = {"constant": 0, "adaptive": 3}

# The objective has plateaued when this many consecutive passes fail to lower it by MIN_LOSS_IMPROVEMENT in total.
# Momentum alone can delay improvement for a dozen passes.
MAX_PASSES_WITHOUT_IMPROVEMENT = 25
MIN_LOSS_IMPROVEMENT = 1e-4

# ``alpha`` scales the penalty relative to the summed loss of this many rows, or of all rows if there are fewer.
PENALTY_ROWS = 200

_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.999


def compute_weight_penalty(
    layers: Sequence[np.ndarray], alpha: float, rows: int
) -> float:
    """Return the L2 penalty added to the mean log loss. Biases are not penalised."""
    return (
        alpha
        * sum(float(np.square(layer[:-1]).sum()) for layer in layers)
        / (2 * min(PENALTY_ROWS, rows))
    )


def compute_loss_and_gradients(
    layers: Sequence[np.ndarray],
    activation: str,
    inputs: np.ndarray,
    labels: np.ndarray,
) -> tuple[float, list[np.ndarray]]:
    """Compute the summed log loss and its gradient for each layer by back-propagation.

    Row blocks are processed in place at the precision of the inputs, then accumulated in double precision.
    """
    activate, derivative = ACTIVATIONS[activation]
    *hidden, output = layers
    block_starts = range(0, len(labels), BLOCK_ROWS)
    ones = np.ones(BLOCK_ROWS, inputs.dtype)
    # Adding a full array is faster than broadcasting a short row, and a matrix product is faster than an outer product.
    biases = [np.tile(layer[-1], (BLOCK_ROWS, 1)) for layer in hidden]
    padded_weights = np.vstack([output[:-1].T, np.zeros_like(output[:-1].T)])
    padded_errors = np.zeros((BLOCK_ROWS, 2), inputs.dtype)
    error_buffer = np.empty((BLOCK_ROWS, 1), inputs.dtype)
    log_odds = np.empty(len(labels), inputs.dtype)
    gradients = [
        np.empty((len(block_starts), *layer.shape), inputs.dtype) for layer in layers
    ]
    for block_index, start in enumerate(block_starts):
        block = slice(start, start + BLOCK_ROWS)
        activations = [inputs[block]]
        rows = min(BLOCK_ROWS, len(labels) - start)
        for layer, bias in zip(hidden, biases):
            pre_activation = activations[-1] @ layer[:-1]
            pre_activation += bias[:rows]
            activations.append(activate(pre_activation))
        np.add(activations[-1] @ output[:-1, 0], output[-1, 0], out=log_odds[block])
        errors = error_buffer[:rows]
        padded_errors[:rows, 0] = np.subtract(
            sigmoid(log_odds[block]), labels[block], out=errors[:, 0]
        )
        for depth in reversed(range(len(layers))):
            np.matmul(
                activations[depth].T, errors, out=gradients[depth][block_index, :-1]
            )
            np.matmul(ones[:rows], errors, out=gradients[depth][block_index, -1])
            if depth:
                errors = (
                    padded_errors[:rows] @ padded_weights
                    if depth == len(hidden)
                    else np.dot(errors, layers[depth][:-1].T)
                )
                errors *= derivative(activations[depth])
    losses = np.logaddexp(0, (1 - 2 * labels) * log_odds)
    loss = sum(
        losses[start : start + BLOCK_ROWS].sum(dtype=float) for start in block_starts
    )
    return loss, [
        block_gradients.sum(axis=0, dtype=float) for block_gradients in gradients
    ]


class NeuralNetworkFit(Fit):
    """Trains one network on the given folds, whose total row count is ``rows``."""

    def __init__(
        self,
        folds: Sequence[int],
        rows: int,
        width: int,
        hidden_layers: Sequence[int],
        activation: str,
        alpha: float,
        optimiser: str,
        rate: float | None,
        schedule: str,
        passes: int,
        seed: int,
    ):
        self.folds = folds
        self.rows = rows
        self.activation = activation
        self.alpha = alpha
        self.optimiser = optimiser
        self.rate = rate or OPTIMISER_LEARNING_RATES[optimiser]
        self.cuts_left = LEARNING_RATE_SCHEDULES[schedule]
        self.passes, self.max_passes = 0, passes
        self.shapes = [
            (fan_in + 1, fan_out)
            for fan_in, fan_out in pairwise([width, *hidden_layers, 1])
        ]
        # Glorot uniform initialisation (Glorot and Bengio, 2010).
        rng = np.random.default_rng(seed)
        self.weights = _flatten_layers(
            [
                rng.uniform(-1, 1, shape) * math.sqrt(6 / sum(shape))
                for shape in self.shapes
            ]
        )
        self.penalised = _flatten_layers(
            [np.indices(shape)[0] < shape[0] - 1 for shape in self.shapes]
        )
        self.mean = self.mean_square = np.zeros(len(self.weights))
        self.best, self.lowest = self.weights, math.inf
        self.mark, self.marked_at = math.inf, 0
        self.effort = passes * len(self.weights) / 100

    @property
    def wanted(self) -> int:
        return (
            1 + len(self.weights)
            if self.passes < self.max_passes and self.cuts_left >= 0
            else 0
        )

    def for_one_pass(self) -> NeuralNetworkFit:
        """Return a copy without the optimiser state, since tasks only need the weights."""
        task_fit = copy(self)
        task_fit.weights = self.weights.astype(np.float32)
        task_fit.penalised = task_fit.mean = task_fit.mean_square = task_fit.best = None
        return task_fit

    def sums(self, shard: Shard, state: ShardState) -> np.ndarray:
        """Return the loss followed by the flattened gradient, computed in single precision."""
        if not state:
            inputs = np.ascontiguousarray(shard.values.T, np.float32)
            labels = shard.labels
            if len(row_indices := shard.rows_in(self.folds)) < len(labels):
                inputs = inputs.take(row_indices, axis=0, mode="wrap")
                labels = labels.take(row_indices, mode="wrap")
            state.update(inputs=inputs, labels=labels.astype(np.float32))
        layers = self._layers(self.weights.astype(np.float32))
        loss, gradients = compute_loss_and_gradients(
            layers, self.activation, state["inputs"], state["labels"]
        )
        return np.append(loss, _flatten_layers(gradients))

    def advance(self, update: np.ndarray) -> None:
        self.passes += 1
        objective = update[0] / self.rows + compute_weight_penalty(
            self._layers(self.weights), self.alpha, self.rows
        )
        if objective < self.lowest:
            self.best, self.lowest = self.weights, objective
        if objective < self.mark - MIN_LOSS_IMPROVEMENT:
            self.mark, self.marked_at = objective, self.passes
        elif self.passes - self.marked_at >= MAX_PASSES_WITHOUT_IMPROVEMENT:
            self.rate, self.cuts_left, self.marked_at = (
                self.rate / 5,
                self.cuts_left - 1,
                self.passes,
            )
        penalty_gradient = (
            self.alpha / min(PENALTY_ROWS, self.rows) * self.penalised * self.weights
        )
        new_weights = self.weights - self.rate * self._direction(
            update[1:] / self.rows + penalty_gradient
        )
        # Flush tiny weights to zero. Those of inactive units decay into subnormal floats, which are very slow on CPUs.
        self.weights = np.where(np.abs(new_weights) < 1e-9, 0.0, new_weights)

    def outcome(self) -> list[tuple[list[np.ndarray], str, int]]:
        return [(self._layers(self.best), self.activation, self.passes)]

    def _direction(self, gradient: np.ndarray) -> np.ndarray:
        if self.optimiser == "sgd":
            self.mean = _MOMENTUM * self.mean + gradient
            return _MOMENTUM * self.mean + gradient
        self.mean = _MOMENTUM * self.mean + (1 - _MOMENTUM) * gradient
        self.mean_square = (
            _SQUARE_MOMENTUM * self.mean_square + (1 - _SQUARE_MOMENTUM) * gradient**2
        )
        gradient_rms = (
            np.sqrt(self.mean_square / (1 - _SQUARE_MOMENTUM**self.passes)) + 1e-8
        )
        return self.mean / (1 - _MOMENTUM**self.passes) / gradient_rms

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        end_offsets = np.cumsum([math.prod(shape) for shape in self.shapes]).tolist()
        return [
            weights[end - math.prod(shape) : end].reshape(shape)
            for shape, end in zip(self.shapes, end_offsets)
        ]


def _flatten_layers(layers: Sequence[np.ndarray]) -> np.ndarray:
    return np.concatenate([layer.ravel() for layer in layers])

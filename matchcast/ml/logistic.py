"""Logistic regression over a full regularisation path, using proximal Newton steps with a line search.

Matchup features are nearly or exactly collinear, because they include differences alongside both of their terms.
First-order solvers therefore stop too early or need a thousand passes. Instead, each pass aggregates the loss,
gradient and Hessian at one point per penalty. These define a quadratic subproblem with one unknown per feature,
which is solved exactly. The aggregates do not depend on the penalty, so each solver continues from the best point
evaluated by any of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from matchcast.ml.forecasters import sigmoid
from matchcast.ml.passes import Fit, ShardState, Shard

# A fit has converged when no entry of the minimum-norm subgradient of its mean objective exceeds this.
TOLERANCE = 1e-9
MAX_PASSES = 100

# Exactly collinear features make the Hessian singular. Damping shortens steps but does not move the optimum.
_DAMPING = 1e-11
# Objectives within this tolerance differ only by rounding error, so the smaller gradient norm breaks the tie.
_LOSS_TOLERANCE = 1e-14


@dataclass(frozen=True)
class _LossEvaluation:
    """The mean weighted log loss, gradient and Hessian at a coefficient vector (intercept last)."""

    at: np.ndarray
    loss: float
    gradient: np.ndarray
    curvature: np.ndarray


class _PenalisedSolver:
    """Proximal Newton solver for one pair of per-coefficient L1 and L2 penalties."""

    def __init__(self, l1: np.ndarray, l2: np.ndarray):
        self.l1, self.l2 = l1, l2
        self.best = self.trial = np.zeros(len(l1))
        self.objective = self.gradient_norm = np.inf

    def learn(self, points: Sequence[_LossEvaluation]) -> None:
        """Take a Newton step from the best point, or halve the last step if no point is an improvement."""
        best_point = None
        for point in points:
            objective, norm = self._judge(point)
            wins_tiebreak = (
                objective <= self.objective + _LOSS_TOLERANCE
                and norm < self.gradient_norm
            )
            if objective < self.objective - _LOSS_TOLERANCE or wins_tiebreak:
                best_point, self.best, self.objective, self.gradient_norm = (
                    point,
                    point.at,
                    objective,
                    norm,
                )
        if best_point is None:
            self.trial = (self.trial + self.best) / 2
        elif self.gradient_norm > TOLERANCE:
            hessian = best_point.curvature + np.diag(self.l2 + _DAMPING)
            linear_term = (
                hessian @ self.best - best_point.gradient - self.l2 * self.best
            )
            self.trial = _solve_l1_quadratic(hessian, linear_term, self.l1, self.best)

    def _judge(self, point: _LossEvaluation) -> tuple[float, float]:
        gradient = point.gradient + self.l2 * point.at
        subgradient = gradient + np.where(
            point.at == 0,
            -gradient.clip(-self.l1, self.l1),
            self.l1 * np.sign(point.at),
        )
        return (
            point.loss + self.l1 @ np.abs(point.at) + self.l2 @ point.at**2 / 2,
            np.abs(subgradient).max(),
        )


class LogisticPath(Fit):
    """Minimises the class-weighted log loss on the given folds for each pair of L1 and L2 ``penalties``."""

    def __init__(
        self,
        folds: Sequence[int],
        width: int,
        label_weights: Sequence[float],
        penalties: Sequence[tuple[float, float]],
        intercept: bool,
    ):
        self.folds = folds
        self.label_weights = np.array(label_weights)
        self.intercept = intercept
        penalty_mask = np.append(np.ones(width), 0.0)
        self.descents = [
            _PenalisedSolver(l1 * penalty_mask, l2 * penalty_mask)
            for l1, l2 in penalties
        ]
        self.trials = np.zeros((1, width + 1))
        self.passes = 0
        self.effort = len(penalties) * width * 10

    @property
    def wanted(self) -> int:
        return self.trials.size * (self.trials.shape[1] + 2)

    def sums(self, shard: Shard, state: ShardState) -> np.ndarray:
        """Return one matrix per trial point: the loss in row 0, the gradient in row 1, then the Hessian."""
        if not state:
            row_indices = shard.rows_in(self.folds)
            inputs = np.vstack(
                [
                    shard.values[:, row_indices],
                    np.full(len(row_indices), float(self.intercept)),
                ]
            )
            state.update(inputs=inputs, labels=shard.labels[row_indices])
        inputs = state["inputs"]
        labels = state["labels"]
        weights = self.label_weights[state["labels"]]
        sums = np.empty((len(self.trials), len(inputs) + 2, len(inputs)))
        for trial_sums, trial in zip(sums, self.trials):
            log_odds = trial @ inputs
            probabilities = sigmoid(log_odds)
            trial_sums[0] = weights @ np.logaddexp(0, (1 - 2 * labels) * log_odds)
            trial_sums[1] = inputs @ (weights * (probabilities - labels))
            scaled_inputs = inputs * np.sqrt(
                weights * probabilities * (1 - probabilities)
            )
            trial_sums[2:] = scaled_inputs @ scaled_inputs.T
        return sums

    def advance(self, update: np.ndarray) -> None:
        points = [
            _LossEvaluation(trial, sums[0, 0], sums[1], sums[2:])
            for trial, sums in zip(self.trials, update)
        ]
        for solver in self._unfinished():
            solver.learn(points)
        self.passes += 1
        self.trials = np.reshape(
            [solver.trial for solver in self._unfinished()], (-1, self.trials.shape[1])
        )

    def outcome(self) -> list[tuple[list[float], float, float, float]]:
        """Return the coefficients, intercept, objective and gradient norm for each penalty pair."""
        return [
            (
                solver.best[:-1].tolist(),
                float(solver.best[-1]),
                float(solver.objective),
                float(solver.gradient_norm),
            )
            for solver in self.descents
        ]

    def _unfinished(self) -> list[_PenalisedSolver]:
        return [
            solver
            for solver in self.descents
            if solver.gradient_norm > TOLERANCE and self.passes < MAX_PASSES
        ]


def _solve_l1_quadratic(
    hessian: np.ndarray, linear_term: np.ndarray, l1: np.ndarray, x: np.ndarray
) -> np.ndarray:
    """Minimise ``x @ hessian @ x / 2 - linear_term @ x + l1 @ abs(x)`` with an active-set method starting at ``x``.

    With the signs of the non-zero entries fixed, the minimiser solves a linear system. If the step towards it
    would flip a sign, the first entry to cross zero leaves the active set. Otherwise, the inactive entry that most
    violates the optimality conditions enters it.
    """
    signs, active = np.sign(x), (x != 0) | (l1 == 0)
    for _ in range(100 * len(x)):
        candidate = np.zeros(len(x))
        candidate[active] = np.linalg.solve(
            hessian[np.ix_(active, active)], (linear_term - l1 * signs)[active]
        )
        if len(sign_flips := np.flatnonzero(l1 * signs * candidate < 0)):
            step_sizes = x[sign_flips] / (x - candidate)[sign_flips]
            x, active[sign_flips[step_sizes.argmin()]] = (
                x + step_sizes.min() * (candidate - x),
                False,
            )
            continue
        x = candidate
        residual = linear_term - hessian @ candidate
        violations = np.where(active, 0, np.abs(residual) - l1)
        if violations.max() < 1e-12:
            break
        active[violations.argmax()], signs[violations.argmax()] = True, np.sign(
            residual[violations.argmax()]
        )
    return x

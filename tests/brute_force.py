"""Brute-force reference implementations for validating the distributed algorithms."""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Callable, Mapping

import numpy as np
import pandas as pd


def logistic_coefficients(
    features, labels, c: float, intercept: bool = True, weights=1.0
) -> np.ndarray:
    """Fit L2-regularised logistic regression with Newton's method and return the coefficients, intercept last.

    The objective is ``c`` times the summed log loss plus half the squared L2 norm of the feature coefficients.
    """
    features = np.asarray(features, float)
    labels = np.asarray(labels, float)
    penalty_mask = np.append(np.ones(features.shape[1]), [0.0] * intercept)
    design = np.column_stack([features, np.ones((len(features), int(intercept)))])
    coefs = np.zeros(design.shape[1])
    for _ in range(40):
        probs = sigmoid(design @ coefs)
        gradient = c * design.T @ (weights * (probs - labels)) + penalty_mask * coefs
        hessian = c * (design.T * (weights * probs * (1 - probs))) @ design + np.diag(
            penalty_mask
        )
        coefs -= np.linalg.solve(hessian, gradient)
    return coefs


def sparse_logistic_probabilities(
    features, labels, c: float, l1_ratio: float
) -> np.ndarray:
    """Fit an L1 or elastic-net logistic model by proximal gradient descent and return training-set probabilities."""
    design = np.column_stack([features, np.ones(len(features))])
    labels = np.asarray(labels, float)
    penalty_mask = np.append(np.ones(design.shape[1] - 1), 0.0)
    coefs = np.zeros(design.shape[1])
    step = 1 / (c * np.linalg.norm(design, 2) ** 2 / 4 + 1)
    for _ in range(30_000):
        coefs -= step * (
            c * design.T @ (sigmoid(design @ coefs) - labels)
            + (1 - l1_ratio) * penalty_mask * coefs
        )
        coefs = np.sign(coefs) * np.maximum(
            np.abs(coefs) - step * l1_ratio * penalty_mask, 0
        )
    return sigmoid(design @ coefs)


def logistic_forecast(
    train: pd.DataFrame, test: pd.DataFrame, features: list[str], weights=1.0
) -> np.ndarray:
    """Predict probabilities for ``test`` with the standard logistic model, standardised and fitted on ``train``.

    Training rows with weight 0 contribute only to the standardisation.
    """
    mean = train[features].mean()
    scale = train[features].std(ddof=0).replace(0.0, 1.0)
    coefs = logistic_coefficients(
        (train[features] - mean) / scale, train.label, 0.1, weights=weights
    )
    return sigmoid(
        ((test[features] - mean) / scale).to_numpy() @ coefs[:-1] + coefs[-1]
    )


def sigmoid(values):
    return 1 / (1 + np.exp(-values))


def brier(predictions: pd.DataFrame) -> float:
    return ((predictions.pred - predictions.label) ** 2).mean()


def auc(predictions: pd.DataFrame) -> float:
    positives, negatives = (
        predictions.pred[predictions.label == label].to_numpy() for label in (1, 0)
    )
    return (np.sign(positives[:, None] - negatives[None]).mean() + 1) / 2


def isotonic(predictions: pd.DataFrame, probs) -> np.ndarray:
    """Calibrate ``probs`` with an isotonic regression of ``label`` on ``pred`` (pool adjacent violators)."""
    totals = predictions.groupby("pred").label.agg(["sum", "count"])
    pools: list[np.ndarray] = []
    for wins, games in totals.to_numpy(float):
        pool = np.array([wins, games, 1])
        while pools and pools[-1][0] / pools[-1][1] >= pool[0] / pool[1]:
            pool += pools.pop()
        pools.append(pool)
    return np.interp(
        probs,
        totals.index,
        [wins / games for wins, games, points in pools for _ in range(int(points))],
    )


def slot_win_probabilities(
    bracket: Mapping[str, tuple], win_probability: Callable[[int, int], float]
) -> Counter:
    """Compute each team's probability of winning each slot by enumerating all tournament outcomes.

    ``bracket`` maps slots, in playing order, to their two sides. A side is an earlier slot, a team id or ``None``.
    """
    probs = Counter()
    for picks in itertools.product((0, 1), repeat=len(bracket)):
        winners, outcome_prob = {}, 1.0
        for (slot, sides), pick in zip(bracket.items(), picks):
            teams = [winners.get(side, side) for side in sides]
            winner, loser = teams[pick], teams[1 - pick]
            winners[slot] = loser if winner is None else winner
            outcome_prob *= 0.5 if None in teams else win_probability(winner, loser)
        probs.update(
            {
                slot_winner: outcome_prob
                for slot_winner in winners.items()
                if slot_winner[1] is not None
            }
        )
    return probs


def best_first_tree(
    values, thresholds, grad, hess, max_leaves, min_leaf_rows, l1, l2
) -> dict[str, tuple]:
    """Grow a tree leaf-wise with an exhaustive split search.

    Return a mapping from each node's path to its row mask and split gain (``None`` for leaves).
    """

    def leaf_score(mask):
        return max(abs(grad[mask].sum()) - l1, 0) ** 2 / (hess[mask].sum() + l2)

    def find_best_split(mask):
        left_masks = [
            mask & (column <= cutoff)
            for column, cutoffs in zip(values.T, thresholds)
            for cutoff in cutoffs
        ]
        splits = [
            (left, mask & ~left)
            for left in left_masks
            if min_leaf_rows <= left.sum() <= mask.sum() - min_leaf_rows
        ]
        candidates = [
            (leaf_score(left) + leaf_score(right) - leaf_score(mask), left, right)
            for left, right in splits
        ]
        return max(
            candidates, key=lambda candidate: candidate[0], default=(0.0, None, None)
        )

    tree = {"T": (np.ones(len(grad), bool), None)}
    frontier = {"T": find_best_split(tree["T"][0])}
    while (
        len(frontier) < max_leaves
        and frontier[path := max(frontier, key=lambda path: frontier[path][0])][0]
        > 1e-10
    ):
        gain, *child_masks = frontier.pop(path)
        tree[path] = tree[path][0], gain
        for side, mask in zip("LR", child_masks):
            tree[path + side], frontier[path + side] = (mask, None), find_best_split(
                mask
            )
    return tree

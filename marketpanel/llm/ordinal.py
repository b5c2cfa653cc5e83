"""Cumulative-link regression (McCullagh, "Regression Models for Ordinal Data", 1980).

All grades share one score `x . weights`, and `P(grade >= k) = sigmoid(score - threshold[k])` with
thresholds that increase with the grade.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from marketpanel.llm.text_features import FEATURE_BITS, SparseRows

# Weights below this fraction of the largest magnitude are pruned as noise.
_PRUNING_THRESHOLD = 0.01
# Additive smoothing: a feature needs about this many rows for a reliable log-count ratio.
_SMOOTHING = 60
_REFITS = 2
# Relative loss improvement at which a fit stops. Feature selection can use a looser tolerance.
_TOLERANCE, _ROUGH_TOLERANCE = 1e-4, 1e-2


@dataclass(frozen=True)
class OrdinalModel:
    """`thresholds[k]` separates `grades[k]` from the next grade. `weights` align with `columns`."""

    grades: np.ndarray
    thresholds: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Return the probability of each grade for each row."""
        weights = np.zeros(2**FEATURE_BITS)
        weights[self.columns] = self.weights
        tail_probs = _sigmoid(features.times(weights)[:, None] - self.thresholds)
        return -np.diff(tail_probs, prepend=1.0, append=0.0)


def fit_ordinal(
    features: SparseRows, ratings: np.ndarray, penalty: float
) -> OrdinalModel:
    """Fit `ratings` by maximum likelihood with an L2 `penalty` on the scaled weights.

    Features are initially scaled by their log-count ratio across grades (Wang and Manning,
    "Baselines and Bigrams", 2012). Each refit prunes weak features and rescales the rest based on
    their previous weights, so a few predictive words can get large weights while noise gets none.
    """
    grades, levels = np.unique(ratings, return_inverse=True)
    if len(grades) == 1:
        return OrdinalModel(grades, np.zeros(0), np.zeros(0, int), np.zeros(0))
    scales = _max_log_count_ratios(features, levels)
    for _ in range(_REFITS):
        _, columns, weights = _fit(features, levels, scales, penalty, _ROUGH_TOLERANCE)
        magnitudes = np.abs(weights)
        scales[columns] = np.sqrt(magnitudes) * (
            magnitudes > _PRUNING_THRESHOLD * magnitudes.max(initial=0)
        )
        features = features.only(scales > 0)
    return OrdinalModel(grades, *_fit(features, levels, scales, penalty, _TOLERANCE))


def _fit(
    features: SparseRows,
    levels: np.ndarray,
    scales: np.ndarray,
    penalty: float,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit once and return the thresholds, the columns with a nonzero scale, and their weights."""
    columns = scales.nonzero()[0]
    n_thresholds = levels.max()
    scales, dense_weights = scales[columns], np.zeros(len(scales))

    def compute_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum([params[0], *np.logaddexp(0, params[1:n_thresholds])])

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[n_thresholds:]
        bounds = np.array([-np.inf, *compute_thresholds(params), np.inf])
        dense_weights[columns] = weights * scales
        score = features.times(dense_weights)
        lower_margin = score - bounds[levels]
        upper_margin = bounds[levels + 1] - score
        # Factor sigmoid(lower_margin) - sigmoid(-upper_margin) to avoid catastrophic cancellation.
        gap_factor = -np.expm1(-(lower_margin + upper_margin))
        nll = (
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(gap_factor)
        )
        grad_lower, grad_upper = (
            1 - 1 / gap_factor - _sigmoid(-m) for m in (lower_margin, upper_margin)
        )

        grad_weights = (
            features.transposed().times(grad_lower - grad_upper)[columns] * scales
        )
        grad_thresholds = (
            np.bincount(levels, grad_upper)[:-1] - np.bincount(levels, grad_lower)[1:]
        )
        grad_steps = np.cumsum(grad_thresholds[::-1])[::-1] * [
            1,
            *_sigmoid(params[1:n_thresholds]),
        ]
        gradient = np.concatenate((grad_steps, grad_weights + 2 * penalty * weights))
        return nll.sum() + penalty * weights @ weights, gradient

    solution = _minimize_lbfgs(
        loss_and_grad, np.zeros(n_thresholds + len(columns)), tolerance
    )
    return compute_thresholds(solution), columns, solution[n_thresholds:] * scales


def _max_log_count_ratios(features: SparseRows, levels: np.ndarray) -> np.ndarray:
    """Return each column's maximum absolute one-vs-rest log-count ratio, with smoothing.

    A column that occurs in only one row gets 0, since it cannot generalize to other rows.
    """
    occurrences = features._replace(
        values=np.ones(len(features.values), bool)
    ).transposed()
    totals = occurrences.times(np.ones(features.count))
    max_log_ratios = np.zeros(len(totals))
    for level in range(levels.max() + 1):
        counts = occurrences.times((levels == level).astype(float))
        prior = (counts.sum() + 1) / (totals.sum() + 2)
        ratio = (counts / prior + _SMOOTHING) / (
            (totals - counts) / (1 - prior) + _SMOOTHING
        )
        max_log_ratios = np.maximum(max_log_ratios, np.abs(np.log(ratio)))
    return max_log_ratios * (totals > 1)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _minimize_lbfgs(
    loss_and_grad: Callable, params: np.ndarray, tolerance: float
) -> np.ndarray:
    """Run L-BFGS until the relative loss improvement is at most `tolerance`."""
    loss, gradient = loss_and_grad(params)
    history = deque(maxlen=10)
    while True:
        direction, alphas = gradient.copy(), []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= (step @ grad_diff) / (grad_diff @ grad_diff)
        else:
            direction /= max(np.linalg.norm(gradient), 1.0)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))

        next_loss, next_gradient = loss_and_grad(params - direction)
        while not next_loss <= loss - 1e-4 * (direction @ gradient):
            direction /= 2
            next_loss, next_gradient = loss_and_grad(params - direction)
        if loss - next_loss <= tolerance * (loss + 1):
            return params - direction
        if direction @ (gradient - next_gradient) > 0:
            history.append((-direction, next_gradient - gradient))
        params = params - direction
        loss = next_loss
        gradient = next_gradient

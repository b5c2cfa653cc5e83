"""GARCH(1, 1) with variance targeting, fitted per ticker.

Let m be the mean squared return. Then v(1) = m and v(t + 1) = m (1 - a - b) + a r(t)^2 + b v(t).
Equivalently, v(t) = m + a s(t), where s is the sum of past shocks r^2 - m with decay factor b. The
recursion is therefore computed once per b and reused for every a.
"""

import numpy as np
from pyspark.sql import DataFrame

from marketpanel.operators.histories import Columns, History, map_histories
from marketpanel.operators.returns import clipped_daily_returns

MAX_PERSISTENCE = 0.999

# The likelihood can have several local maxima, so search the full range before refining the grid.
_COARSE_GRID = np.arange(50) * 0.02
_FINER_STEPS = (0.005, 0.001)
_RESULT_SCHEMA = (
    "day_count bigint, long_run_variance double, a double, b double, "
    "loss double, next_variance double"
)


def fit_garch(returns: DataFrame, min_days: int = 250) -> DataFrame:
    """Estimate `a` and `b` for each ticker and forecast its next-day variance.

    The fit minimizes `loss`, the mean of ln v + r^2 / v, which maximizes the Gaussian likelihood.
    """

    def fit_ticker(history: History) -> Columns | None:
        squared_returns = history["return_1"] ** 2
        if not squared_returns.any():
            return None
        long_run_variance = squared_returns.mean()
        normalized = squared_returns / long_run_variance
        loss, a, b = _search_grid(
            normalized.astype(np.float32), _COARSE_GRID, _COARSE_GRID
        )
        for step in _FINER_STEPS:
            offsets = np.arange(-4, 5) * step
            loss, a, b = _search_grid(normalized, a + offsets, b + offsets)
        return {
            "day_count": [len(squared_returns)],
            "long_run_variance": [long_run_variance],
            "a": [a],
            "b": [b],
            "loss": [loss + np.log(long_run_variance)],
            "next_variance": [
                long_run_variance
                * (1 + a * _compute_decayed_shocks(normalized, np.array([b]))[0, -1])
            ],
        }

    return map_histories(
        clipped_daily_returns(returns), fit_ticker, _RESULT_SCHEMA, min_days
    )


def _compute_decayed_shocks(
    squared_returns: np.ndarray, decays: np.ndarray
) -> np.ndarray:
    """Compute s(1) to s(T + 1) for each decay factor in O(log T) vectorized steps.

    `squared_returns` must be normalized to mean 1.
    """
    sums = np.zeros((len(decays), len(squared_returns) + 1))
    sums[:, 1:] = squared_returns - 1
    weights, shift = decays[:, None], 1
    while shift < sums.shape[1]:
        sums[:, shift:] += weights * sums[:, :-shift]
        weights, shift = weights**2, shift * 2
    return sums.astype(squared_returns.dtype)


def _search_grid(
    squared_returns: np.ndarray, a_values: np.ndarray, b_values: np.ndarray
) -> tuple[float, float, float]:
    """Return (loss, a, b) for the feasible grid point with the lowest loss."""
    b_values = b_values[(b_values >= 0) & (b_values <= MAX_PERSISTENCE)]
    results = []
    for b, shocks in zip(b_values, _compute_decayed_shocks(squared_returns, b_values)):
        feasible_a = a_values[(a_values >= 0) & (a_values + b <= MAX_PERSISTENCE)]
        if len(feasible_a):
            variances = (
                1 + feasible_a[:, None].astype(squared_returns.dtype) * shocks[:-1]
            )
            losses = (np.log(variances) + squared_returns / variances).mean(axis=1)
            results.append((float(losses.min()), feasible_a[losses.argmin()], b))
    return min(results)

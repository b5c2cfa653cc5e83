"""Detect calm and stressed market regimes with a two-state Gaussian hidden Markov model."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.operators.joins import attach_factors
from marketpanel.operators.returns import clipped_daily_returns
from marketpanel.schemas import FACTORS

_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 1e-4
# Variance floor for standardized features, which keeps a state from collapsing onto one day.
_MIN_VARIANCE = 0.01
# Allows for outliers in either state, so that a single shock is not classified as a regime.
_OUTLIER_ODDS = 0.1
_MIN_TICKERS = 3


def build_daily_market_features(returns: DataFrame, factors: DataFrame) -> DataFrame:
    """Aggregate returns to one row per date, with the factors and cross-sectional `dispersion`.

    Dispersion is the interquartile range of returns, which is robust to isolated bad prices.
    """
    quartiles = F.percentile_approx("return_1", [0.25, 0.75])
    dispersion = F.when(F.count("*") >= _MIN_TICKERS, quartiles[1] - quartiles[0])
    daily_stats = (
        clipped_daily_returns(returns)
        .groupBy("date")
        .agg(F.count("*").alias("ticker_count"), dispersion.alias("dispersion"))
    )
    return attach_factors(daily_stats, factors)


def market_regimes(returns: DataFrame, factors: DataFrame) -> DataFrame:
    """Return each day's `stress_probability` and `regime` ('calm' or 'stressed').

    Spark first aggregates to one row per day, so the fit's input is bounded by the number of dates.
    A day with missing factors or dispersion is classified from its remaining features and adjacent
    days. Labels use the full history, so they are retrospective and not a trading signal.
    """
    daily_features = build_daily_market_features(returns, factors)
    schema = daily_features.withColumn(
        "stress_probability", F.lit(None).cast("double")
    ).schema
    scored = daily_features.groupBy().applyInPandas(_with_stress_probability, schema)
    regime = F.when(F.col("stress_probability") > 0.5, "stressed").otherwise("calm")
    return scored.select(
        "date",
        "ticker_count",
        "dispersion",
        "mkt_rf",
        "stress_probability",
        regime.alias("regime"),
    )


def _with_stress_probability(days: pd.DataFrame) -> pd.DataFrame:
    """Run expectation-maximization, initializing the most turbulent 25% of days as stressed."""
    days = days.sort_values("date", ignore_index=True)
    features = days[[*FACTORS, "dispersion"]].astype(float)
    features = (features - features.mean()) / features.std().where(
        features.nunique() > 1
    )
    turbulence = features[list(FACTORS)].abs().sum(axis=1) + features[
        "dispersion"
    ].fillna(0)
    rolling_turbulence = turbulence.rolling(21, center=True, min_periods=1).mean()
    stress_prob = np.where(
        rolling_turbulence > rolling_turbulence.quantile(0.75), 0.9, 0.1
    )

    observed = features.notna().to_numpy()
    values = features.fillna(0).to_numpy()
    transitions = np.array([[0.95, 0.05], [0.05, 0.95]])
    for _ in range(_MAX_ITERATIONS):
        log_densities = np.column_stack(
            [_log_density(values, observed, p) for p in (1 - stress_prob, stress_prob)]
        )
        likelihoods = (
            np.exp(log_densities - log_densities.max(axis=1, keepdims=True))
            + _OUTLIER_ODDS
        )
        previous_prob, (stress_prob, transitions) = stress_prob, _forward_backward(
            likelihoods, transitions
        )
        if np.abs(stress_prob - previous_prob).max() < _CONVERGENCE_TOLERANCE:
            break
    labels_swapped = stress_prob @ (turbulence - turbulence.mean()) < 0
    return days.assign(
        stress_probability=1 - stress_prob if labels_swapped else stress_prob
    )


def _log_density(
    values: np.ndarray, observed: np.ndarray, state_probs: np.ndarray
) -> np.ndarray:
    """Return daily log densities, up to a constant, under a Gaussian weighted by `state_probs`."""
    weights = observed * state_probs[:, None]
    weights = weights / np.maximum(weights.sum(axis=0), 1e-12)
    squared_deviations = (values - (weights * values).sum(axis=0)) ** 2
    variances = np.maximum((weights * squared_deviations).sum(axis=0), _MIN_VARIANCE)
    return -0.5 * (observed * (squared_deviations / variances + np.log(variances))).sum(
        axis=1
    )


def _forward_backward(
    likelihoods: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each day's posterior probability of state 1 and the updated transition matrix."""
    step_matrices = transitions * likelihoods[:, None, :]
    step_matrices[0] = likelihoods[0]
    forward = _cumulative_matrix_products(step_matrices)[:, 0]
    reversed_steps = np.concatenate(
        [np.ones((1, 2, 2)), step_matrices[:0:-1].transpose(0, 2, 1)]
    )
    backward = _cumulative_matrix_products(reversed_steps)[::-1, 0]

    pair_weights = forward[:-1, :, None] * step_matrices[1:] * backward[1:, None, :]
    counts = 1 + (pair_weights / pair_weights.sum(axis=(1, 2), keepdims=True)).sum(
        axis=0
    )
    state_weights = forward * backward
    return state_weights[:, 1] / state_weights.sum(axis=1), counts / counts.sum(
        axis=1, keepdims=True
    )


def _cumulative_matrix_products(matrices: np.ndarray) -> np.ndarray:
    """Compute the prefix products of `matrices`, rescaling each to prevent underflow."""
    products, shift = matrices.copy(), 1
    while shift < len(products):
        products[shift:] = products[:-shift] @ products[shift:]
        products /= products.sum(axis=(1, 2), keepdims=True)
        shift *= 2
    return products

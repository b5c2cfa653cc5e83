"""Five-factor exposures per ticker, return attribution and factor premia."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.functions.dates import month_index, year_and_month
from marketpanel.functions.numeric import clipped
from marketpanel.operators.histories import Columns, History, map_histories
from marketpanel.operators.least_squares import (
    moments,
    pooled_moments,
    row_count,
    with_coefficients,
)
from marketpanel.schemas import BAR_KEY, FACTORS

BETAS = tuple(f"beta_{name}" for name in FACTORS)
MIN_DAYS = 60

_COEFFICIENTS = ("alpha", *BETAS)
# Clipping limits that prevent a single ticker from dominating a month's premia.
_MONTH_RETURN_LIMIT = 0.5
_BETA_LIMIT = 3
_MAX_HUBER_STEPS = 1000


def _drop_incomplete_rows(panel: DataFrame) -> DataFrame:
    return panel.select(*BAR_KEY, "return_1", *FACTORS).dropna()


def factor_betas(panel: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Regress each ticker's daily return on the factors, over its whole history."""
    ticker_moments = (
        _drop_incomplete_rows(panel)
        .groupBy("ticker")
        .agg(
            F.count("*").alias("day_count"),
            (F.min("return_1") < F.max("return_1")).alias("varies"),
            moments(FACTORS, "return_1"),
        )
    )
    fits = with_coefficients(
        ticker_moments.filter(F.col("day_count") >= min_days), _COEFFICIENTS
    )
    r_squared = F.when(F.col("varies"), F.col("r_squared"))
    return fits.select(
        "ticker", "day_count", *_COEFFICIENTS, r_squared.alias("r_squared")
    )


def rolling_factor_betas(
    panel: DataFrame, months: int = 12, min_days: int = MIN_DAYS
) -> DataFrame:
    """Compute `factor_betas` per ticker and month over the trailing `months`, inclusive."""
    fits = rolling_factor_fits(panel, months, min_days)
    return fits.select("ticker", "year", "month", "day_count", *_COEFFICIENTS)


def rolling_factor_fits(
    panel: DataFrame, months: int = 12, min_days: int = MIN_DAYS
) -> DataFrame:
    """Compute `rolling_factor_betas` along with each fit's `r_squared` and `squared_residuals`.

    Each window pools pre-aggregated monthly moments, so daily rows are read only once.
    """
    trailing_window = (
        Window.partitionBy("ticker")
        .orderBy(month_index(F.col("year"), F.col("month")))
        .rangeBetween(1 - months, 0)
    )
    rolling_moments = (
        _drop_incomplete_rows(panel)
        .groupBy("ticker", *year_and_month())
        .agg(moments(FACTORS, "return_1"))
        .withColumn("moments", pooled_moments(len(FACTORS), trailing_window))
        .withColumn("day_count", row_count())
    )
    return with_coefficients(
        rolling_moments.filter(F.col("day_count") >= min_days), _COEFFICIENTS
    )


def return_attribution(panel: DataFrame) -> DataFrame:
    """Decompose each daily return into alpha, `from_<factor>` contributions and a residual."""
    betas = factor_betas(panel).filter(F.isnotnull("alpha"))
    contributions = {
        f"from_{name}": F.col(f"beta_{name}") * F.col(name) for name in FACTORS
    }
    residual = F.col("return_1") - sum(contributions.values(), F.col("alpha"))
    attributed = (
        _drop_incomplete_rows(panel).join(betas, "ticker").withColumns(contributions)
    )
    return attributed.select(
        *BAR_KEY, "return_1", "alpha", *contributions, residual.alias("residual")
    )


def factor_premia(
    monthly_returns: DataFrame, rolling_betas: DataFrame, min_tickers: int = 8
) -> DataFrame:
    """Run a cross-sectional regression of each month's returns on the previous month's betas.

    This is the second pass of Fama and MacBeth (1973).
    """
    month = month_index(F.col("year"), F.col("month"))
    exposures = rolling_betas.filter(F.isnotnull("alpha")).select(
        "ticker",
        (month + 1).alias("held_in"),
        *(
            clipped(F.col(name), -_BETA_LIMIT, _BETA_LIMIT).alias(name)
            for name in BETAS
        ),
    )
    clipped_return = clipped(
        F.col("month_return"), -_MONTH_RETURN_LIMIT, _MONTH_RETURN_LIMIT
    )
    monthly_moments = (
        monthly_returns.filter(F.isnotnull("month_return"))
        .withColumns({"held_in": month, "outcome": clipped_return})
        .join(exposures, ["ticker", "held_in"])
        .groupBy("year", "month")
        .agg(F.count("*").alias("ticker_count"), moments(BETAS, "outcome"))
        .filter(F.col("ticker_count") >= min_tickers)
    )
    coefficient_names = ["intercept", *(f"premium_{name}" for name in FACTORS)]
    return with_coefficients(monthly_moments, coefficient_names).drop(
        "r_squared", "squared_residuals"
    )


def robust_factor_betas(
    panel: DataFrame, threshold: float = 0.02, min_days: int = MIN_DAYS
) -> DataFrame:
    """Compute `factor_betas` using the Huber loss, which grows linearly beyond `threshold`.

    `loss` is the mean loss at the minimum.
    """

    def fit(history: History) -> Columns:
        target = history["return_1"]
        design = np.column_stack(
            [np.ones(len(target)), *(history[name] for name in FACTORS)]
        )
        coefficients, loss = _huber_regression(design, target, threshold)
        coefficient_columns = dict(zip(_COEFFICIENTS, coefficients[:, None]))
        return {"day_count": [len(target)], **coefficient_columns, "loss": [loss]}

    double_fields = ", ".join(f"{name} double" for name in (*_COEFFICIENTS, "loss"))
    return map_histories(
        _drop_incomplete_rows(panel),
        fit,
        f"day_count bigint, {double_fields}",
        min_days,
    )


def _huber_regression(
    design: np.ndarray, target: np.ndarray, threshold: float
) -> tuple[np.ndarray, float]:
    """Minimize the mean Huber loss and return the coefficients and final loss.

    Each iteration tries several curvatures for the outliers. A curvature of 1 is reweighted least
    squares, which never increases the loss; 0 is a Newton step, which gives exact final convergence.
    """

    def compute_loss(coefficients: np.ndarray) -> float:
        abs_residuals = np.abs(target - design @ coefficients)
        clipped_residuals = np.minimum(abs_residuals, threshold)
        return float(
            np.mean(clipped_residuals * (abs_residuals - clipped_residuals / 2))
        )

    best_coefficients = np.zeros(design.shape[1])
    loss = compute_loss(best_coefficients)
    for _ in range(_MAX_HUBER_STEPS):
        residuals = target - design @ best_coefficients
        neg_gradient = design.T @ np.clip(residuals, -threshold, threshold)
        weights = threshold / np.maximum(np.abs(residuals), threshold)
        candidates = []
        for curvature in (1, 0.03, 1e-4, 0):
            hessian = (
                design.T * np.where(weights < 1, weights * curvature, 1)
            ) @ design
            candidates.append(
                best_coefficients
                + np.linalg.lstsq(hessian, neg_gradient, rcond=1e-14)[0]
            )
        losses = [compute_loss(candidate) for candidate in candidates]
        if not min(losses) < loss * (1 - 1e-14):
            break
        best_coefficients = candidates[np.argmin(losses)]
        loss = min(losses)
    return best_coefficients, loss

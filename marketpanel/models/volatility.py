"""Forecast next month's volatility with a single model pooled across tickers.

One month's volatility is noisy, so the model combines it with the ticker's longer-term averages,
like the heterogeneous autoregression of Corsi (2009). It is fitted in log space, which targets the
median and therefore a low absolute error.
"""

import datetime as dt
import logging
import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.functions.dates import month_index, year_and_month
from marketpanel.functions.numeric import clipped
from marketpanel.models.linear import LinearModel
from marketpanel.operators.least_squares import unpack_moment_matrices, moments, solve
from marketpanel.operators.periods import in_adjacent_month
from marketpanel.operators.returns import RETURN_LIMIT, clipped_daily_returns
from marketpanel.schemas import TRADING_DAYS_PER_YEAR
from marketpanel.storage.dataset import save_table
from marketpanel.storage.scratch import materialize

log = logging.getLogger(__name__)

_FEATURES = (
    "log_month",
    "log_typical",
    "log_month_end",
    "log_quarter",
    "log_year",
    "log_life",
)
_ANNUALIZATION_FACTOR = math.sqrt(TRADING_DAYS_PER_YEAR)
# Added before the log transform, so that a stale price does not become an extreme outlier.
_VOLATILITY_OFFSET = 0.05
_MIN_RETURNS_PER_MONTH = 10
_PENALTY = 2.0
_REWEIGHTING_ITERATIONS = 3
# Log-space residuals above this threshold are penalized linearly, as in the Huber loss.
_RESIDUAL_SCALE = 0.15


def _log_volatility(volatility: Column) -> Column:
    return F.log(volatility + _VOLATILITY_OFFSET)


def monthly_volatility(returns: DataFrame) -> DataFrame:
    """Compute `this_month`, `next_month` and backward-looking features per ticker and month."""
    abs_return = F.abs("return_1")
    recency_weight = F.pow(F.lit(1.1), F.dayofmonth("date"))
    monthly_stats = (
        clipped_daily_returns(returns)
        .groupBy("ticker", *year_and_month())
        .agg(
            F.count("*").alias("returns"),
            F.sqrt(TRADING_DAYS_PER_YEAR * F.avg(abs_return * abs_return)).alias(
                "this_month"
            ),
            _log_volatility(
                _ANNUALIZATION_FACTOR * F.avg(F.sqrt(abs_return)) ** 2
            ).alias("log_typical"),
            _log_volatility(
                _ANNUALIZATION_FACTOR
                * F.sum(recency_weight * abs_return)
                / F.sum(recency_weight)
            ).alias("log_month_end"),
        )
        .filter(F.col("returns") >= _MIN_RETURNS_PER_MONTH)
        .withColumn("log_month", _log_volatility(F.col("this_month")))
    )
    window = Window.partitionBy("ticker").orderBy(
        month_index(F.col("year"), F.col("month"))
    )
    return monthly_stats.withColumns(
        {
            "log_quarter": F.avg("log_typical").over(window.rangeBetween(-2, 0)),
            "log_year": F.avg("log_typical").over(window.rangeBetween(-11, 0)),
            "log_life": F.avg("log_month").over(window),
            "next_month": in_adjacent_month("this_month", 1),
        }
    )


def fit_volatility(monthly_stats: DataFrame) -> LinearModel:
    """Fit a model to `monthly_volatility` rows by iteratively reweighted least squares.

    One bad price inflates a whole month's volatility, so each iteration downweights the months with
    large residuals in the previous one. With no training data, logs a warning and returns a naive
    model that repeats the current month.
    """
    training = monthly_stats.filter(F.isnotnull("next_month")).withColumn(
        "goal", _log_volatility(F.col("next_month"))
    )
    model = LinearModel(0.0, {"log_month": 1.0})
    weight = F.lit(1.0)
    for _ in range(_REWEIGHTING_ITERATIONS):
        weighted = training.withColumn("weight", weight)
        count, sums = weighted.agg(
            F.count("*"), moments(_FEATURES, "goal", "weight")
        ).first()
        if not count:
            log.warning(
                "No month to learn from; the forecast only repeats the current month"
            )
            break
        (coefficients,) = solve(
            unpack_moment_matrices(np.array([sums])), _PENALTY / count
        )
        model = LinearModel.of(coefficients, _FEATURES)
        weight = _RESIDUAL_SCALE / F.greatest(
            F.abs(F.col("goal") - model.score()), F.lit(_RESIDUAL_SCALE)
        )
    return model


def forecast(model: LinearModel) -> Column:
    """Return the model's forecast for a `monthly_volatility` row, clipped to the feasible range."""
    return clipped(
        F.exp(model.score()) - _VOLATILITY_OFFSET,
        0.0,
        RETURN_LIMIT * _ANNUALIZATION_FACTOR,
    )


def forecast_volatility(returns: DataFrame, folder: str, cutoff: dt.date) -> DataFrame:
    """Train on the months that ended before `cutoff` and forecast from the cutoff month onward.

    Saves the model to `folder`, along with a `metrics` table containing `training_months` and the
    mean absolute errors of the model and of a naive baseline that repeats the current month.
    """
    monthly_stats = materialize(monthly_volatility(returns))
    month = month_index(F.col("year"), F.col("month"))
    cutoff_month = month_index(F.lit(cutoff.year), F.lit(cutoff.month))
    training = monthly_stats.filter(
        (month + 1 < cutoff_month) & F.isnotnull("next_month")
    )
    model = fit_volatility(training)
    model.save(returns.sparkSession, folder)

    scored = monthly_stats.filter(month >= cutoff_month).select(
        "ticker",
        "year",
        "month",
        "this_month",
        "next_month",
        forecast(model).alias("forecast"),
    )
    metrics = scored.agg(
        F.lit(training.count()).cast("bigint").alias("training_months"),
        F.count("next_month").alias("months"),
        F.avg(F.abs(F.col("forecast") - F.col("next_month"))).alias("model_error"),
        F.avg(F.abs(F.col("this_month") - F.col("next_month"))).alias("naive_error"),
    )
    log.info(
        "Volatility in unseen months: %s",
        save_table(metrics, folder, "metrics").first(),
    )
    return scored

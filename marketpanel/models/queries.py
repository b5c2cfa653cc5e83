"""Query entry points that run the models on the input tables in `data_dir`.

Fitted models are written to a scratch folder. To persist one, call the model directly with your
own output folder.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketpanel.market import Market
from marketpanel.models import (
    backtest,
    direction,
    garch,
    next_return,
    regimes,
    styles,
    volatility,
)
from marketpanel.research.exposures import factor_betas
from marketpanel.storage.scratch import scratch_folder

# Models evaluated on a holdout set are trained only on data known before this date.
HOLDOUT_START = dt.date(2024, 1, 1)


def next_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next-day returns with a model that is refitted every year."""
    panel = Market(spark, data_dir).panel()
    return next_return.predict_next_returns(panel, scratch_folder(spark, "model"))


def direction_model(
    spark: SparkSession, data_dir: str, cutoff: dt.date = HOLDOUT_START
) -> DataFrame:
    """Predict the probability of a positive next-day return over the holdout period."""
    panel = Market(spark, data_dir).panel()
    return direction.predict_direction(panel, scratch_folder(spark, "model"), cutoff)


def volatility_forecast(
    spark: SparkSession, data_dir: str, cutoff: dt.date = HOLDOUT_START
) -> DataFrame:
    """Forecast each ticker's next-month volatility over the holdout period."""
    returns = Market(spark, data_dir).returns()
    return volatility.forecast_volatility(
        returns, scratch_folder(spark, "model"), cutoff
    )


def garch_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model for each ticker and forecast its next-day variance."""
    return garch.fit_garch(Market(spark, data_dir).returns())


def exposure_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers into five investment styles by their factor exposures."""
    betas = factor_betas(Market(spark, data_dir).panel())
    return styles.exposure_clusters(betas, scratch_folder(spark, "model"))


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each day as calm or stressed based on the factors and return dispersion."""
    market = Market(spark, data_dir)
    return regimes.market_regimes(market.returns(), market.factors())


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly refitted models per index list, returning yearly results net of costs."""
    market = Market(spark, data_dir)
    folder = scratch_folder(spark, "model")
    return backtest.WalkForward().run(market.panel(), market.snapshots(), folder)

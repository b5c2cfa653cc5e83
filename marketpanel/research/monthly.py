"""Bars, returns and factors at monthly frequency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.dates import year_and_month
from marketpanel.functions.numeric import relative_change
from marketpanel.operators.periods import in_adjacent_month
from marketpanel.schemas import FACTORS


def _date_if_not_null(measure: str) -> Column:
    return F.when(F.isnotnull(measure), F.col("date"))


def monthly_bars(bars: DataFrame) -> DataFrame:
    """Resample daily bars to one bar per ticker and month, ignoring nulls in each measure."""
    return bars.groupBy("ticker", *year_and_month()).agg(
        F.min_by("open", _date_if_not_null("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", _date_if_not_null("close")).alias("close"),
        F.max_by("adj_close", _date_if_not_null("adj_close")).alias("adj_close"),
        F.try_sum("volume").alias("volume"),
        F.count("*").alias("bar_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def monthly_returns(bars: DataFrame) -> DataFrame:
    """Return each ticker's last `close` per month and its month-over-month `month_return`."""
    closes = (
        bars.filter(F.isnotnull("close"))
        .groupBy("ticker", *year_and_month())
        .agg(F.max_by("close", "date").alias("close"))
    )
    month_return = relative_change(F.col("close"), in_adjacent_month("close", -1))
    return closes.withColumn("month_return", month_return)


def monthly_factors(factors: DataFrame) -> DataFrame:
    """Compound the daily factor returns per month. `factor_days` counts the days included."""
    compounded = [(F.product(F.col(name) + 1) - 1).alias(name) for name in FACTORS]
    return factors.groupBy(*year_and_month()).agg(
        *compounded, F.count("*").alias("factor_days")
    )


def monthly_panel(bars: DataFrame, factors: DataFrame) -> DataFrame:
    """Left-join the monthly returns with each month's compounded factors."""
    returns = monthly_returns(bars)
    # The monthly factors have one row per month, so they are small enough to broadcast.
    panel = returns.join(
        F.broadcast(monthly_factors(factors)), ["year", "month"], "left"
    )
    return panel.select(*returns.columns, *FACTORS, "factor_days").fillna(
        {"factor_days": 0}
    )

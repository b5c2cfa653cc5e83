"""Daily and monthly cross-sectional rankings and statistics.

Group sizes grow with the number of tickers, so ranking uses `choose_group_strategy`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.functions.dates import year_and_month
from marketpanel.functions.numeric import clipped, rounded
from marketpanel.operators.ordered_groups import (
    choose_group_strategy,
    percentile_from_ranks,
)
from marketpanel.operators.returns import non_null_daily_returns
from marketpanel.schemas import BAR_KEY
from marketpanel.storage.scratch import materialize


def top_movers(returns: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top gainers (`side` 'up') and losers ('down'), breaking ties by ticker."""
    daily_return = F.col("return_1")
    # Round so that floating-point noise does not break ties between equal returns.
    rank_window = Window.partitionBy("date", "side").orderBy(
        -rounded(F.abs(daily_return), 10), "ticker"
    )
    # Spark applies the limit before the shuffle too, so no task sorts a whole day.
    return (
        returns.filter(daily_return != 0)
        .withColumn("side", F.when(daily_return > 0, "up").otherwise("down"))
        .select(
            "date",
            "side",
            F.row_number().over(rank_window).alias("place"),
            "ticker",
            daily_return,
        )
        .filter(F.col("place") <= top_n)
    )


def liquidity_rank(bars: DataFrame) -> DataFrame:
    """Compute each ticker's monthly traded value, rank (`place`) and `share` of the total."""
    month_keys = ["year", "month"]
    traded_values = materialize(
        bars.filter((F.col("close") > 0) & (F.col("volume") >= 0))
        .groupBy(*year_and_month(), "ticker")
        .agg(
            F.count("*").alias("bar_count"),
            F.sum(F.col("close") * F.col("volume")).alias("traded_value"),
        )
        .withColumn("rounded", F.round("traded_value", 2))
    )
    # The totals have one row per month, so they are small enough to broadcast.
    totals = F.broadcast(
        traded_values.groupBy(*month_keys).agg(F.sum("traded_value").alias("total"))
    )
    ranked = choose_group_strategy(traded_values, month_keys).ranked(
        traded_values, month_keys, "rounded"
    )
    return ranked.join(totals, month_keys).select(
        *month_keys,
        "ticker",
        "bar_count",
        "traded_value",
        (F.col("rounded_above") + 1).alias("place"),
        F.try_divide("traded_value", "total").alias("share"),
    )


def standard_scores(
    returns: DataFrame, signal: str = "return_21", tail: float = 0.01
) -> DataFrame:
    """Winsorize `signal` at each day's exact `tail` percentiles (`clipped`) and add a `z_score`."""
    values = materialize(returns.select(*BAR_KEY, signal).filter(F.isnotnull(signal)))
    numbered = choose_group_strategy(values, ["date"]).numbered(
        values, ["date"], [signal, "ticker"]
    )
    bounds = numbered.groupBy("date").agg(
        percentile_from_ranks(signal, tail).alias("low"),
        percentile_from_ranks(signal, 1 - tail).alias("high"),
    )
    # Both aggregates have one row per date, so they are small enough to broadcast.
    winsorized = values.join(F.broadcast(bounds), "date").select(
        *BAR_KEY, clipped(F.col(signal), F.col("low"), F.col("high")).alias("clipped")
    )
    daily_stats = winsorized.groupBy("date").agg(
        F.avg("clipped").alias("mean"),
        F.when(F.min("clipped") < F.max("clipped"), F.stddev_samp("clipped")).alias(
            "deviation"
        ),
    )
    z_score = F.try_divide(F.col("clipped") - F.col("mean"), F.col("deviation"))
    with_stats = winsorized.join(F.broadcast(daily_stats), "date")
    return with_stats.select(*BAR_KEY, "clipped", z_score.alias("z_score"))


def sector_returns(returns: DataFrame, sectors: DataFrame) -> DataFrame:
    """Compute the mean and exact median daily return per sector, using 'unknown' if missing."""
    group_keys = ["sector", "date"]
    with_sector = non_null_daily_returns(returns).join(sectors, "ticker", "left")
    values = materialize(with_sector.fillna({"sector": "unknown"}))
    numbered = choose_group_strategy(values, group_keys).numbered(
        values, group_keys, ["return_1", "ticker"]
    )
    return numbered.groupBy(*group_keys).agg(
        F.count("*").alias("ticker_count"),
        F.avg("return_1").alias("mean_return"),
        percentile_from_ranks("return_1", 0.5).alias("median_return"),
    )

"""Volatility and downside risk metrics for ticker returns."""

import math
from itertools import accumulate

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.operators.histories import Columns, History, map_histories
from marketpanel.operators.returns import non_null_daily_returns, ticker_window
from marketpanel.schemas import BAR_KEY, HORIZONS, TRADING_DAYS_PER_YEAR

# Absolute tolerance for floating-point comparisons.
_TOLERANCE = 1e-12

_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# A KLL sketch of this size has a rank error below 0.04%, with 99% confidence.
_SKETCH_SIZE = 8192
_SKETCH_SHARDS = 256


def rolling_volatility(
    returns: DataFrame, windows: tuple[int, ...] = (21, 63)
) -> DataFrame:
    """Compute `volatility_<n>`, the annualized standard deviation of the last n daily returns.

    The result is null unless all n returns are non-null. Spark re-aggregates a sliding frame for
    every row, so the frame is limited to a short block. Each window then combines the within-block
    and between-block variances.
    """
    window_spec = ticker_window()
    block_size = max(size for size in range(1, 11) if math.gcd(*windows) % size == 0)
    block_frame = window_spec.rowsBetween(1 - block_size, 0)
    is_full = F.count("return_1").over(block_frame) == block_size
    block_stats = returns.select(
        *BAR_KEY,
        F.avg("return_1").over(block_frame).alias("mean_0"),
        F.when(is_full, F.var_pop("return_1").over(block_frame)).alias("variance_0"),
    ).withColumns(
        {
            f"{stat}_{lag}": F.lag(f"{stat}_0", lag).over(window_spec)
            for stat in ("mean", "variance")
            for lag in range(block_size, max(windows), block_size)
        }
    )

    def compute_volatility(window_size: int) -> Column:
        lags = range(0, window_size, block_size)
        mean_diffs = [F.col(f"mean_{lag}") - F.col("mean_0") for lag in lags]
        within = sum(F.col(f"variance_{lag}") for lag in lags)
        diff_sum = sum(mean_diffs)
        between = sum(diff * diff for diff in mean_diffs) - diff_sum * diff_sum / len(
            lags
        )
        variance = (within + between) * block_size / (window_size - 1)
        return F.sqrt(TRADING_DAYS_PER_YEAR * variance).alias(
            f"volatility_{window_size}"
        )

    return block_stats.select(*BAR_KEY, *map(compute_volatility, windows))


def ewma_volatility(returns: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute annualized volatility from an EWMA of all squared returns to date."""

    def update(variance: float, squared_return: float) -> float:
        return decay * variance + (1 - decay) * squared_return

    def compute_volatility(history: History) -> Columns:
        variances = np.fromiter(
            accumulate((history["return_1"] ** 2).tolist(), update), float
        )
        return {
            "date": history["date"],
            "volatility": np.sqrt(TRADING_DAYS_PER_YEAR * variances),
        }

    return map_histories(
        non_null_daily_returns(returns),
        compute_volatility,
        "date date, volatility double",
    )


def value_at_risk(
    returns: DataFrame, window: int = 250, min_history: int = 100
) -> DataFrame:
    """Compute historical 95% VaR and expected shortfall from up to `window` preceding returns.

    A day is flagged as a `breach` if its loss exceeds the value at risk.
    """

    def compute_tail_risk(history: History) -> Columns:
        values = history["return_1"]
        day_indices = np.arange(min_history, len(values))
        tail_sizes = np.ceil(np.minimum(day_indices, window) / 20).astype(int)
        # Row i holds the returns before day i. Early rows are padded with inf, which sorts last.
        padded = np.concatenate([np.full(window, np.inf), values[:-1]])
        tails = np.sort(sliding_window_view(padded, window)[min_history:])[
            :, : tail_sizes[-1]
        ]
        cutoff_indices = (np.arange(len(day_indices)), tail_sizes - 1)
        threshold = tails[cutoff_indices]
        tail_mean = tails.cumsum(axis=1)[cutoff_indices] / tail_sizes
        return {
            "date": history["date"][day_indices],
            "return_1": values[day_indices],
            "var_95": -threshold,
            "shortfall_95": -np.minimum(tail_mean, threshold),
            "breach": threshold - values[day_indices] > _TOLERANCE,
        }

    schema = (
        "date date, return_1 double, var_95 double, shortfall_95 double, breach boolean"
    )
    return map_histories(
        non_null_daily_returns(returns), compute_tail_risk, schema, min_history + 1
    )


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each ticker's maximum adjusted-close drawdown with peak, trough and recovery dates."""
    price = F.col("adj_close")
    date = F.col("date")
    window_spec = ticker_window()
    full_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_trough = (F.col("deepest") > 0) & (
        F.col("deepest") - F.col("drawdown") <= _TOLERANCE
    )
    drawdowns = (
        bars.filter(price > 0)
        .withColumn("peak", F.max(price).over(window_spec))
        .withColumn("drawdown", 1 - price / F.col("peak"))
        .withColumn("deepest", F.max("drawdown").over(full_frame))
        .withColumn(
            "trough", F.min(F.when(is_trough, F.struct(date, "peak"))).over(full_frame)
        )
    )
    at_peak = price >= F.col("trough.peak")
    return drawdowns.groupBy("ticker").agg(
        F.max("drawdown").alias("max_drawdown"),
        F.min(F.when(at_peak, date)).alias("peak_date"),
        F.min("trough.date").alias("trough_date"),
        F.min(F.when(at_peak & (date > F.col("trough.date")), date)).alias(
            "recovery_date"
        ),
    )


def return_quantiles(
    returns: DataFrame, horizons: tuple[int, ...] = HORIZONS
) -> DataFrame:
    """Compute approximate return quantiles per year and `horizon`, across all tickers.

    Per-task sketches are merged by shard first, so no single task receives all sketches for a year.
    """
    summaries = [
        F.struct(
            F.lit(horizon).alias("horizon"),
            F.count(f"return_{horizon}").alias("value_count"),
            F.kll_sketch_agg_double(f"return_{horizon}", _SKETCH_SIZE).alias("sketch"),
        )
        for horizon in horizons
    ]
    sharded = returns.withColumn("shard", F.spark_partition_id() % _SKETCH_SHARDS)
    shards = sharded.groupBy(F.year("date").alias("year"), "shard")
    merged = (
        shards.agg(F.array(*summaries).alias("horizons"))
        .select("year", F.inline("horizons"))
        .filter(F.col("value_count") > 0)
        .groupBy("year", "horizon")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"),
        )
    )
    estimates = [
        F.kll_sketch_get_quantile_double("sketch", F.lit(probability)).alias(name)
        for name, probability in _QUANTILES.items()
    ]
    return merged.select("year", "horizon", "value_count", *estimates)

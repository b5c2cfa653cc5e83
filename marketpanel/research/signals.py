"""Evaluate trailing returns as predictors of cross-sectional performance."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.dates import year_and_month
from marketpanel.functions.numeric import relative_change, rounded
from marketpanel.operators.ordered_groups import (
    RangePartitionedGroups,
    groups_fit_tasks,
    choose_group_strategy,
)
from marketpanel.operators.periods import in_adjacent_month
from marketpanel.operators.returns import ticker_window
from marketpanel.schemas import HORIZONS
from marketpanel.storage.scratch import materialize

# Round returns to this many decimals before ranking, so floating-point noise does not break ties.
_RANKING_DECIMALS = 12
_QUINTILES = 5


def momentum_quintiles(returns: DataFrame, signal: str = "return_63") -> DataFrame:
    """Bucket tickers into quintiles by month-end `signal` and compute next-month returns.

    `next_return` is the mean adjusted-close return of the `held_count` tickers that still trade in
    the following month.
    """
    month_key = ["year", "month"]
    month_ends = returns.groupBy("ticker", *year_and_month()).agg(
        F.max_by(signal, "date").alias("signal"),
        F.max_by("adj_close", F.when(F.col("adj_close") > 0, F.col("date"))).alias(
            "price"
        ),
    )
    forward_return = relative_change(in_adjacent_month("price", 1), F.col("price"))
    candidates = materialize(
        month_ends.withColumn("outcome", forward_return)
        .filter(F.isnotnull("signal"))
        .withColumn("rounded", F.round("signal", _RANKING_DECIMALS))
    )
    numbered = choose_group_strategy(candidates, month_key).numbered(
        candidates, month_key, ["rounded", "ticker"]
    )
    quintile = F.floor(_QUINTILES * (F.col("position") - 1) / F.col("group_size")) + 1
    return (
        numbered.filter(F.col("group_size") >= _QUINTILES)
        .groupBy(*month_key, quintile.cast("int").alias("quintile"))
        .agg(
            F.count("*").alias("ticker_count"),
            F.avg("signal").alias("mean_signal"),
            F.count("outcome").alias("held_count"),
            F.avg("outcome").alias("next_return"),
        )
    )


def signal_rank_correlation(
    returns: DataFrame, horizons: tuple[int, ...] = HORIZONS, min_tickers: int = 5
) -> DataFrame:
    """Compute Spearman's correlation of trailing and next daily returns per date and `horizon`."""
    with_outcome = returns.withColumn(
        "outcome", F.lead("return_1").over(ticker_window())
    )
    source_cols = {
        "outcome": "outcome",
        **{str(horizon): f"return_{horizon}" for horizon in horizons},
    }
    rounded_cols = [
        rounded(F.col(source), _RANKING_DECIMALS).alias(alias)
        for alias, source in source_cols.items()
    ]
    signals = materialize(
        with_outcome.filter(F.isnotnull("outcome")).select("date", *rounded_cols)
    )

    sums = (
        _rank_sums_by_day(signals)
        if groups_fit_tasks(signals, ["date"])
        else _distributed_rank_sums(signals)
    )
    correlation = F.try_divide("xy", F.sqrt(F.col("xx") * F.col("yy")))
    return sums.filter(F.col("ticker_count") >= min_tickers).select(
        "date",
        F.col("horizon").cast("int"),
        "ticker_count",
        F.round(correlation, _RANKING_DECIMALS).alias("rank_correlation"),
    )


def _distributed_rank_sums(signals: DataFrame) -> DataFrame:
    """Sum the squares and cross products of signal and outcome ranks per date and horizon.

    The rank is the count of smaller values minus the count of larger values, so it is centered on
    zero and ties get their average rank.
    """
    group_keys = ["date", "horizon"]
    strategy = RangePartitionedGroups()
    pairs = signals.unpivot(["date", "outcome"], None, "horizon", "signal").dropna(
        subset="signal"
    )
    ranked = strategy.ranked(
        materialize(strategy.ranked(pairs, group_keys, "signal")), group_keys, "outcome"
    )
    x = (F.col("signal_below") - F.col("signal_above")).cast("double")
    y = (F.col("outcome_below") - F.col("outcome_above")).cast("double")
    return ranked.groupBy(*group_keys).agg(
        F.count("*").alias("ticker_count"),
        F.sum(x * x).alias("xx"),
        F.sum(x * y).alias("xy"),
        F.sum(y * y).alias("yy"),
    )


def _rank_sums_by_day(signals: DataFrame) -> DataFrame:
    """Compute the same sums as `_distributed_rank_sums` when each day fits in a single task.

    Each row goes through one shuffle instead of twelve sorts.
    """

    def compute_ranks(values: np.ndarray) -> np.ndarray:
        _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
        return (2.0 * counts.cumsum() - counts - len(values))[inverse]

    def compute_rank_sums(group: pa.Table) -> pa.Table:
        date = group["date"][0].as_py()
        outcome = group["outcome"].to_numpy()
        sums = []
        for horizon in group.column_names[2:]:
            signal = group[horizon].to_numpy()
            has_signal = ~np.isnan(signal)
            x = compute_ranks(signal[has_signal])
            y = compute_ranks(outcome[has_signal])
            products = {"xx": x @ x, "xy": x @ y, "yy": y @ y}
            sums.append(
                {"date": date, "horizon": horizon, "ticker_count": len(x), **products}
            )
        return pa.Table.from_pylist(sums)

    return signals.groupBy("date").applyInArrow(
        compute_rank_sums,
        "date date, horizon string, ticker_count bigint, xx double, xy double, yy double",
    )

"""A walk-forward backtest of a next-day return model on point-in-time index constituents.

Factors are published with a lag of months and later revised, so no signal uses them. They are used
only for ex-post attribution of performance to the market.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.functions.dates import month_index_from_date
from marketpanel.models.next_return import (
    labelled_days,
    build_model_table,
    moments_by_period,
    with_predictions,
)
from marketpanel.operators.least_squares import solve
from marketpanel.operators.membership import join_point_in_time_membership
from marketpanel.operators.returns import RETURN_LIMIT, ticker_window, with_changes
from marketpanel.schemas import BAR_KEY, RETURNS, TRADING_DAYS_PER_YEAR
from marketpanel.storage.dataset import save_table
from marketpanel.storage.scratch import materialize


@dataclass(frozen=True)
class WalkForward:
    """Backtests a long-short portfolio per index, with monthly refits and daily rebalancing.

    Each month's model is trained only on returns realized in the preceding `window_months`. Its
    ridge penalty is selected from `penalties` by holding out the last `validation_months` of that
    window. A transaction cost of `cost_rate` applies to every unit bought or sold.
    """

    window_months: int = 24
    validation_months: int = 6
    penalties: tuple[float, ...] = (1e-6, 1e-5, 1e-4, 1e-3, 1e-2)
    min_rows: int = 100
    cost_rate: float = 0.0005

    def run(self, panel: DataFrame, snapshots: DataFrame, folder: str) -> DataFrame:
        """Return yearly performance per index. Saves monthly models to the `coefficients` table."""
        return yearly_performance(
            self.trade(
                join_point_in_time_membership(self.signals(panel, folder), snapshots)
            )
        )

    def signals(self, panel: DataFrame, folder: str) -> DataFrame:
        """Return each day's `prediction` with the next day's `outcome` and `market` return.

        `outcome` is the unclipped adjusted close return, falling back to the close return if null.
        """
        adjusted = with_changes(panel, [1], "adj_close")
        lead_cols = {
            "outcome": F.coalesce("change_1", "return_1"),
            "market": F.col("mkt_rf"),
        }
        lead_cols = {
            name: F.lead(col).over(ticker_window()) for name, col in lead_cols.items()
        }
        labelled = labelled_days(
            adjusted.withColumns(lead_cols), RETURNS, keep=list(lead_cols)
        )
        labelled = materialize(labelled).withColumn(
            "period", month_index_from_date("date")
        )
        models = save_table(self.fit(labelled), folder, "coefficients")
        predictions = with_predictions(labelled, models, "period", RETURNS)
        return predictions.select(*BAR_KEY, "prediction", "target_date", *lead_cols)

    def fit(self, labelled: DataFrame) -> DataFrame:
        """Fit and tune one model per `period` (month index) using only monthly moment matrices."""
        monthly_moments = moments_by_period(
            labelled, month_index_from_date("target_date"), RETURNS
        )

        def sum_moments(start: int, end: int) -> np.ndarray | None:
            matrices = [
                monthly_moments[month]
                for month in range(start, end)
                if month in monthly_moments
            ]
            return (
                sum(matrices)
                if sum(matrix[0, 0] for matrix in matrices) >= self.min_rows
                else None
            )

        model_rows = []
        for period in sorted(
            {*monthly_moments, *(month + 1 for month in monthly_moments)}
        ):
            split = period - self.validation_months
            training, validation = sum_moments(
                period - self.window_months, split
            ), sum_moments(split, period)
            if training is not None and validation is not None:
                penalty = min(
                    self.penalties,
                    key=lambda p: _squared_error(training, validation, p),
                )
                coefficients = solve((training + validation)[None], penalty)[0]
                model_rows.append((period, penalty, *coefficients.tolist()))
        return build_model_table(
            labelled.sparkSession, "period int, penalty double", model_rows, RETURNS
        )

    def trade(self, signals: DataFrame) -> DataFrame:
        """Compute daily P&L per index for a portfolio with net exposure 0 and gross exposure 1.

        All returns count toward P&L. Outliers large enough to suggest a bad price are also reported
        separately in `suspect_moves` and `suspect_profit`.
        """
        # Partition size is bounded because all constituents of an index fit on one page.
        portfolio_window = Window.partitionBy("list_id", "date")
        has_dispersion = F.min("prediction").over(portfolio_window) < F.max(
            "prediction"
        ).over(portfolio_window)
        demeaned_signal = F.when(
            has_dispersion,
            F.col("prediction") - F.avg("prediction").over(portfolio_window),
        )
        positions = signals.withColumn("edge", demeaned_signal).withColumn(
            "weight",
            _null_to_zero(
                F.try_divide("edge", F.sum(F.abs("edge")).over(portfolio_window))
            ),
        )

        position_window = Window.partitionBy("list_id", "ticker").orderBy("date")
        weight = F.col("weight")
        has_prev_day = F.lag("target_date").over(position_window) == F.col("date")
        has_next_day = F.lead("date").over(position_window) == F.col("target_date")
        rebalance_turnover = F.abs(
            weight
            - _null_to_zero(F.when(has_prev_day, F.lag(weight).over(position_window)))
        )
        exit_turnover = F.when(has_next_day, 0.0).otherwise(F.abs(weight))
        profit = weight * _null_to_zero(F.col("outcome"))
        is_outlier = (weight != 0) & (F.abs("outcome") >= RETURN_LIMIT)
        return (
            positions.withColumn("traded", rebalance_turnover + exit_turnover)
            .groupBy("list_id", "date")
            .agg(
                F.count_if(weight != 0).alias("positions"),
                F.sum("traded").alias("turnover"),
                F.sum(profit).alias("gross"),
                F.count_if(is_outlier).alias("suspect_moves"),
                F.sum(_null_to_zero(F.when(is_outlier, profit))).alias(
                    "suspect_profit"
                ),
                F.avg("market").alias("market"),
            )
            .withColumn("net", F.col("gross") - self.cost_rate * F.col("turnover"))
        )


def _null_to_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0.0))


def _squared_error(
    training: np.ndarray, validation: np.ndarray, penalty: float
) -> float:
    residual_weights = np.append(solve(training[None], penalty)[0], -1)
    return residual_weights @ validation @ residual_weights


def yearly_performance(daily_pnl: DataFrame) -> DataFrame:
    """Compound the daily returns from `WalkForward.trade` per index and year.

    Risk metrics are net of costs. A daily loss of 100% or more sets that year's return to -1.
    """

    def compound(return_col: str) -> Column:
        return F.product(F.greatest(1 + F.col(return_col), F.lit(0.0)))

    ytd_window = Window.partitionBy("list_id", "year").orderBy("date")
    peak = F.greatest(F.max("wealth").over(ytd_window), F.lit(1.0))
    volatility = F.stddev_samp("net") * math.sqrt(TRADING_DAYS_PER_YEAR)
    return (
        daily_pnl.withColumn("year", F.year("date"))
        .withColumn("wealth", compound("net").over(ytd_window))
        .withColumn("drawdown", 1 - F.col("wealth") / peak)
        .groupBy("list_id", "year")
        .agg(
            F.count("*").alias("day_count"),
            F.avg("positions").alias("mean_positions"),
            F.avg("turnover").alias("mean_turnover"),
            (compound("gross") - 1).alias("gross_return"),
            (compound("net") - 1).alias("net_return"),
            volatility.alias("volatility"),
            F.try_divide(F.avg("net") * TRADING_DAYS_PER_YEAR, volatility).alias(
                "sharpe_ratio"
            ),
            F.max("drawdown").alias("max_drawdown"),
            F.regr_slope("net", "market").alias("market_beta"),
            F.sum("suspect_moves").alias("suspect_moves"),
            F.sum("suspect_profit").alias("suspect_profit"),
        )
    )

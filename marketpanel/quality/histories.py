"""Detect price history issues that distort returns. Inputs are unique per ticker and date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.functions.numeric import relative_change
from marketpanel.operators.returns import (
    forward_fill,
    non_null_daily_returns,
    ticker_window,
)
from marketpanel.schemas import BAR_KEY

# A relative change in the adjustment factor above `_MIN_ADJUSTMENT` is an event. It is a split if
# the ratio of consecutive factors falls outside `_DIVIDEND_STEPS`.
_MIN_ADJUSTMENT = 0.002
_DIVIDEND_STEPS = (0.82, 1.22)


def missing_sessions(bars: DataFrame) -> DataFrame:
    """Find gaps between each ticker's bars. A session is a weekday on which any ticker has a bar."""
    # The calendar has one row per date, so its unpartitioned windows and broadcast stay small.
    with_calendar = bars.select(*BAR_KEY).join(
        F.broadcast(_session_calendar(bars)), "date", "left"
    )
    window = ticker_window()
    gaps = with_calendar.select(
        "ticker",
        F.lag("next_session").over(window).alias("gap_start"),
        F.col("previous_session").alias("gap_end"),
        (F.col("sessions_before") - F.lag("sessions_so_far").over(window)).alias(
            "session_count"
        ),
    )
    return gaps.filter(F.col("session_count") > 0)


def _session_calendar(bars: DataFrame) -> DataFrame:
    """Return every bar date, including weekends, with session counts and adjacent sessions."""
    session = F.when(F.weekday("date") < 5, F.col("date"))
    preceding_window = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    following_window = Window.orderBy(F.desc("date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    dates = bars.select("date").distinct()
    return dates.select(
        "date",
        F.count(session).over(preceding_window).alias("sessions_before"),
        F.count(session).over(Window.orderBy("date")).alias("sessions_so_far"),
        F.max(session).over(preceding_window).alias("previous_session"),
        F.min(session).over(following_window).alias("next_session"),
    )


def stale_close_runs(bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find runs of at least `min_bars` consecutive bars with the same forward-filled close."""
    price = F.col("filled_close")
    window = ticker_window()
    price_changed = ~price.eqNullSafe(F.lag(price).over(window))
    is_filled = F.isnull("close")
    # Most runs are a single bar, so grouping by run would hold nearly every bar in memory.
    # Instead, subtract the running counts at each run's first bar from those at its last.
    with_counts = forward_fill(bars).select(
        *BAR_KEY,
        price,
        is_filled.cast("int").alias("is_filled"),
        price_changed.alias("is_first"),
        (~price.eqNullSafe(F.lead(price).over(window))).alias("is_last"),
        F.count("*").over(window).alias("bars"),
        F.count_if(is_filled).over(window).alias("filled"),
    )
    run_start = F.when(
        F.col("is_first"), F.struct("date", price, "bars", "filled", "is_filled")
    )
    runs = (
        with_counts.withColumn(
            "first", F.last(run_start, ignorenulls=True).over(window)
        )
        .filter(F.col("is_last") & price.isNotNull())
        .select(
            "ticker",
            F.col("first.date").alias("start_date"),
            F.col("date").alias("end_date"),
            F.col("first.filled_close").alias("close"),
            F.expr("bars - first.bars + 1").alias("bar_count"),
            F.expr("filled - first.filled + first.is_filled").alias("filled_count"),
        )
    )
    return runs.filter(F.col("bar_count") >= min_bars)


def adjustment_events(bars: DataFrame) -> DataFrame:
    """Detect splits and dividends from changes (`step`) in the ratio of adjusted close to close."""
    close = F.col("close")
    adj_close = F.col("adj_close")
    window = ticker_window()
    factor = F.try_divide(adj_close, close)
    changes = bars.filter((close > 0) & (adj_close > 0)).withColumns(
        {
            "previous_date": F.lag("date").over(window),
            "step": F.try_divide(factor, F.lag(factor).over(window)),
            "close_change": relative_change(close, F.lag(close).over(window)),
            "adjusted_change": relative_change(
                adj_close, F.lag(adj_close).over(window)
            ),
        }
    )
    event_type = F.when(F.col("step").between(*_DIVIDEND_STEPS), "dividend").otherwise(
        "split"
    )
    return changes.filter(F.abs(F.col("step") - 1) > _MIN_ADJUSTMENT).select(
        *BAR_KEY,
        "previous_date",
        "step",
        event_type.alias("kind"),
        "close_change",
        "adjusted_change",
    )


def return_outliers(
    returns: DataFrame, max_score: float = 10, min_returns: int = 30
) -> DataFrame:
    """Find daily returns over `max_score` median absolute deviations from their ticker's median."""
    window = Window.partitionBy("ticker")
    scored = (
        non_null_daily_returns(returns)
        .withColumn("count", F.count("*").over(window))
        .withColumn("deviation", F.col("return_1") - F.median("return_1").over(window))
        .withColumn("mad", F.median(F.abs("deviation")).over(window))
        .withColumn("score", F.try_divide("deviation", "mad"))
    )
    outliers = scored.filter(
        (F.col("count") >= min_returns) & (F.abs("score") > max_score)
    )
    return outliers.select(*BAR_KEY, "return_1", "mad", "score")

"""Multi-horizon returns, computed from bars that are unique per ticker and date.

Horizons count a ticker's rows, not calendar days. All horizons share one shuffle and one sort.
Apply date filters after these operators; filtering first drops the lookback rows.
"""

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketpanel.functions.numeric import clipped, mean_growth, relative_change
from marketpanel.schemas import BAR_KEY, HORIZONS
from marketpanel.tasks import (
    TASK_COLUMN,
    PeriodRowCounts,
    repartition_by_period,
    count_rows_by_period,
)

# Clip daily returns to this magnitude for statistics that a few bad prices would dominate.
RETURN_LIMIT = 0.2


def ticker_window(*partition_cols: str) -> WindowSpec:
    """Return a window partitioned by `partition_cols` and ticker, ordered by date."""
    return Window.partitionBy(*partition_cols, "ticker").orderBy("date")


def _last_non_null(value: Column, *partition_cols: str) -> Column:
    window = ticker_window(*partition_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.last(value, ignorenulls=True).over(window)


def forward_fill(bars: DataFrame, value_col: str = "close") -> DataFrame:
    """Add `filled_<value_col>`, the ticker's last non-null value, and its date as `filled_from`."""
    return bars.withColumns(
        {
            f"filled_{value_col}": _last_non_null(F.col(value_col)),
            "filled_from": _last_non_null(
                F.when(F.isnotnull(value_col), F.col("date"))
            ),
        }
    )


def with_returns(
    bars: DataFrame,
    lags: Sequence[int] = HORIZONS,
    value_col: str = "close",
    fill: bool = True,
) -> DataFrame:
    """Add `return_<n>` for each lag: the geometric mean return per row over the last n rows.

    With `fill`, missing values are forward-filled for the calculation; `value_col` is unchanged.
    """
    return _with_lag_comparisons(bars, "return", mean_growth, lags, value_col, fill)


def with_returns_by_year(
    bars: DataFrame,
    predicate: Column | None = None,
    sizes: PeriodRowCounts | None = None,
) -> DataFrame:
    """Like `with_returns`, but partitioned for writing by period and filtered by any `predicate`.

    Returns compress poorly, so they are computed in the tasks that write them. Only closes are
    shuffled by ticker, to supply each year's lookback rows. `bars` is scanned twice, plus once to
    count the matching rows unless `sizes` provides their counts by year or a finer period.
    """
    flagged = bars.withColumns(
        {
            "_year": F.year("date"),
            "_wanted": F.lit(True) if predicate is None else predicate,
        }
    )
    selected = flagged.filter("_wanted")
    if sizes is None:
        sizes = count_rows_by_period(selected, ["_year"])
    rows_per_year = Counter()
    for period, row_count in sizes.items():
        rows_per_year[period[:1]] += row_count
    partitioned = repartition_by_period(
        selected.unionByName(_get_lookback_closes(flagged), True),
        ["_year"],
        rows_per_year,
    )
    partition_cols = (TASK_COLUMN, "_year")
    returns = _with_lag_comparisons(
        partitioned, "return", mean_growth, HORIZONS, "close", True, *partition_cols
    )
    return returns.filter("_wanted").drop(*partition_cols, "_wanted")


def _get_lookback_closes(bars: DataFrame) -> DataFrame:
    """Return the extra forward-filled closes needed as lookback by each `_year`'s selected rows."""
    window = ticker_window()
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def lead_by_max_horizon(name: str) -> Column:
        return F.coalesce(
            F.lead(name, max(HORIZONS)).over(window), F.max(name).over(full_window)
        )

    closes = bars.select(
        *BAR_KEY,
        "_year",
        (F.col("_year") + F.col("_wanted").cast("int")).alias("first_year"),
        _last_non_null(F.nanvl("close", F.lit(None))).alias("close"),
        F.count_if("_wanted").over(window).alias("wanted_so_far"),
    )
    horizon_cols = {
        "last_year": lead_by_max_horizon("_year"),
        "wanted_by_then": lead_by_max_horizon("wanted_so_far"),
    }
    lookback_rows = closes.withColumns(horizon_cols).filter(
        (F.col("wanted_so_far") < F.col("wanted_by_then"))
        & (F.col("first_year") <= F.col("last_year"))
    )
    years = F.explode(F.sequence("first_year", "last_year"))
    return lookback_rows.select(*BAR_KEY, "close", years.alias("_year"))


def with_changes(
    bars: DataFrame,
    lags: Sequence[int] = HORIZONS,
    value_col: str = "close",
    fill: bool = True,
) -> DataFrame:
    """Add `change_<n>` for each lag: the cumulative change over the last n rows, as a fraction."""
    return _with_lag_comparisons(
        bars,
        "change",
        lambda curr, prev, _: relative_change(curr, prev),
        lags,
        value_col,
        fill,
    )


def _with_lag_comparisons(
    bars: DataFrame,
    prefix: str,
    compare: Callable[[Column, Column, int], Column],
    lags: Sequence[int],
    value_col: str,
    fill: bool,
    *partition_cols: str,
) -> DataFrame:
    if any(lag < 1 for lag in lags):
        raise ValueError(f"Lags must be at least 1, got {list(lags)}")
    cleaned = F.nanvl(F.col(value_col), F.lit(None))
    price = F.col("_price")
    window = ticker_window(*partition_cols)
    comparisons = {
        f"{prefix}_{lag}": compare(price, F.lag(price, lag).over(window), lag)
        for lag in lags
    }
    prices = bars.withColumn(
        "_price", _last_non_null(cleaned, *partition_cols) if fill else cleaned
    )
    return prices.withColumns(comparisons).drop("_price")


def with_forward_returns(
    returns: DataFrame, lags: Sequence[int] = (1, 5, 21)
) -> DataFrame:
    """Add `forward_<n>`, the mean return over the next n rows.

    `known_on` is the date on which the longest-horizon return becomes available.
    """
    window = ticker_window()
    forward = {
        f"forward_{lag}": F.lead(f"return_{lag}", lag).over(window) for lag in lags
    }
    return returns.withColumns(
        {**forward, "known_on": F.lead("date", max(lags)).over(window)}
    )


def non_null_daily_returns(returns: DataFrame) -> DataFrame:
    """Select ticker, date and `return_1` from the rows where `return_1` is not null."""
    return returns.select(*BAR_KEY, "return_1").filter(F.isnotnull("return_1"))


def clipped_daily_returns(returns: DataFrame, limit: float = RETURN_LIMIT) -> DataFrame:
    """Like `non_null_daily_returns`, with `return_1` clipped to [-limit, limit]."""
    clipped_return = clipped(F.col("return_1"), -limit, limit)
    return non_null_daily_returns(returns).withColumn("return_1", clipped_return)

"""Predefined queries that apply the operators to the input tables in `data_dir`."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.market import Market
from marketpanel.operators import (
    deliveries,
    joins,
    membership,
    periods,
    reshape,
    returns,
)
from marketpanel.schemas import (
    BAR_KEY,
    BARS,
    DELIVERY_ORDER,
    FACTOR_PANEL,
    FACTORS,
    MEASURES,
    RETURNS,
)
from marketpanel.sources.inputs import Inputs
from marketpanel.sources.quote_files import parse_quote_files, vendor_bars


def drop_empty_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace non-finite measures with null and drop deliveries whose measures are all null."""
    cleaned_bars = deliveries.nullify_non_finite(Inputs(spark, data_dir).price_bars())
    return deliveries.drop_empty_bars(cleaned_bars)


def filter_date_range(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = dt.date(2010, 1, 1),
    end: dt.date = dt.date(2024, 8, 9),
) -> DataFrame:
    """Return the current bars dated in [`start`, `end`). The filter is pushed down to the scan."""
    return periods.filter_dates(Market(spark, data_dir).bars(), start, end).select(
        *BARS.names
    )


def restrict_to_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current bars for tickers that are currently on any index list."""
    market = Market(spark, data_dir)
    return joins.restrict_to_universe(market.bars(), market.members()).select(
        *BARS.names
    )


def returns_multi_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's geometric mean close-to-close return over the six horizons."""
    return Market(spark, data_dir).returns().select(*BAR_KEY, *RETURNS)


def join_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join daily returns to the five factors on date. Missing factors are null."""
    return Market(spark, data_dir).panel().select(*BAR_KEY, "return_1", *FACTORS)


def wide_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the watch list's wide prices to one row per download, date and ticker."""
    bars = reshape.columns_to_bars(Inputs(spark, data_dir).prices_wide())
    return bars.select("fetch_id", "date", "ticker", *MEASURES)


def long_to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per index list and date, with its members' prices in aligned arrays."""
    market = Market(spark, data_dir)
    return reshape.bars_to_arrays(market.bars(), market.rosters())


def watch_list_matrix(
    spark: SparkSession, data_dir: str, tickers: Sequence[str] | None = None
) -> DataFrame:
    """Pivot daily returns to one column per ticker. `tickers` defaults to the whole watch list."""
    wide_df = Inputs(spark, data_dir).prices_wide()
    dated_df = wide_df.withColumn("day", F.col("date").cast("date"))
    bars = reshape.columns_to_bars(
        deliveries.get_latest_records(dated_df, ["day"], [*DELIVERY_ORDER, "date"])
    )
    pivot_tickers = reshape.wide_tickers(wide_df) if tickers is None else tickers
    return reshape.bars_to_columns(
        returns.with_returns(bars, [1]), pivot_tickers, ["return_1"]
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the downloaded bars, the watch list and the vendor files, keeping duplicates."""
    inputs = Inputs(spark, data_dir)
    combined = reshape.stack_batches(
        {
            "bars": deliveries.nullify_non_finite(inputs.price_bars()),
            "wide": wide_to_long(spark, data_dir),
            "files": vendor_bars(parse_quote_files(inputs.quote_files())),
        }
    )
    return combined.select(
        "source", *BAR_KEY, *MEASURES, "fetch_id", "file_id", "fetched_at"
    )


def forward_fill_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's close with the ticker's forward-filled close and its source date."""
    filled = returns.forward_fill(Market(spark, data_dir).bars())
    return filled.select(*BAR_KEY, "close", "filled_close", "filled_from")


def pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative change in each ticker's close over the six horizons."""
    closes = Market(spark, data_dir).bars().select(*BAR_KEY, "close")
    return returns.with_changes(closes).drop("close")


def adjusted_returns(
    spark: SparkSession,
    data_dir: str,
    value_col: str = "adj_close",
    lags: Sequence[int] = (1, 21, 63, 126, 252),
    fill: bool = False,
) -> DataFrame:
    """Compute geometric mean returns, by default on the unfilled adjusted close, up to a year."""
    prices = Market(spark, data_dir).bars().select(*BAR_KEY, value_col)
    return returns.with_returns(prices, lags, value_col, fill)


def forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing and forward returns for each ticker and date."""
    trailing = Market(spark, data_dir).returns().select(*BAR_KEY, *RETURNS)
    return returns.with_forward_returns(trailing)


def join_returns_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all delivered bars, including superseded ones, to current returns on ticker and date."""
    market = Market(spark, data_dir)
    all_bars = deliveries.nullify_non_finite(market.inputs.price_bars())
    return joins.attach_returns(
        all_bars.select(*BAR_KEY, "fetch_id", *MEASURES), market.returns()
    )


def panel_as_of(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = dt.datetime(2024, 3, 1)
) -> DataFrame:
    """Build the factor panel using only the data available at `as_of`."""
    return (
        Market(spark, data_dir, as_of=as_of)
        .panel()
        .select(*FACTOR_PANEL.names, "fetched_at")
    )


def point_in_time_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each index list's panel from its point-in-time membership on each date."""
    market = Market(spark, data_dir)
    value_cols = ["close", *RETURNS, *FACTORS]
    member_returns = membership.join_point_in_time_membership(
        market.returns(), market.snapshots()
    )
    panel = joins.attach_factors(member_returns, market.factors())
    return panel.select("list_id", *BAR_KEY, "page_id", *value_cols)


def distinct_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months covered by the delivered bars, with row, ticker and date counts."""
    return periods.summarize_deliveries_by_month(Inputs(spark, data_dir).price_bars())

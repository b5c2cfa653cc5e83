"""Standard market data views, derived lazily from the input tables."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketpanel.operators.deliveries import before, current_bars
from marketpanel.operators.joins import attach_factors
from marketpanel.operators.membership import (
    current_members,
    get_current_constituents,
    get_current_snapshots,
)
from marketpanel.operators.returns import with_returns
from marketpanel.sources.factor_releases import daily_factors
from marketpanel.sources.index_pages import parse_pages
from marketpanel.sources.inputs import Inputs
from marketpanel.tasks import task_count


@dataclass(frozen=True)
class Market:
    """Bars, returns, factors and index constituents from the input tables in `folder`.

    If `as_of` is set, only data that arrived before that timestamp is used, so later corrections,
    late-arriving bars and factor revisions cannot leak into an audit or a backtest.
    """

    spark: SparkSession
    folder: str
    as_of: dt.datetime | None = None

    @property
    def inputs(self) -> Inputs:
        """The raw input tables, not filtered by `as_of`."""
        return Inputs(self.spark, self.folder)

    def bars(self) -> DataFrame:
        """Return one bar per ticker and date, with its `fetch_id` and `fetched_at`."""
        return current_bars(self._arrived(self.inputs.price_bars(), "fetched_at"))

    def bars_by_ticker(self) -> DataFrame:
        """Repartition bars by ticker for window functions, scaling partition count to row count."""
        num_partitions = task_count(self.spark, self.inputs.price_bars().count())
        return self.bars().repartition(num_partitions, "ticker")

    def returns(self) -> DataFrame:
        """Return the bars with their six trailing returns."""
        return with_returns(self.bars())

    def factors(self) -> DataFrame:
        """Return one row per date with the five factors as decimal fractions."""
        return daily_factors(self._arrived(self.inputs.factor_lines(), "released_at"))

    def panel(self) -> DataFrame:
        """Join the bars and returns to the factors on date."""
        return attach_factors(self.returns(), self.factors())

    def snapshots(self) -> DataFrame:
        """Return one row per stored index page, with its `tickers`."""
        return parse_pages(self._pages())

    def rosters(self) -> DataFrame:
        """Return one row per index, with the sorted `tickers` from its latest valid snapshot."""
        return get_current_constituents(get_current_snapshots(self._pages()))

    def members(self) -> DataFrame:
        """Return one row per index and ticker, from each index's latest valid snapshot."""
        return current_members(get_current_snapshots(self._pages()))

    def _pages(self) -> DataFrame:
        return self._arrived(self.inputs.constituent_pages(), "fetched_at")

    def _arrived(self, df: DataFrame, timestamp_col: str) -> DataFrame:
        return (
            df if self.as_of is None else df.filter(before(timestamp_col, self.as_of))
        )

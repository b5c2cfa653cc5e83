"""The extract stage: load index pages, downloads and vendor text into the unprocessed zone.

Each job overwrites the month partitions it has rows for and leaves the others unchanged.
"""

import datetime as dt

from pyspark.sql import DataFrame

from marketpanel.operators.deliveries import get_latest_deliveries
from marketpanel.operators.joins import broadcast_if_small
from marketpanel.operators.membership import current_members, get_current_snapshots
from marketpanel.operators.periods import filter_dates
from marketpanel.sources.factor_releases import (
    FACTOR_HISTORY_START,
    daily_factors,
    malformed_factor_lines,
)
from marketpanel.sources.index_pages import (
    listed_tickers,
    pages_without_tickers,
    parse_pages,
)
from marketpanel.sources.quote_files import (
    parse_quote_files,
    get_rejections,
    vendor_bars,
)
from marketpanel.storage.dataset import Dataset, save_table
from marketpanel.storage.scratch import cached, materialize_as_table
from marketpanel.storage.zones import Zone

PRICE_HISTORY_START = dt.date(2010, 1, 1)


class EmptyUniverseError(ValueError):
    """No index list has members, so there is nothing to load prices for."""


def ingest_universe(pages: DataFrame, zone: Zone) -> DataFrame:
    """Store each page's tickers and quarantine pages without any. Returns one row per listing."""
    snapshots = save_table(parse_pages(pages), zone.path, "index_snapshots")
    zone.quarantine("pages_without_tickers", pages_without_tickers(snapshots))
    return listed_tickers(snapshots)


def get_current_tickers(pages: DataFrame) -> DataFrame:
    """Return distinct current members, broadcast if small to filter bars before any shuffle."""
    members = current_members(get_current_snapshots(pages))
    tickers = materialize_as_table(members.select("ticker").distinct())
    if tickers.isEmpty():
        raise EmptyUniverseError("No index page gives any tickers")
    return broadcast_if_small(tickers)


def parse_and_quarantine_factors(
    lines: DataFrame, zone: Zone, start: dt.date = FACTOR_HISTORY_START
) -> DataFrame:
    """Return the daily factors from `start` onward as fractions, and quarantine malformed lines."""
    zone.quarantine("factor_lines", malformed_factor_lines(lines))
    return daily_factors(lines, start)


def ingest_prices(
    pages: DataFrame,
    deliveries: DataFrame,
    zone: Zone,
    run_date: dt.date,
    start: dt.date = PRICE_HISTORY_START,
) -> Dataset:
    """Store the latest delivery of each bar for current members, from `start` until `run_date`.

    The run date is excluded because its trading session has not closed. Empty bars are kept.
    Current membership is applied to all history; use
    `operators.membership.join_point_in_time_membership` to avoid that survivorship bias.
    """
    member_bars = filter_dates(deliveries, start, run_date).join(
        get_current_tickers(pages), "ticker"
    )
    zone["prices"].write(get_latest_deliveries(member_bars))
    return zone["prices"]


def ingest_factors(
    lines: DataFrame, zone: Zone, start: dt.date = FACTOR_HISTORY_START
) -> Dataset:
    """Store the daily factors from `start` onward as fractions, and quarantine malformed lines."""
    zone["factors"].write(parse_and_quarantine_factors(lines, zone, start))
    return zone["factors"]


def ingest_quote_files(quote_files: DataFrame, zone: Zone) -> Dataset:
    """Store the bars from the vendor's files, and quarantine the rejected files and lines."""
    with cached(parse_quote_files(quote_files)) as parsed:
        zone.quarantine("quote_lines", get_rejections(parsed))
        zone["vendor_prices"].write(vendor_bars(parsed))
    return zone["vendor_prices"]

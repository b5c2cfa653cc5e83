"""Predefined data quality queries over the input tables in `data_dir`."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketpanel.market import Market
from marketpanel.plans.queries import RUN_DATE
from marketpanel.quality import coverage, feed, histories
from marketpanel.schemas import BAR_KEY
from marketpanel.sources.inputs import Inputs
from marketpanel.sources.quote_files import parse_quote_files, vendor_bars
from marketpanel.storage.scratch import scratch_folder


def validate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the delivered bars and return the quarantined rows with their rejection reasons."""
    deliveries = Inputs(spark, data_dir).price_bars()
    quarantine = feed.validate_bars(deliveries, scratch_folder(spark, "validated"))
    return quarantine.select("fetch_id", *BAR_KEY, "reasons")


def duplicate_bar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (ticker, date) keys, distinguishing exact duplicates from conflicts."""
    return feed.find_duplicate_keys(Inputs(spark, data_dir).price_bars())


def approx_distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ticker and bar counts per month, per year and overall."""
    return feed.estimate_distinct_counts(Inputs(spark, data_dir).price_bars())


def missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each ticker's history, which lengthen row-based return horizons."""
    return histories.missing_sessions(Market(spark, data_dir).bars())


def stale_close_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of unchanged or forward-filled closes, which produce spurious zero returns."""
    return histories.stale_close_runs(Market(spark, data_dir).bars_by_ticker())


def adjustment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect splits and dividends, which distort returns based on the unadjusted close."""
    return histories.adjustment_events(Market(spark, data_dir).bars())


def return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in each ticker's daily returns, which likely indicate bad prices or splits."""
    return histories.return_outliers(Market(spark, data_dir).returns())


def universe_coverage(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Report which index members have missing prices, stale prices or a symbol format mismatch."""
    market = Market(spark, data_dir)
    return coverage.universe_coverage(market.members(), market.bars(), run_date)


def panel_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count panel rows with missing closes, returns or factors per month."""
    return coverage.panel_completeness(Market(spark, data_dir).panel())


def reconcile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile closes from the vendor files with the downloaded closes for each ticker."""
    market = Market(spark, data_dir)
    file_bars = vendor_bars(parse_quote_files(market.inputs.quote_files()))
    return coverage.reconcile_closes(market.bars(), file_bars)

"""Predefined queries that run the streaming jobs on the input tables in `data_dir`.

Each query replays a table through its job into a new scratch folder and returns the final state. To
consume a live source, create the job with your own output folder and call `start`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketpanel.market import Market
from marketpanel.schemas import (
    BAR_KEY,
    CONSTITUENT_PAGES,
    DELIVERIES,
    FACTORS,
    QUOTE_FILES,
    RETURNS,
)
from marketpanel.sources.inputs import Inputs
from marketpanel.storage.scratch import scratch_folder
from marketpanel.streaming.feed_monitor import BY_MONTH_OF_ARRIVAL, FeedMonitorStream
from marketpanel.streaming.job import replay
from marketpanel.streaming.prices import PanelStream, PriceStream, QuoteBoardStream
from marketpanel.streaming.quote_files import QuoteFileStream
from marketpanel.streaming.universe import UniverseStream


def _replay_input_table(
    spark: SparkSession, data_dir: str, table: str, schema: StructType
) -> DataFrame:
    return replay(spark, Inputs(spark, data_dir).location(table), schema)


def stream_upsert_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed bars, corrections and withdrawals, and return the price table."""
    job = PriceStream(spark, scratch_folder(spark, "stream"))
    return job.catch_up(_replay_input_table(spark, data_dir, "price_bars", DELIVERIES))


def stream_factor_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closes, returns and factors, updated incrementally for late and corrected bars."""
    job = PanelStream(
        spark, scratch_folder(spark, "stream"), Market(spark, data_dir).factors()
    )
    panel = job.catch_up(_replay_input_table(spark, data_dir, "price_bars", DELIVERIES))
    return panel.select(*BAR_KEY, "close", *RETURNS, *FACTORS)


def stream_latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest close and its relative change from the previous close."""
    job = QuoteBoardStream(spark, scratch_folder(spark, "stream"))
    return job.catch_up(_replay_input_table(spark, data_dir, "price_bars", DELIVERIES))


def stream_delivery_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of received bars, late bars and bars with a missing close."""
    job = FeedMonitorStream(spark, scratch_folder(spark, "stream"), BY_MONTH_OF_ARRIVAL)
    return job.catch_up(_replay_input_table(spark, data_dir, "price_bars", DELIVERIES))


def stream_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream index page snapshots and return each list's current constituents."""
    job = UniverseStream(spark, scratch_folder(spark, "stream"))
    return job.catch_up(
        _replay_input_table(spark, data_dir, "constituent_pages", CONSTITUENT_PAGES)
    )


def stream_quote_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each vendor price file exactly once and return the load report."""
    job = QuoteFileStream(spark, scratch_folder(spark, "stream"))
    return job.catch_up(
        _replay_input_table(spark, data_dir, "quote_files", QUOTE_FILES)
    )

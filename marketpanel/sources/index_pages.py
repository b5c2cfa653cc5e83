"""Parse stock index constituents from stored web pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.html import plain_text, extract_table_column

# CSS class of the constituents table, and the indexes of its ticker and sector cells.
MEMBER_TABLE_CLASS = "wikitable sortable"
_TICKER_CELL = 0
_SECTOR_CELL = 2

PAGE_COLUMNS = ("page_id", "list_id", "fetched_at")
# Sort key that orders the pages of a list from oldest to newest.
PAGE_ORDER = ("fetched_at", "page_id")


def _cell_texts(table_class: str, cell_index: int) -> Column:
    return F.transform(
        extract_table_column(F.coalesce("html", F.lit("")), table_class, cell_index),
        plain_text,
    )


def parse_pages(pages: DataFrame, table_class: str = MEMBER_TABLE_CLASS) -> DataFrame:
    """Return one snapshot per page, with its `tickers` in document order.

    Tickers are neither deduplicated nor normalized. The array is empty for error pages and pages
    with an unexpected layout.
    """
    return pages.select(
        *PAGE_COLUMNS, _cell_texts(table_class, _TICKER_CELL).alias("tickers")
    )


def listed_tickers(snapshots: DataFrame) -> DataFrame:
    """Explode snapshots into one row per page and 1-based ticker `position`."""
    exploded_df = snapshots.select(
        *PAGE_COLUMNS, F.posexplode("tickers").alias("position", "ticker")
    )
    return exploded_df.withColumn("position", F.col("position") + 1)


def pages_without_tickers(snapshots: DataFrame) -> DataFrame:
    """Return pages with no tickers, which usually indicate a site error or a layout change."""
    return snapshots.filter(F.size("tickers") == 0).select(*PAGE_COLUMNS)


def ticker_sectors(
    pages: DataFrame, table_class: str = MEMBER_TABLE_CLASS
) -> DataFrame:
    """Return each ticker's latest non-empty `sector`, preferring the first row within a page."""
    cells = F.arrays_zip(
        _cell_texts(table_class, _TICKER_CELL).alias("ticker"),
        _cell_texts(table_class, _SECTOR_CELL).alias("sector"),
    )
    exploded_df = pages.select(
        *PAGE_ORDER, F.posexplode(cells).alias("position", "row")
    )
    sector = F.trim("row.sector")
    sort_key = F.struct(*PAGE_ORDER, -F.col("position"))
    by_ticker = exploded_df.filter(sector != "").groupBy(
        F.col("row.ticker").alias("ticker")
    )
    return by_ticker.agg(F.max_by(sector, sort_key).alias("sector"))

"""Derive index membership over time from the snapshots of `sources.index_pages.parse_pages`.

A page with no tickers is treated as a failed fetch, never as the removal of all of a list's members.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.functions.dates import month_index_from_date
from marketpanel.operators.deliveries import get_latest_records
from marketpanel.operators.joins import join_members
from marketpanel.operators.ordered_groups import choose_group_strategy
from marketpanel.sources.index_pages import PAGE_ORDER, listed_tickers, parse_pages
from marketpanel.storage.scratch import materialize, materialize_as_table


def get_latest_snapshots(snapshots: DataFrame, *extra_keys: Column) -> DataFrame:
    """Return the latest non-empty snapshot for each list and any `extra_keys`."""
    # Filtering first would make Spark parse every page twice: for the filter and the projection.
    sort_key = F.when(F.size("tickers") > 0, F.struct(*PAGE_ORDER))
    latest = snapshots.groupBy("list_id", *extra_keys).agg(
        F.max_by(F.struct(*PAGE_ORDER, "tickers"), sort_key).alias("page")
    )
    return latest.filter(F.isnotnull("page")).select("*", "page.*").drop("page")


def get_current_snapshots(pages: DataFrame) -> DataFrame:
    """Parse each list's latest page, falling back to its older pages only if that one is empty."""
    latest = materialize_as_table(
        parse_pages(get_latest_records(pages, ["list_id"], PAGE_ORDER))
    )
    failed_lists = latest.filter(F.size("tickers") == 0).select("list_id")
    return latest.union(parse_pages(pages.join(failed_lists, "list_id", "left_semi")))


def get_current_constituents(snapshots: DataFrame) -> DataFrame:
    """Return one row per list with its current `tickers`, deduplicated and sorted."""
    tickers = F.sort_array(F.array_distinct("tickers"))
    return get_latest_snapshots(snapshots).select("list_id", tickers.alias("tickers"))


def current_members(snapshots: DataFrame) -> DataFrame:
    """Return the current membership as one row per list and ticker."""
    return get_current_constituents(snapshots).select(
        "list_id", F.explode("tickers").alias("ticker")
    )


def membership_spells(snapshots: DataFrame) -> DataFrame:
    """Return one row per `spell`: a run of a list's consecutive pages that contain the ticker.

    A spell lasts from `joined_at` until `left_at`, the fetch time of the first page without the
    ticker. `founding` is true if it starts on the list's first page.
    """
    pages = materialize(snapshots).filter(F.size("tickers") > 0)
    strategy = choose_group_strategy(listed_tickers(pages), ["list_id"])
    pages = strategy.shifted(pages, ["list_id"], PAGE_ORDER, "tickers", -1, "previous")
    pages = strategy.numbered(pages, ["list_id"], PAGE_ORDER)

    # Shuffle only additions and removals, not every member of every page. They alternate for a
    # given list and ticker, so changes 2n - 1 and 2n start and end spell n.
    previous_tickers = F.coalesce("previous", F.array())
    changed_tickers = F.concat(
        F.array_except("tickers", previous_tickers),
        F.array_except(previous_tickers, "tickers"),
    )
    changes = pages.select(
        "list_id",
        F.explode(changed_tickers).alias("ticker"),
        "fetched_at",
        F.col("position").alias("page_number"),
        F.col("group_size").alias("pages_of_list"),
    )
    changes = strategy.numbered(changes, ["list_id", "ticker"], ["page_number"])
    has_ended = F.count("*") == 2
    end_page = F.when(has_ended, F.max("page_number")).otherwise(
        F.max("pages_of_list") + 1
    )
    spell = F.ceil(F.col("position") / 2).cast("int").alias("spell")
    return changes.groupBy("list_id", "ticker", spell).agg(
        F.min("fetched_at").alias("joined_at"),
        F.when(has_ended, F.max("fetched_at")).alias("left_at"),
        (end_page - F.min("page_number")).alias("page_count"),
        (F.min("page_number") == 1).alias("founding"),
    )


def join_point_in_time_membership(df: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Join each row to every list that contained its ticker as of the row's date.

    Adds `list_id` and `page_id`. A page is effective from its fetch date (inclusive) until the
    fetch date of the list's next page (exclusive).
    """
    window = Window.partitionBy("list_id").orderBy("_from")
    pages = get_latest_snapshots(
        snapshots, F.col("fetched_at").cast("date").alias("_from")
    )
    pages = materialize(pages.withColumn("_until", F.lead("_from").over(window)))

    # Including the month in the join key matches a row only to the pages effective in that month.
    # Membership is constant after the latest page, so later months are clamped to its month.
    max_month = F.lit(pages.agg(F.max(month_index_from_date("_from"))).first()[0]).cast(
        "int"
    )
    end_month = F.coalesce(month_index_from_date(F.date_sub("_until", 1)), max_month)
    members = pages.select(
        "list_id",
        "page_id",
        "_from",
        "_until",
        F.explode(F.array_distinct("tickers")).alias("ticker"),
    ).withColumn(
        "_month", F.explode(F.sequence(month_index_from_date("_from"), end_month))
    )
    with_month = df.withColumn(
        "_month", F.least(month_index_from_date("date"), max_month)
    )

    date = F.col("date")
    is_effective = (date >= F.col("_from")) & (
        F.isnull("_until") | (date < F.col("_until"))
    )
    joined = join_members(with_month, members, also_on=["_month"])
    return joined.filter(is_effective).drop("_month", "_from", "_until")

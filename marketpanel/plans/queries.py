"""Query wrappers that run the jobs on the input tables in `data_dir`.

Each is a dry run: it writes the job's output to a new scratch directory and returns the result.
To keep the output, call the job directly with your own zones.
"""

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketpanel.market import Market
from marketpanel.operators.deliveries import bar_versions, before
from marketpanel.operators.joins import attach_factors
from marketpanel.operators.membership import membership_spells
from marketpanel.operators.periods import MonthRange
from marketpanel.operators.returns import with_returns
from marketpanel.plans import (
    ingest,
    maintenance,
    migration,
    publish,
    transform,
    uploads,
)
from marketpanel.plans.price_table import PriceTable
from marketpanel.plans.refresh import DailyRefresh
from marketpanel.schemas import BAR_KEY, DELIVERIES, FACTORS
from marketpanel.sources.inputs import Inputs
from marketpanel.storage.dataset import as_stored, save_table
from marketpanel.storage.scratch import scratch_folder
from marketpanel.storage.zones import PROCESSED, UNPROCESSED, Zone

RUN_DATE = dt.date(2024, 8, 9)
# The incremental queries load the data as of this timestamp, then apply everything after it.
LAST_LOAD = dt.datetime(2024, 7, 1)


def universe_from_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the constituent tickers from every stored index page, in document order."""
    pages = Inputs(spark, data_dir).constituent_pages()
    return ingest.ingest_universe(pages, Zone.in_scratch(spark, UNPROCESSED)).drop(
        "fetched_at"
    )


def ingest_prices(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date = RUN_DATE,
    start: dt.date = ingest.PRICE_HISTORY_START,
) -> DataFrame:
    """Ingest bars for current constituents from `start` until `run_date`, partitioned by month."""
    inputs = Inputs(spark, data_dir)
    zone = Zone.in_scratch(spark, UNPROCESSED)
    pages = inputs.constituent_pages()
    deliveries = inputs.price_bars()
    return ingest.ingest_prices(pages, deliveries, zone, run_date, start).read()


def ingest_quote_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the vendor's price files into monthly partitions, quarantining invalid lines."""
    zone = Zone.in_scratch(spark, UNPROCESSED)
    prices = ingest.ingest_quote_files(Inputs(spark, data_dir).quote_files(), zone)
    return prices.read().drop("year", "month")


def ingest_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the five daily factors since 2000 as fractions, partitioned by month."""
    zone = Zone.in_scratch(spark, UNPROCESSED)
    return ingest.ingest_factors(Inputs(spark, data_dir).factor_lines(), zone).read()


def build_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide sheets to one current bar per ticker and date, partitioned by month."""
    zone = Zone.in_scratch(spark, PROCESSED)
    return transform.build_prices(Inputs(spark, data_dir).wide_sheets(), zone).read()


def build_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the six trailing returns to every current bar, partitioned by month."""
    zone = Zone.in_scratch(spark, PROCESSED)
    returns = transform.build_returns_from_deliveries(
        Inputs(spark, data_dir).price_bars(), zone
    )
    return returns.read().drop("year", "month")


def factor_panel(
    spark: SparkSession, data_dir: str, rescale_factors: bool = False
) -> DataFrame:
    """Build the main output: bars and returns joined to factors on date, partitioned by year."""
    market = Market(spark, data_dir)
    zone = Zone.in_scratch(spark, PROCESSED)
    panel = transform.build_factor_panel(
        market.returns(), market.factors(), zone, rescale_factors
    )
    return panel.read()


def factor_panel_rescaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel with the factors divided by 100 a second time, as legacy consumers expect."""
    return factor_panel(spark, data_dir, rescale_factors=True)


def transform_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform stage on the wide sheets and factor text, and return the panel."""
    zone = Zone.in_scratch(spark, PROCESSED)
    return transform.transform_zone(Inputs(spark, data_dir), zone).read()


def migrate_inherited_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel, with dividends and capital gains, from legacy wide-format monthly files."""
    zone = Zone(spark, scratch_folder(spark, PROCESSED), ("dividends", "capital_gains"))
    return migration.migrate(Inputs(spark, data_dir).inherited_files(), zone).read()


def slice_month(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int = 3
) -> DataFrame:
    """Return one month of the stored returns, reading only that partition."""
    zone = Zone.in_scratch(spark, PROCESSED)
    returns = transform.build_returns(Market(spark, data_dir).bars(), zone)
    return returns.read_partitions([(year, month)]).drop("year", "month")


def slice_year(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Return one year of the stored factor panel, reading only that partition."""
    market = Market(spark, data_dir)
    zone = Zone.in_scratch(spark, PROCESSED)
    panel = transform.build_factor_panel(market.returns(), market.factors(), zone)
    return panel.read_partitions([(year,)]).drop("year")


def publish_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish current bars, all dated deliveries and factors, and return a summary per month."""
    market = Market(spark, data_dir)
    processed = Zone.in_scratch(spark, PROCESSED)
    unprocessed = Zone.in_scratch(spark, UNPROCESSED)
    processed["prices"].write(market.bars())
    deliveries = market.inputs.price_bars().dropna(subset="date")
    dataclasses.replace(unprocessed["prices"], schema=DELIVERIES).write(deliveries)
    unprocessed["factors"].write(market.factors())
    manifest = publish.publish_zones(
        processed, unprocessed, scratch_folder(spark, "lake")
    )
    return publish.summarize_manifest(manifest)


def full_refresh(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Run the full daily refresh and return the published factor panel."""
    base_dir = scratch_folder(spark, "refresh")
    refresh = DailyRefresh.below(base_dir, Inputs(spark, data_dir), run_date)
    refresh.run()
    return refresh.published(PROCESSED)["factor_panel"].read()


def backfill_months(
    spark: SparkSession,
    data_dir: str,
    first: tuple[int, int] = (2024, 4),
    last: tuple[int, int] = (2024, 7),
    last_load: dt.datetime = LAST_LOAD,
) -> DataFrame:
    """Load prices as of `last_load`, then backfill the months from `first` to `last`."""
    market = Market(spark, data_dir, last_load)
    prices = Zone.in_scratch(spark, PROCESSED)["prices"]
    prices.write(market.bars())
    maintenance.backfill_months(
        prices, market.inputs.price_bars(), MonthRange(first, last)
    )
    return prices.read()


def upsert_prices(
    spark: SparkSession, data_dir: str, last_load: dt.datetime = LAST_LOAD
) -> DataFrame:
    """Load prices as of `last_load`, upsert later deliveries and add each bar's change type."""
    deliveries = Inputs(spark, data_dir).price_bars()
    is_loaded = before("fetched_at", last_load)
    table = PriceTable(spark, scratch_folder(spark, "prices"))
    table.merge(deliveries.filter(is_loaded))
    return table.merge_and_compare(deliveries.filter(~is_loaded)).drop("fetched_at")


def incremental_returns(
    spark: SparkSession, data_dir: str, last_load: dt.datetime = LAST_LOAD
) -> DataFrame:
    """Build returns as of `last_load`, apply later deliveries and return the changed rows."""
    snapshot = Market(spark, data_dir, last_load)
    deliveries = Inputs(spark, data_dir).price_bars()
    returns = transform.build_returns(
        snapshot.bars(), Zone.in_scratch(spark, PROCESSED)
    )
    new_deliveries = deliveries.filter(~before("fetched_at", last_load))
    return maintenance.update_returns(returns, deliveries, new_deliveries)


def restate_panel_factors(
    spark: SparkSession, data_dir: str, last_load: dt.datetime = LAST_LOAD
) -> DataFrame:
    """Return the panel rows whose factors were filled or revised by releases since `last_load`."""
    snapshot = Market(spark, data_dir, last_load)
    current = Market(spark, data_dir)
    panel = Zone.in_scratch(spark, PROCESSED)["factor_panel"]
    # There are few year partitions, so each task can write its own tickers without repartitioning.
    panel.write(
        attach_factors(with_returns(current.bars_by_ticker()), snapshot.factors()),
        as_stored,
    )
    changes = maintenance.restate_factors(panel, current.factors())
    return changes.select(*BAR_KEY, "change", *FACTORS, "old_mkt_rf")


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of every version of each bar with its validity interval."""
    versions = bar_versions(Inputs(spark, data_dir).price_bars())
    return save_table(versions, scratch_folder(spark, "history"), "bar_versions")


def membership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of when each ticker joined and left each index list."""
    intervals = membership_spells(Market(spark, data_dir).snapshots())
    return save_table(intervals, scratch_folder(spark, "history"), "membership_spells")


def publish_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of the files uploaded by each run, according to its log."""
    inputs = Inputs(spark, data_dir)
    audit = Zone.in_scratch(spark, "audit")
    manifest = uploads.build_upload_manifest(
        inputs.upload_logs(), inputs.zone_files(), audit
    )
    return manifest.drop("saved_at")


def verify_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that are missing, unexpected or changed in each upload run's lake."""
    inputs = Inputs(spark, data_dir)
    audit = Zone.in_scratch(spark, "audit")
    manifest = uploads.build_upload_manifest(
        inputs.upload_logs(), inputs.zone_files(), audit
    )
    return uploads.find_lake_discrepancies(manifest, inputs.lake_files())


def publish_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each interrupted upload run's pending files, with their destination and order."""
    inputs = Inputs(spark, data_dir)
    audit = Zone.in_scratch(spark, "audit")
    return uploads.remaining_uploads(inputs.upload_logs(), inputs.zone_files(), audit)


def zone_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the data files and bytes of each upload run by zone and dataset."""
    return uploads.zone_inventory(Inputs(spark, data_dir).zone_files())

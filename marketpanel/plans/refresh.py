"""The daily refresh: extract, transform and load as one restartable application."""

import datetime as dt
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from marketpanel.operators.deliveries import (
    drop_empty_bars,
    get_latest_deliveries_by_month,
)
from marketpanel.operators.periods import filter_dates
from marketpanel.plans.ingest import (
    PRICE_HISTORY_START,
    parse_and_quarantine_factors,
    get_current_tickers,
)
from marketpanel.plans.journal import Journal, fingerprint
from marketpanel.plans.publish import ProgressCallback, publish_zones
from marketpanel.plans.transform import rebuild_processed
from marketpanel.session import run_concurrently
from marketpanel.sources.inputs import Inputs
from marketpanel.sources.landed_files import LandingZone
from marketpanel.sources.quote_files import (
    parse_quote_files,
    get_rejections,
    vendor_bars,
)
from marketpanel.storage import files
from marketpanel.storage.dataset import as_stored
from marketpanel.storage.scratch import materialize_as_table
from marketpanel.storage.zones import Zone
from marketpanel.tasks import TASK_COLUMN


@dataclass(frozen=True)
class DailyRefresh:
    """Rebuilds both zones from `inputs` and publishes them to `target`.

    All five datasets are fully overwritten, regardless of what earlier runs left behind. Stages
    share data only through storage, so a scheduler can run each independently. The run date is
    passed in rather than read from the system clock, which makes runs reproducible.
    """

    inputs: Inputs
    unprocessed: Zone
    processed: Zone
    target: str
    run_date: dt.date
    start: dt.date = PRICE_HISTORY_START
    rescale_factors: bool = False

    @classmethod
    def below(
        cls, base_dir: str, inputs: Inputs | LandingZone, run_date: dt.date
    ) -> Self:
        """Create a refresh with both zones and the target under `base_dir`."""
        unprocessed = Zone(inputs.spark, f"{base_dir}/unprocessed")
        processed = Zone(inputs.spark, f"{base_dir}/processed")
        return cls(inputs, unprocessed, processed, f"{base_dir}/lake", run_date)

    def extract(self) -> None:
        """Load the index constituents' bars and the factors into the unprocessed zone."""
        zone = self.unprocessed
        lines = self.inputs.factor_lines()
        bars = self._bars_by_month(get_current_tickers(self.inputs.constituent_pages()))
        load_jobs = [
            lambda: zone["prices"].replace_all(bars, as_stored),
            lambda: zone["factors"].replace_all(
                parse_and_quarantine_factors(lines, zone)
            ),
        ]
        run_concurrently(zone.spark, load_jobs)

    def transform(self) -> None:
        """Build the processed zone's prices, returns and panel from the unprocessed zone."""
        bars = drop_empty_bars(self.unprocessed["prices"].read())
        factors = self.unprocessed["factors"]
        rebuild_processed(
            bars, factors, self.processed, self.rescale_factors, as_stored
        )

    def load(
        self, journal: Journal | None = None, progress: ProgressCallback | None = None
    ) -> DataFrame:
        """Publish both zones and return the manifest."""
        return publish_zones(
            self.processed, self.unprocessed, self.target, journal, progress
        )

    def run(self, progress: ProgressCallback | None = None) -> DataFrame:
        """Run the three stages and return the manifest. The first failure aborts the run.

        Rerunning resumes an interrupted run, unless a setting or an input file has changed.
        """
        input_version = files.fingerprint_files(
            self.inputs.spark, self._input_locations()
        )
        run_fingerprint = fingerprint(input_version, self.start, self.rescale_factors)
        run_name = f"refresh-{self.run_date}-{run_fingerprint}"
        journal = Journal.resume_or_start(self.inputs.spark, self.target, run_name)
        extracted = [self.unprocessed[name] for name in ("prices", "factors")]
        transformed = [
            self.processed[name] for name in ("prices", "returns", "factor_panel")
        ]
        journal.once("extract", extracted, self.extract)
        journal.once("transform", extracted + transformed, self.transform)
        return self.load(journal, progress)

    def published(self, zone_name: str) -> Zone:
        """Return the published copy of a zone at the target."""
        return Zone(self.inputs.spark, f"{self.target}/{zone_name}")

    def _bars_by_month(self, tickers: DataFrame) -> DataFrame:
        deliveries = filter_dates(self.inputs.price_bars(), self.start, self.run_date)
        return get_latest_deliveries_by_month(deliveries.join(tickers, "ticker"))

    def _input_locations(self) -> list[str]:
        return list(
            map(
                self.inputs.location,
                ("constituent_pages", "price_bars", "factor_lines"),
            )
        )


@dataclass(frozen=True)
class FileRefresh(DailyRefresh):
    """A refresh that reads only downloaded files. Rejected price files and lines are quarantined."""

    inputs: LandingZone

    def _bars_by_month(self, tickers: DataFrame) -> DataFrame:
        parsed = materialize_as_table(parse_quote_files(self.inputs.quote_files()))
        self.unprocessed.quarantine("quote_lines", get_rejections(parsed))
        bars = filter_dates(
            vendor_bars(parsed.join(tickers, "ticker")), self.start, self.run_date
        )
        return self.unprocessed["prices"].dealt(bars).drop("file_id", TASK_COLUMN)

    def _input_locations(self) -> list[str]:
        return list(map(self.inputs.location, ("pages", "quotes", "factors")))

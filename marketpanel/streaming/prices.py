"""Streaming jobs that maintain current bars, the factor panel and a quote board from deliveries."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketpanel.functions.numeric import relative_change
from marketpanel.operators.deliveries import has_null_key, deduplicate_if_skewed
from marketpanel.operators.joins import attach_factors, look_up_tickers
from marketpanel.operators.returns import with_returns_by_year
from marketpanel.plans.maintenance import recompute_affected_months
from marketpanel.plans.price_table import PriceTable
from marketpanel.schemas import BAR_KEY, DELIVERIES, FACTOR_PANEL
from marketpanel.storage.dataset import Dataset, by_hash
from marketpanel.storage.scratch import materialize, materialize_as_table
from marketpanel.streaming.job import BatchLog, StreamJob
from marketpanel.tasks import PeriodRowCounts

_BOARD_SCHEMA = (
    "ticker string, date date, close double, "
    "previous_date date, previous_close double, change double"
)


class PriceStream(StreamJob):
    """Upserts bars into monthly partitions, quarantining deliveries with a null ticker or date."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 1):
        super().__init__(spark, folder)
        self.prices = PriceTable(spark, f"{folder}/prices", buckets)
        self.quarantine = BatchLog(spark, f"{folder}/quarantine", DELIVERIES)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.quarantine.add(batch.filter(has_null_key()), batch_id)
        self.prices.merge(batch)

    def read(self) -> DataFrame:
        return self.prices.bars.read().select(*DELIVERIES.names)


class PanelStream(StreamJob):
    """Maintains the factor panel by year, recomputing later returns affected by a changed bar.

    Each year is partitioned like the `PriceTable`, so only the affected months are rewritten.
    """

    def __init__(
        self, spark: SparkSession, folder: str, factors: DataFrame, buckets: int = 1
    ):
        super().__init__(spark, folder)
        self.prices = PriceTable(spark, f"{folder}/prices", buckets)
        layout = self.prices.bars.layout
        self.panel = Dataset(
            spark, f"{folder}/factor_panel", FACTOR_PANEL, layout
        ).create()
        self._factors = materialize(factors)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        deliveries = deduplicate_if_skewed(batch)
        self.prices.merge(deliveries)
        recompute_affected_months(
            self.panel, self._panel_of, self.prices.bars, deliveries.months
        )

    def read(self) -> DataFrame:
        return self.panel.read().select(*FACTOR_PANEL.names)

    def _panel_of(
        self, bars: DataFrame, output_filter: Column, row_counts: PeriodRowCounts
    ) -> DataFrame:
        return attach_factors(
            with_returns_by_year(bars, output_filter, row_counts), self._factors
        )


class QuoteBoardStream(StreamJob):
    """Maintains each ticker's latest close, previous close and relative `change` between them."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 8):
        super().__init__(spark, folder)
        self.prices = PriceTable(spark, f"{folder}/prices")
        schema = StructType.fromDDL(_BOARD_SCHEMA)
        layout = by_hash("ticker", buckets)
        self.board = Dataset(spark, f"{folder}/board", schema, layout).create()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.board.recover()
        self.prices.merge(batch)
        months = self.prices.bars.partitions_of(batch.filter(~has_null_key()))
        tickers = materialize_as_table(
            batch.filter(~has_null_key()).select("ticker").distinct()
        )

        # Board quotes outside the merged months are still valid; reuse them to skip a history scan.
        merged_bars = self.prices.bars.read_partitions(months).join(
            tickers, "ticker", "left_semi"
        )
        existing = self.board.read().join(tickers, "ticker", "left_semi")
        candidates = _bars_to_quotes(merged_bars).union(
            _board_to_quotes(existing).filter(~self.prices.bars.is_in(months))
        )
        updated = materialize(_build_quote_board(candidates))
        # If a ticker's previous quote moved back in time, a quote was withdrawn and its replacement
        # may not be on the board. Only those tickers need a full history lookup.
        rolled_back = materialize_as_table(_find_rolled_back_tickers(existing, updated))
        if not rolled_back.isEmpty():
            rebuilt = _build_quote_board(
                _bars_to_quotes(look_up_tickers(self.prices.bars.read(), rolled_back))
            )
            updated = updated.join(rolled_back, "ticker", "left_anti").unionByName(
                rebuilt
            )
        self.board.replace_keys(tickers, updated)

    def read(self) -> DataFrame:
        return self.board.read().drop("bucket")


def _bars_to_quotes(bars: DataFrame) -> DataFrame:
    return bars.select(*BAR_KEY, "close").dropna()


def _board_to_quotes(board: DataFrame) -> DataFrame:
    unpivoted = F.stack(F.lit(2), "date", "close", "previous_date", "previous_close")
    return board.select("ticker", unpivoted.alias("date", "close")).dropna()


def _build_quote_board(quotes: DataFrame) -> DataFrame:
    latest_first = Window.partitionBy("ticker").orderBy(F.desc("date"))
    # Spark also applies this limit before the shuffle, so a task emits at most two rows per ticker.
    latest_two = quotes.withColumn("place", F.row_number().over(latest_first)).filter(
        "place <= 2"
    )
    return (
        latest_two.withColumns(
            {
                "previous_date": F.lead("date").over(latest_first),
                "previous_close": F.lead("close").over(latest_first),
            }
        )
        .filter(F.col("place") == 1)
        .withColumn("change", relative_change(F.col("close"), F.col("previous_close")))
        .drop("place")
    )


def _find_rolled_back_tickers(existing: DataFrame, updated: DataFrame) -> DataFrame:
    old_dates = existing.select("ticker", F.col("previous_date").alias("was")).dropna()
    joined = old_dates.join(updated, "ticker", "left")
    is_rolled_back = F.isnull("previous_date") | (F.col("previous_date") < F.col("was"))
    return joined.filter(is_rolled_back).select("ticker")

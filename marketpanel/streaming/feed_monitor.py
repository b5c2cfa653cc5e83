"""Hourly monitoring metrics for the incoming price feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketpanel.functions.numeric import finite
from marketpanel.storage.dataset import Dataset, Layout
from marketpanel.storage.scratch import materialize, materialize_as_table
from marketpanel.streaming.job import StreamJob
from marketpanel.tasks import parallelism_for

_BY_YEAR_OF_ARRIVAL = {"year": "year(window_start)"}
BY_MONTH_OF_ARRIVAL = {**_BY_YEAR_OF_ARRIVAL, "month": "month(window_start)"}
BY_DAY_OF_ARRIVAL = {**BY_MONTH_OF_ARRIVAL, "day": "day(window_start)"}
_ARRIVALS_SCHEMA = "window_start timestamp_ntz, fetch_id bigint, ticker string, date date, no_close boolean"
_COUNTS_SCHEMA = (
    "window_start timestamp_ntz, bar_count bigint, late_count bigint, "
    "max_delay int, no_close bigint"
)
# A bar is expected to arrive the night after its trading day.
_EXPECTED_DELAY_DAYS = 1


def to_arrivals(deliveries: DataFrame) -> DataFrame:
    """Select the monitoring columns, truncating `fetched_at` to the hour as `window_start`."""
    # Avoid `date_trunc`, which converts through the session time zone and is affected by DST gaps.
    midnight = F.col("fetched_at").cast("date").cast("timestamp_ntz")
    hour = midnight + F.make_dt_interval(hours=F.hour("fetched_at"))
    no_close = F.isnull(finite(F.col("close")))
    return deliveries.select(
        hour.alias("window_start"),
        "fetch_id",
        "ticker",
        "date",
        no_close.alias("no_close"),
    )


def hourly_counts(arrived: DataFrame) -> DataFrame:
    """Deduplicate arrivals, then compute hourly total, late and no-close counts and max delay."""
    delay = F.datediff(F.col("window_start").cast("date"), "date")
    return (
        arrived.distinct()
        .groupBy("window_start")
        .agg(
            F.count("*").alias("bar_count"),
            F.count_if(delay > _EXPECTED_DELAY_DAYS).alias("late_count"),
            F.max(delay).alias("max_delay"),
            F.count_if("no_close").alias("no_close"),
        )
    )


class FeedMonitorStream(StreamJob):
    """Maintains the `hourly_counts` table, recomputing only the hours present in each batch.

    Duplicates share a fetch timestamp, so they count once however late they arrive. Arrivals are
    partitioned by day by default, and each batch reads only its affected partitions. Prefer monthly
    partitions when replaying many years.
    """

    def __init__(
        self, spark: SparkSession, folder: str, layout: Layout = BY_DAY_OF_ARRIVAL
    ):
        super().__init__(spark, folder)
        self.arrived = Dataset(
            spark, f"{folder}/arrivals", StructType.fromDDL(_ARRIVALS_SCHEMA), layout
        )
        self.counts = Dataset(
            spark,
            f"{folder}/hourly_counts",
            StructType.fromDDL(_COUNTS_SCHEMA),
            _BY_YEAR_OF_ARRIVAL,
        ).create()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.recover()
        # A retried batch is appended again, but rows are deduplicated before counting.
        with parallelism_for(batch):
            partitions = self.arrived.append(to_arrivals(batch))
        hours = materialize(to_arrivals(batch).select("window_start").distinct())
        arrivals = self.arrived.read_partitions(partitions)
        # Size tasks by row count: arrivals are small on disk, but deduplicated in task memory.
        with parallelism_for(arrivals):
            # Safe to broadcast: there is at most one row per calendar hour.
            affected_arrivals = arrivals.join(F.broadcast(hours), "window_start")
            counts = materialize_as_table(hourly_counts(affected_arrivals))
        self.counts.replace_keys(hours, counts)

    def read(self) -> DataFrame:
        return self.counts.read().drop("year")

"""A table of current bars that supports upserts from out-of-order deliveries."""

from collections import Counter
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpanel.operators.deliveries import (
    DeliveriesWithStats,
    day_bit,
    drop_empty_bars,
    is_empty_bar,
    deduplicate_if_skewed,
)
from marketpanel.schemas import BAR_KEY, DELIVERIES, DELIVERY_ORDER, MEASURES
from marketpanel.storage.dataset import BY_YEAR, Dataset, Partition, by_month_and_ticker
from marketpanel.storage.scratch import materialize_as_table
from marketpanel.tasks import TASK_COLUMN, PeriodRowCounts

# Delivery sources in tie-break order. Stored rows rank first, so a replayed delivery is a no-op.
_STORED, _WITHDRAWN, _INCOMING = range(3)


class PriceTable:
    """The current bars in `<path>/bars`, partitioned by month, with their delivery metadata.

    Empty deliveries are kept as tombstones in `<path>/withdrawals`, so that a late-arriving older
    delivery cannot restore a withdrawn bar. `buckets` is fixed for the table's lifetime; choose it
    so that each bucket holds about one file per month.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 1):
        layout = by_month_and_ticker(buckets)
        self.bars = Dataset(spark, f"{path}/bars", DELIVERIES, layout).create()
        self._withdrawals = Dataset(spark, f"{path}/withdrawals", DELIVERIES, BY_YEAR)

    def merge(self, deliveries: DataFrame | DeliveriesWithStats) -> DataFrame:
        """Append the new bars, and rewrite only partitions in which a bar is replaced or deleted.

        The latest delivery always wins, so an interrupted merge is safe to retry and a repeated one
        changes no files. Returns the applied deliveries, with each key's previous bar as `earlier`.
        """
        self.bars.recover()
        if isinstance(deliveries, DataFrame):
            deliveries = deduplicate_if_skewed(deliveries)
        merged = materialize_as_table(
            self._merged(deliveries), ["is_empty", "is_contested"]
        )
        is_incoming = F.col("source") == _INCOMING
        withdrawals = merged.filter(is_incoming & F.col("is_empty"))
        self._withdrawals.append(withdrawals.select(*DELIVERIES.names))
        # A merge can be interrupted between writing a tombstone and deleting its `earlier` bar.
        changes = merged.filter(is_incoming | F.isnotnull("earlier"))
        overlap_rows = merged.filter("is_contested")
        stale_keys = overlap_rows.filter(F.isnotnull("earlier")).select(*BAR_KEY)
        self.bars.apply_changes(
            stale_keys,
            _select_non_empty_bars(changes),
            _select_non_empty_bars(overlap_rows),
        )
        return changes.select(*DELIVERIES.names, "earlier")

    def merge_and_compare(self, deliveries: DataFrame) -> DataFrame:
        """Merge `deliveries` and return the full table with each bar's `change` type.

        A bar is 'inserted', 'updated' if any measure changed, or 'unchanged'.
        """
        change_type = F.when(F.isnull("earlier"), "inserted")
        change_type = change_type.when(
            F.col("earlier") != F.struct(*MEASURES), "updated"
        )
        changes = self.merge(deliveries).select(*BAR_KEY, change_type.alias("change"))
        changed_partitions = self.bars.partitions_of(changes)
        result = self.bars.read_partitions(changed_partitions).join(
            changes, list(BAR_KEY), "left"
        )
        unchanged_bars = self.bars.read_partitions(
            self.bars.partitions() - changed_partitions
        )
        result = result.unionByName(unchanged_bars, allowMissingColumns=True)
        return result.select(*DELIVERIES.names, "change").fillna(
            {"change": "unchanged"}
        )

    def _merged(self, incoming: DeliveriesWithStats) -> DataFrame:
        """Return the latest record for each incoming key and each key in an overlapping partition.

        Each row has its `source`, the stored bar it supersedes (`earlier`), an `is_empty` flag, and
        an `is_contested` flag for overlapping partitions, which already contain an incoming key.
        """
        incoming_counts = self.bars.sizes_of(incoming.months)
        overlap_counts = self._contested(incoming.months, incoming_counts)
        withdrawals = self._withdrawals.read_partitions(
            {(year,) for year, *_ in incoming_counts}
        )
        existing = {
            _STORED: self.bars.read_partitions(overlap_counts),
            _WITHDRAWN: withdrawals,
        }
        row_counts = incoming_counts + overlap_counts + self.bars.sizes_of(withdrawals)
        candidates = incoming.rows.select(
            *DELIVERIES.names, F.lit(_INCOMING).alias("source")
        )
        for source, df in existing.items():
            candidates = candidates.union(df.select(*DELIVERIES.names, F.lit(source)))

        key_window = Window.partitionBy(TASK_COLUMN, *BAR_KEY).orderBy(
            *map(F.desc, DELIVERY_ORDER), "source"
        )
        full_window = key_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        is_stored = F.col("source") == _STORED
        stored_bar = F.first(
            F.when(is_stored, F.struct(*MEASURES)), ignorenulls=True
        ).over(full_window)
        ranked = self.bars.dealt(candidates, row_counts).withColumns(
            {
                "place": F.row_number().over(key_window),
                "earlier": F.when(~is_stored, stored_bar),
            }
        )
        return ranked.filter(F.col("place") == 1).select(
            *DELIVERIES.names,
            "source",
            "earlier",
            is_empty_bar().alias("is_empty"),
            self.bars.is_in(overlap_counts).alias("is_contested"),
        )

    def _contested(
        self, months: DataFrame, partitions: Collection[Partition]
    ) -> PeriodRowCounts:
        """Return row counts for the `partitions` that already hold a ticker and day in `months`."""
        stored_days = self.bars.read_partitions(partitions).select(
            *BAR_KEY, day_bit().alias("day")
        )
        combined = stored_days.unionByName(
            months.select(*BAR_KEY, "days"), allowMissingColumns=True
        )
        by_ticker = combined.groupBy(
            "ticker", F.trunc("date", "month").alias("date")
        ).agg(
            F.count("day").alias("bars"),
            F.expr("bit_or(day) & bit_or(days) != 0").alias("again"),
        )
        totals = by_ticker.groupBy(*map(F.expr, self.bars.layout.values())).agg(
            F.sum("bars"), F.bool_or("again")
        )
        return Counter(
            {
                tuple(part): count
                for *part, count, overlaps in totals.collect()
                if overlaps
            }
        )


def _select_non_empty_bars(merged: DataFrame) -> DataFrame:
    # Filtering on `is_empty` is required for partition pruning to skip the files of empty bars.
    return drop_empty_bars(merged.filter("NOT is_empty")).select(*DELIVERIES.names)

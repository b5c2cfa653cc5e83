"""Deduplicate vendor deliveries into the current bars.

A vendor delivers the same ticker and date many times: duplicates, corrections, and empty bars that
act as tombstones. Deliveries can be heavily skewed by ticker, so they are only shuffled by ticker
*and* date, or by ticker and month after checking that each group fits in a task. After
deduplication a ticker has at most one row per day, which makes the per-ticker windows in the rest
of the library safe.
"""

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.functions.numeric import finite
from marketpanel.operators.ordered_groups import (
    RangePartitionedGroups,
    SinglePartitionGroups,
    groups_fit_tasks,
)
from marketpanel.schemas import BAR_KEY, DELIVERY_ORDER, MEASURES, PRICE_MEASURES
from marketpanel.storage.scratch import materialize_as_table
from marketpanel.tasks import (
    ROW_COUNT_COLUMN,
    TASK_COLUMN,
    repartition_by_period,
    count_rows_by_period,
)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the row with the greatest `order_by` values.

    Spark also applies the limit before the shuffle, so each task emits at most one row per key.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    ranked = df.withColumn("_age", F.row_number().over(window))
    return ranked.filter(F.col("_age") == 1).drop("_age")


def before(column: str, cutoff: dt.datetime) -> Column:
    """Check whether the timestamp_ntz `column` precedes `cutoff`, in any session time zone."""
    return F.col(column) < F.lit(cutoff.isoformat()).cast("timestamp_ntz")


def has_null_key() -> Column:
    """Check whether a row's ticker or date is null."""
    return F.isnull("ticker") | F.isnull("date")


def is_empty_bar() -> Column:
    """Check whether all six measures are null."""
    return F.isnull(F.coalesce(*MEASURES))


def nullify_non_finite(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with nulls."""
    return bars.withColumns({name: finite(F.col(name)) for name in PRICE_MEASURES})


def drop_empty_bars(bars: DataFrame) -> DataFrame:
    """Drop bars whose measures are all null, keeping partially populated bars."""
    return bars.filter(~is_empty_bar())


def get_valid_deliveries(deliveries: DataFrame) -> DataFrame:
    """Drop deliveries with a null ticker or date, and replace non-finite prices with nulls."""
    return nullify_non_finite(deliveries.filter(~has_null_key()))


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each ticker and date, even if it is empty."""
    return get_latest_records(get_valid_deliveries(deliveries), BAR_KEY, DELIVERY_ORDER)


class DeliveriesWithStats(NamedTuple):
    """Valid deliveries, with materialized statistics for planning work without another scan.

    For each ticker and month, `months` holds the first `date`, the row count in `ROW_COUNT_COLUMN`,
    and `days`, a bitmask combining the `day_bit` of every date present.
    """

    rows: DataFrame
    months: DataFrame


def day_bit() -> Column:
    """Return a bitmask with only the bit for the row's day of the month set."""
    return F.expr("shiftleft(1L, day(date))")


def deduplicate_if_skewed(deliveries: DataFrame) -> DeliveriesWithStats:
    """Return the valid deliveries, deduplicated if any ticker-month is too large for one task."""
    valid_deliveries = get_valid_deliveries(deliveries)
    keys = ["ticker", "_month"]
    aggregates = [F.min("date").alias("date"), F.bit_or(day_bit()).alias("days")]
    monthly_stats = (
        _with_month(valid_deliveries)
        .groupBy(*keys)
        .agg(*aggregates, F.count("*").alias(ROW_COUNT_COLUMN))
    )
    monthly_stats = materialize_as_table(monthly_stats)
    if groups_fit_tasks(monthly_stats, keys, size=ROW_COUNT_COLUMN):
        return DeliveriesWithStats(valid_deliveries, monthly_stats)
    deduplicated_stats = monthly_stats.withColumn(ROW_COUNT_COLUMN, F.bit_count("days"))
    return DeliveriesWithStats(get_latest_deliveries(deliveries), deduplicated_stats)


def get_latest_deliveries_by_month(deliveries: DataFrame) -> DataFrame:
    """Return the same rows as `get_latest_deliveries`, partitioned for writing by month."""
    df, monthly_stats = deduplicate_if_skewed(deliveries)
    partitioned = repartition_by_period(
        _with_month(df), ["_month"], count_rows_by_period(monthly_stats, ["_month"])
    )
    return get_latest_records(
        partitioned, [TASK_COLUMN, *BAR_KEY], DELIVERY_ORDER
    ).drop(TASK_COLUMN, "_month")


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("_month", F.year("date") * 12 + F.month("date"))


def current_bars(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery per ticker and date, unless it is a tombstone (an empty bar)."""
    # Flagging before the shuffle lets Spark prune the measures that the caller does not use.
    flagged = get_valid_deliveries(deliveries).withColumn("_withdrawn", is_empty_bar())
    return (
        get_latest_records(flagged, BAR_KEY, DELIVERY_ORDER)
        .filter(~F.col("_withdrawn"))
        .drop("_withdrawn")
    )


def bar_versions(deliveries: DataFrame) -> DataFrame:
    """Build each bar's SCD Type 2 history, with `version`, `valid_from` and `valid_to`.

    A delivery starts a new version if it is the first or differs from the previous delivery.
    """
    packed = get_valid_deliveries(deliveries).select(
        *BAR_KEY, *DELIVERY_ORDER, F.struct(*MEASURES).alias("bar")
    )
    # Duplicates never start a version, so deduplicate only if a group is too large for one task.
    if groups_fit_tasks(packed, BAR_KEY):
        strategy = SinglePartitionGroups()
    else:
        strategy = RangePartitionedGroups()
        packed = packed.distinct()
    with_previous = strategy.shifted(
        packed, BAR_KEY, DELIVERY_ORDER, "bar", -1, "previous_bar"
    )
    changes = with_previous.filter(
        ~F.col("bar").eqNullSafe(F.col("previous_bar"))
    ).drop("previous_bar")
    versions = strategy.shifted(
        changes, BAR_KEY, DELIVERY_ORDER, "fetched_at", 1, "valid_to"
    )
    return strategy.numbered(versions, BAR_KEY, DELIVERY_ORDER).select(
        *BAR_KEY,
        F.col("position").cast("int").alias("version"),
        "bar.*",
        "fetch_id",
        F.col("fetched_at").alias("valid_from"),
        "valid_to",
    )

"""Filtering and aggregation by calendar period."""

import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.functions.dates import month_index, year_and_month


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of months from `first` to `last`, each given as (year, month)."""

    first: tuple[int, int]
    last: tuple[int, int]

    def __post_init__(self) -> None:
        if dt.date(*self.first, 1) > dt.date(*self.last, 1):
            raise ValueError(f"{self.first} is later than {self.last}")

    def __iter__(self) -> Iterator[tuple[int, int]]:
        months = product(range(self.first[0], self.last[0] + 1), range(1, 13))
        return (month for month in months if self.first <= month <= self.last)

    @property
    def start(self) -> dt.date:
        """The first day of the range."""
        return dt.date(*self.first, 1)

    @property
    def end(self) -> dt.date:
        """The first day after the range."""
        year, month = self.last
        return dt.date(year + month // 12, month % 12 + 1, 1)


def filter_dates(
    df: DataFrame, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Return the rows dated from `start` (inclusive) to `end` (exclusive).

    Spark cannot prune partitions from a date filter, so the bounds are also applied to the `year`
    and `month` partition columns of a stored dataset.
    """
    partition_columns = [name for name in ("year", "month") if name in df.columns]
    period = F.struct(*partition_columns) if "year" in partition_columns else None

    def to_period(day: dt.date) -> Column:
        return F.struct(
            *(F.lit(getattr(day, name)).alias(name) for name in partition_columns)
        )

    df = df.filter(F.isnotnull("date"))
    if start is not None:
        df = df.filter(F.col("date") >= start)
        if period is not None:
            df = df.filter(period >= to_period(start))
    if end is not None:
        df = df.filter(F.col("date") < end)
        if period is not None:
            df = df.filter(period <= to_period(end - dt.timedelta(days=1)))
    return df


def in_adjacent_month(column: str, offset: int) -> Column:
    """Return the ticker's `column` in the next (1) or previous (-1) calendar month.

    The result is null if that month has no row. Expects one row per `ticker`, `year` and `month`.
    """
    window = Window.partitionBy("ticker").orderBy("year", "month")
    shift = F.lead if offset > 0 else F.lag
    month_idx = month_index(F.col("year"), F.col("month"))
    return F.when(
        shift(month_idx).over(window) == month_idx + offset, shift(column).over(window)
    )


def summarize_deliveries_by_month(deliveries: DataFrame) -> DataFrame:
    """Count the rows, distinct tickers and distinct dates in each month that has deliveries."""
    # Encode each month's days as a bitmask to avoid a second distinct count.
    per_ticker = (
        deliveries.filter(F.isnotnull("date"))
        .groupBy(*year_and_month(), "ticker")
        .agg(
            F.count("*").alias("row_count"),
            F.expr("bit_or(shiftleft(1L, day(date)))").alias("days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    return per_ticker.groupBy("year", "month").agg(
        F.sum("row_count").alias("row_count"),
        F.count("ticker").alias("ticker_count"),
        F.bit_count(F.bit_or("days")).cast("bigint").alias("date_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.max("last_fetched_at").alias("last_fetched_at"),
    )

"""Incremental updates to stored datasets that avoid a full rebuild.

Partitions without changes keep their files.
"""

import datetime as dt
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.operators.deliveries import current_bars, has_null_key
from marketpanel.operators.joins import attach_factors, look_up_tickers
from marketpanel.operators.periods import MonthRange, filter_dates
from marketpanel.operators.returns import ticker_window, with_returns
from marketpanel.schemas import BAR_KEY, FACTORS, HORIZONS, RETURNS
from marketpanel.storage.dataset import Dataset, Partition, as_stored
from marketpanel.storage.scratch import materialize, materialize_as_table
from marketpanel.tasks import PeriodRowCounts

# Returns that differ by no more than this are not reported as changed.
RETURN_TOLERANCE = 1e-12
# This many calendar days cover the longest horizon, unless a ticker has large gaps.
_TYPICAL_LOOKBACK_DAYS = 180


def backfill_months(prices: Dataset, deliveries: DataFrame, months: MonthRange) -> None:
    """Overwrite `months` from `deliveries`. A month whose bars were all withdrawn is emptied."""
    in_range = filter_dates(deliveries, months.start, months.end)
    prices.replace(list(months), current_bars(in_range))


@dataclass(frozen=True)
class _Scope:
    """The rows that new deliveries can change, plus the rows in their lookback windows.

    Most `affected` tickers only need rows from `start` onward. The `deep` tickers, which have a
    correction to an old date or too few recent closes, need their full history.
    """

    affected: DataFrame
    deep: DataFrame
    start: dt.date | None

    @classmethod
    def of(cls, new_deliveries: DataFrame, stored_df: DataFrame) -> "_Scope":
        affected, start, _ = _affected_tickers(new_deliveries)
        covered_tickers = (
            filter_dates(stored_df, start)
            .join(affected, "ticker")
            .filter((F.col("date") < F.col("affected_from")) & F.isnotnull("close"))
            .groupBy("ticker")
            .count()
            .filter(F.col("count") >= max(HORIZONS))
        )
        # Materialize as a table, like `affected`, so that Spark has size statistics.
        deep = materialize_as_table(
            affected.join(covered_tickers, "ticker", "left_anti")
        )
        return cls(affected, deep, start)

    def select(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the rows in scope and add each ticker's `affected_from`."""
        recent = filter_dates(df, start=self.start).join(self.affected, "ticker")
        return recent.union(
            look_up_tickers(filter_dates(df, end=self.start), self.deep)
        )


def _affected_tickers(
    new_deliveries: DataFrame,
) -> tuple[DataFrame, dt.date | None, int | None]:
    """Return `affected_from` per ticker, the median lookback start and the first affected year."""
    # A table has size statistics, so Spark broadcasts it if and only if it is small.
    by_ticker = new_deliveries.filter(~has_null_key()).groupBy("ticker")
    affected = materialize_as_table(by_ticker.agg(F.min("date").alias("affected_from")))
    start = F.date_sub(
        F.percentile_approx("affected_from", 0.5), _TYPICAL_LOOKBACK_DAYS
    )
    return affected, *affected.agg(start, F.year(F.min("affected_from"))).first()


def resync(
    target: Dataset,
    derive: Callable[[DataFrame], DataFrame],
    bars: DataFrame,
    new_deliveries: DataFrame,
) -> DataFrame:
    """Update `target` to match `derive(bars)`, where `bars` already includes `new_deliveries`.

    `derive` must return one row per bar and look back no further than `with_returns`, so that only
    the delivered tickers can change, and only from their earliest delivered date onward. Returns
    the changed keys with their `old` and `new` values, null where there is no row.
    """
    target.recover()
    stored_df = target.read()
    scope = _Scope.of(new_deliveries, stored_df)
    values = F.struct(*(name for name in target.schema.names if name not in BAR_KEY))

    def select_for_comparison(df: DataFrame, alias: str) -> DataFrame:
        affected = df.filter(F.col("date") >= F.col("affected_from"))
        return affected.select(*BAR_KEY, values.alias(alias))

    old = select_for_comparison(scope.select(stored_df), "old")
    new = select_for_comparison(derive(scope.select(bars)), "new")
    joined = old.join(new, list(BAR_KEY), "full")
    changes = materialize_as_table(
        joined.filter(~F.col("old").eqNullSafe(F.col("new")))
    )
    upserts = changes.filter(F.isnotnull("new")).select(*BAR_KEY, "new.*")
    target.apply_changes(changes.filter(F.isnotnull("old")).select(*BAR_KEY), upserts)
    return changes


def recompute_affected_months(
    target: Dataset,
    derive: Callable[[DataFrame, Column, PeriodRowCounts], DataFrame],
    bars: Dataset,
    new_deliveries: DataFrame,
) -> None:
    """Like `resync`, without a change report, for `bars` partitioned by month like `target`.

    `derive` takes bars, an output filter and output row counts, like `with_returns_by_year`.
    `new_deliveries` only needs the first date per ticker and month. Partitions that only gain rows
    get a new file. Other affected partitions are recomputed from `bars` alone, so nothing is
    compared or staged, and rerunning the call completes an interrupted update.
    """
    target.recover()
    delivered_keys = new_deliveries.filter(~has_null_key()).select(*BAR_KEY)
    all_bars = bars.read()
    affected, start, first_year = _affected_tickers(delivered_keys)
    # The months that a delivery affects depend only on later bars, so no lookback is needed.
    early = materialize_as_table(affected.filter(F.col("affected_from") < start))
    later_bars = _Scope(affected, early, start).select(
        all_bars.filter(F.col("year") >= first_year)
    )
    affected_partitions = target.partitions_of(
        _affected_months(later_bars, delivered_keys)
    )
    is_affected = F.coalesce(F.col("date") >= F.col("affected_from"), F.lit(False))

    def read_with_affected_from(
        dataset: Dataset, partitions: Collection[Partition]
    ) -> DataFrame:
        return dataset.read_partitions(partitions).join(affected, "ticker", "left")

    def count_rows(
        dataset: Dataset, partitions: set[Partition]
    ) -> dict[Partition, tuple[int, int]]:
        if not partitions:
            return {}
        df = read_with_affected_from(dataset, partitions)
        counts = df.groupBy(*target.layout).agg(
            F.count_if(~is_affected), F.count_if(is_affected)
        )
        return {row[:-2]: row[-2:] for row in counts.collect()}

    def derive_rows(scope: _Scope, row_counts: PeriodRowCounts) -> DataFrame:
        last_year = max((year for year, *_ in row_counts), default=None)
        input_bars = scope.select(all_bars.filter(F.col("year") <= last_year))
        output_filter = bars.is_read_from(row_counts) & is_affected
        return derive(input_bars, output_filter, row_counts).select(
            *target.schema.names
        )

    target_counts = count_rows(target, affected_partitions & target.partitions())
    bar_counts = count_rows(
        bars, {part for part, (_, stale) in target_counts.items() if not stale}
    )
    append_only = {
        part: new
        for part, (old, new) in bar_counts.items()
        if target_counts[part] == (old, 0)
    }
    if stale_partitions := affected_partitions - append_only.keys():
        # These partitions are fully recomputed, so the lookback rows come from other partitions.
        other_bars = all_bars.filter(~bars.is_read_from(stale_partitions))
        scope = _Scope.of(bars.read_partitions(stale_partitions), other_bars)
        target.replace(
            stale_partitions,
            derive_rows(scope, bars.sizes(stale_partitions)),
            as_stored,
        )
    if append_counts := Counter(
        {part: new for part, new in append_only.items() if new}
    ):
        scope = _Scope.of(
            read_with_affected_from(bars, append_counts).filter(is_affected), all_bars
        )
        target.append(derive_rows(scope, append_counts), as_stored)


def _affected_months(bars: DataFrame, delivered_keys: DataFrame) -> DataFrame:
    """Return ticker-months (`date` is the month start) with a delivery in them or their lookback."""
    flagged = bars.select(*BAR_KEY, "close").unionByName(
        delivered_keys.withColumn("is_delivered", F.lit(True)), allowMissingColumns=True
    )
    months = flagged.groupBy("ticker", F.trunc("date", "month").alias("date")).agg(
        F.count("close").alias("closes"), F.max("is_delivered").alias("is_delivered")
    )
    window = ticker_window()
    closes_at_last_delivery = F.max(
        F.when(F.col("is_delivered"), F.col("so_far"))
    ).over(window)
    return (
        months.withColumn("so_far", F.sum("closes").over(window))
        .withColumn(
            "closes_between",
            F.col("so_far") - F.col("closes") - closes_at_last_delivery,
        )
        .filter(F.col("closes_between") < max(HORIZONS))
    )


def update_returns(
    returns: Dataset, deliveries: DataFrame, new_deliveries: DataFrame
) -> DataFrame:
    """Update stored returns for new deliveries, including later rows whose lookback covers them.

    `deliveries` is the full history; only the affected tickers are deduplicated to current bars.
    Returns the keys whose returns were 'inserted', 'updated' or 'deleted', with the new returns.
    """

    def compute_returns(scoped_deliveries: DataFrame) -> DataFrame:
        return with_returns(current_bars(scoped_deliveries))

    changes = resync(returns, compute_returns, deliveries, new_deliveries)
    changed_flags = [
        _differs_beyond_tolerance(F.col(f"old.{name}"), F.col(f"new.{name}"))
        for name in RETURNS
    ]
    change_type = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "deleted")
        .when(F.greatest(*changed_flags), "updated")
    )
    report = changes.withColumn("change", change_type).filter(F.isnotnull("change"))
    return report.select(*BAR_KEY, "change", *(f"new.{name}" for name in RETURNS))


def _differs_beyond_tolerance(old: Column, new: Column) -> Column:
    return ~old.eqNullSafe(new) & F.coalesce(
        F.abs(old - new) > RETURN_TOLERANCE, F.lit(True)
    )


def restate_factors(panel: Dataset, factors: DataFrame) -> DataFrame:
    """Update the stored panel with `factors`, rewriting only the year partitions that changed.

    Returns the changed rows with their new factors and the previous ones as `old_<factor>`. Their
    `change` is 'filled' if the date had no factors before, else 'revised'.
    """
    panel.recover()
    stored_factors = (
        panel.read().select("date", F.struct(*FACTORS).alias("old")).distinct()
    )
    joined = attach_factors(stored_factors, factors)
    changed_dates = materialize(joined.filter(F.col("old") != F.struct(*FACTORS)))

    years = panel.partitions_of(changed_dates)
    restated = attach_factors(panel.read_partitions(years).drop(*FACTORS), factors)
    panel.rewrite(years, restated, as_stored)

    # Safe to broadcast: all rows of a date share the same factors, so there is one row per date.
    changes = (
        panel.read_partitions(years)
        .select(*BAR_KEY)
        .join(F.broadcast(changed_dates), "date")
    )
    was_missing = F.isnull(F.coalesce(*(f"old.{name}" for name in FACTORS)))
    return changes.select(
        *BAR_KEY,
        F.when(was_missing, "filled").otherwise("revised").alias("change"),
        *FACTORS,
        *(F.col(f"old.{name}").alias(f"old_{name}") for name in FACTORS),
    )

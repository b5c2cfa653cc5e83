"""The transform stage: long-format prices, returns and the factor panel in the processed zone.

A `build` job overwrites only the month or year partitions present in its input. If the input is a
stored dataset, it must exist, and months that were emptied there are also emptied in the output.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.numeric import percent_to_fraction
from marketpanel.operators.deliveries import current_bars, has_null_key
from marketpanel.operators.joins import attach_factors
from marketpanel.operators.reshape import sheets_to_bars
from marketpanel.operators.returns import with_returns_by_year
from marketpanel.schemas import DELIVERY_ORDER, FACTORS
from marketpanel.sources.factor_releases import daily_factors
from marketpanel.sources.inputs import Inputs
from marketpanel.storage.dataset import Arrangement, Dataset, Partition, as_stored
from marketpanel.storage.scratch import materialize, materialize_as_table
from marketpanel.storage.zones import Zone

log = logging.getLogger(__name__)


def build_prices(sheets: DataFrame, zone: Zone) -> Dataset:
    """Unpivot the wide sheets and write one current bar per ticker and date."""
    zone["prices"].write(sheets_to_bars(sheets))
    return zone["prices"]


def build_returns(bars: Dataset | DataFrame, zone: Zone) -> Dataset:
    """Write `bars`, which must be unique per ticker and date, with their six trailing returns."""
    bars_df, months = _resolve_source(bars)
    if not isinstance(bars, Dataset):
        bars_df = materialize_as_table(bars_df.drop(*DELIVERY_ORDER))
    zone["returns"].replace(months, with_returns_by_year(bars_df), as_stored)
    return zone["returns"]


def build_returns_from_deliveries(deliveries: DataFrame, zone: Zone) -> Dataset:
    """Run `build_returns` on raw deliveries, logging how many rows are dropped for a null key."""
    if null_key_count := deliveries.filter(has_null_key()).count():
        log.warning(
            "%d delivered rows lack a ticker or a date and get no returns",
            null_key_count,
        )
    return build_returns(current_bars(deliveries), zone)


def build_factor_panel(
    returns: Dataset | DataFrame,
    factors: Dataset | DataFrame,
    zone: Zone,
    rescale_factors: bool = False,
) -> Dataset:
    """Join `returns` to `factors` on date and write the resulting panel.

    Either input can be a DataFrame or a stored dataset, which must exist.
    `rescale_factors` divides the factors, already fractions, by 100 again, for consumers that
    expect that scale. The source factors are never modified, so reruns are idempotent.
    """
    returns_df, months = _resolve_source(returns)
    years = {(year,) for year, _ in months}
    arrange = as_stored if months else None
    zone["factor_panel"].replace(
        years, _build_panel(returns_df, factors, rescale_factors), arrange
    )
    return zone["factor_panel"]


def _build_panel(
    returns: DataFrame, factors: Dataset | DataFrame, rescale_factors: bool
) -> DataFrame:
    if isinstance(factors, Dataset):
        factors = _validate_unique_dates(factors.read())
    if rescale_factors:
        factors = factors.withColumns(
            {name: percent_to_fraction(F.col(name)) for name in FACTORS}
        )
    return attach_factors(returns, factors)


def _resolve_source(source: Dataset | DataFrame) -> tuple[DataFrame, set[Partition]]:
    return (
        (source.read(), source.partitions())
        if isinstance(source, Dataset)
        else (source, set())
    )


def _validate_unique_dates(factors: DataFrame) -> DataFrame:
    """Reject stored factors with duplicate dates, which would duplicate panel rows in the join."""
    factors = materialize(factors)
    if duplicate := factors.groupBy("date").count().filter(F.col("count") > 1).first():
        raise ValueError(
            f"The factors have {duplicate['count']} rows for {duplicate.date}"
        )
    return factors


def rebuild_processed(
    bars: DataFrame,
    factors: Dataset | DataFrame,
    processed: Zone,
    rescale_factors: bool = False,
    arrange: Arrangement | None = None,
) -> Dataset:
    """Fully overwrite the zone's prices, returns and factor panel from `bars` and `factors`."""
    prices, returns, panel = (
        processed[name] for name in ("prices", "returns", "factor_panel")
    )
    prices.replace_all(bars, arrange)
    returns.replace_all(
        with_returns_by_year(prices.read(), sizes=prices.sizes()), as_stored
    )
    panel.replace_all(_build_panel(returns.read(), factors, rescale_factors), as_stored)
    return panel


def transform_zone(inputs: Inputs, processed: Zone) -> Dataset:
    """Build prices, returns and the panel from the wide sheets and factor text in `inputs`."""
    bars = sheets_to_bars(inputs.wide_sheets())
    factors = daily_factors(inputs.factor_lines())
    return rebuild_processed(bars, factors, processed)

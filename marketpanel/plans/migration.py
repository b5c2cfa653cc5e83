"""Build the processed zone from the wide-format monthly files in legacy raw zones."""

import dataclasses
import fnmatch
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.numeric import finite, truncate_to_long
from marketpanel.functions.text import quoted
from marketpanel.operators.deliveries import get_latest_records
from marketpanel.plans.transform import rebuild_processed
from marketpanel.schemas import BAR_KEY, FACTOR_PANEL, FACTORS, MEASURES, PRICE_MEASURES
from marketpanel.sources.pandas_files import ROW_ORDER, parse_pandas_files
from marketpanel.storage.dataset import BY_MONTH, Dataset
from marketpanel.storage.scratch import scratch_tables
from marketpanel.storage.zones import Zone

PRICE_FILES = "*/prices*.parquet"
FACTOR_FILES = "*/five-factors_*.parquet"


def migrate(
    legacy_files: DataFrame,
    processed: Zone,
    price_files: str = PRICE_FILES,
    factor_files: str = FACTOR_FILES,
) -> Dataset:
    """Build prices, returns and the panel from files (`zone_id`, `file_path`, `modified_at`, ...).

    When files overlap, the newest supplies the entire bar or the date's factors. Extra measures in
    `content` are kept, with a `_measure` suffix if they collide with a panel column. Unreadable
    files are quarantined. Raises `FileNotFoundError` if no path matches `price_files`.
    """
    is_price = _path_matches_glob(price_files)
    is_factor = _path_matches_glob(factor_files)
    if legacy_files.where(is_price).isEmpty():
        raise FileNotFoundError(f"No inherited file matches {price_files}")
    with scratch_tables(processed.spark) as materialize:
        parsed = materialize(
            parse_pandas_files(legacy_files.where(is_price | is_factor))
        )
        unreadable = parsed.select("zone_id", "file_path", "error").dropna(
            subset="error"
        )
        processed.quarantine("inherited_files", unreadable.distinct())

        dated_rows = parsed.where(F.isnotnull("date"))
        price_rows = dated_rows.where(is_price & F.isnotnull("ticker"))
        measure_rows = (
            price_rows.select(F.explode(F.map_keys("values"))).distinct().collect()
        )
        measures = dict.fromkeys(
            [*processed.further_measures, *sorted(name for (name,) in measure_rows)]
        )
        extra_columns = {
            name: _measure_column_name(name)
            for name in measures
            if name not in MEASURES
        }

        factors = get_latest_records(
            dated_rows.where(is_factor & F.isnull("ticker")), ["date"], ROW_ORDER
        )
        return rebuild_processed(
            _extract_bars(
                get_latest_records(price_rows, BAR_KEY, ROW_ORDER), extra_columns
            ),
            factors.select("date", *_finite_value_columns(FACTORS)),
            dataclasses.replace(
                processed, further_measures=tuple(extra_columns.values())
            ),
        )


def _extract_bars(df: DataFrame, extra_columns: dict[str, str]) -> DataFrame:
    volume = F.coalesce(
        "whole_volume", truncate_to_long(F.col("values")["volume"])
    ).alias("volume")
    renamed = [
        col.alias(name)
        for col, name in zip(
            _finite_value_columns(extra_columns), extra_columns.values()
        )
    ]
    bars = df.select(*BAR_KEY, *_finite_value_columns(PRICE_MEASURES), volume, *renamed)
    return bars.where(
        F.isnotnull(F.coalesce(*MEASURES, *map(quoted, extra_columns.values())))
    )


def _finite_value_columns(names: Sequence[str]) -> list[Column]:
    return [finite(F.col("values")[name]).alias(name) for name in names]


def _measure_column_name(measure: str) -> str:
    return (
        f"{measure}_measure"
        if measure in (*FACTOR_PANEL.names, *BY_MONTH, "")
        else measure
    )


def _path_matches_glob(pattern: str) -> Column:
    """Check whether `file_path` matches the glob `pattern`, where `*` does not match a slash."""
    path_segments = F.split("file_path", "/")
    pattern_segments = pattern.split("/")
    matches = F.size(path_segments) == len(pattern_segments)
    for index, segment in enumerate(pattern_segments):
        matches &= F.get(path_segments, index).rlike(
            rf"^{fnmatch.translate(segment)}\z"
        )
    return matches

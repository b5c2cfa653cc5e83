"""Reshape prices between long format (one row per ticker and date) and wide formats."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

from marketpanel.functions.numeric import truncate_to_long
from marketpanel.functions.text import quoted
from marketpanel.operators.deliveries import (
    drop_empty_bars,
    get_latest_records,
    nullify_non_finite,
)
from marketpanel.operators.joins import join_members
from marketpanel.schemas import BAR_KEY, DELIVERY_ORDER, MEASURES
from marketpanel.storage.scratch import materialize

# The vendor's name for each measure.
VENDOR_MEASURES = {
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "adj_close": "Adj Close",
    "volume": "Volume",
}
_SEPARATOR = "__"


def _measure_fields(wide_df: DataFrame) -> dict[str, dict[str, StructField]]:
    """Group the `<measure>__<symbol>` fields by ticker (the uppercased symbol) and measure."""
    fields: dict[str, dict[str, StructField]] = {}
    for field in wide_df.schema:
        measure, _, symbol = field.name.partition(_SEPARATOR)
        if symbol:
            fields.setdefault(symbol.upper(), {})[measure] = field
    return fields


def _cast_measure(measure: str, field: StructField | None) -> Column:
    value = F.lit(None) if field is None else quoted(field.name)
    if measure != "volume":
        return value.cast("double")
    if field is None or isinstance(field.dataType, IntegralType):
        return value.cast("bigint")
    return truncate_to_long(value)


def wide_tickers(wide_df: DataFrame) -> list[str]:
    """Return the sorted tickers that have a `<measure>__<symbol>` column in `wide_df`."""
    return sorted(_measure_fields(wide_df))


def columns_to_bars(wide_df: DataFrame) -> DataFrame:
    """Unpivot `<measure>__<symbol>` columns to one bar per input row and ticker, without a shuffle.

    Other columns pass through, with `date` cast to a date. Empty and undated bars are dropped.
    """
    fields = _measure_fields(wide_df)
    if not fields:
        raise ValueError(
            f"No column is named <measure>{_SEPARATOR}<symbol>: {wide_df.columns}"
        )
    measure_arrays = [
        F.array(
            *(
                _cast_measure(name, by_measure.get(name))
                for by_measure in fields.values()
            )
        ).alias(name)
        for name in MEASURES
    ]
    bar_structs = F.arrays_zip(F.lit(list(fields)).alias("ticker"), *measure_arrays)
    passthrough_cols = [
        quoted(name) for name in wide_df.columns if _SEPARATOR not in name
    ]
    bars = wide_df.filter(F.isnotnull("date")).select(
        *passthrough_cols, F.inline(bar_structs)
    )
    return drop_empty_bars(nullify_non_finite(bars)).withColumn(
        "date", F.col("date").cast("date")
    )


def sheets_to_bars(sheets: DataFrame) -> DataFrame:
    """Extract current bars from wide sheets whose `cells` are arrays of (measure, ticker, amount).

    Duplicate cells within a sheet resolve to the last one. Across sheets, the whole bar comes from
    the latest sheet containing the ticker. If that bar is empty, it acts as a delete.
    """
    sheet_order = (*DELIVERY_ORDER, "sheet_time")
    cells = (
        sheets.filter(F.isnotnull("date"))
        .withColumnRenamed("date", "sheet_time")
        .select(*sheet_order, F.posexplode("cells").alias("place", "cell"))
        .select(*sheet_order, "place", "cell.*")
        .filter(
            F.isnotnull("ticker") & F.col("measure").isin(*VENDOR_MEASURES.values())
        )
    )
    last_amounts = [
        F.max_by(
            "amount", F.when(F.col("measure") == vendor_name, F.col("place"))
        ).alias(name)
        for name, vendor_name in VENDOR_MEASURES.items()
    ]
    bars = (
        cells.groupBy("ticker", *sheet_order)
        .agg(*last_amounts)
        .withColumn("date", F.col("sheet_time").cast("date"))
        .withColumn("volume", truncate_to_long(F.col("volume")))
    )
    latest = get_latest_records(nullify_non_finite(bars), BAR_KEY, sheet_order)
    return drop_empty_bars(latest).select(*BAR_KEY, *MEASURES)


def bars_to_columns(
    bars: DataFrame, tickers: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Pivot `bars` to one row per date, with a `<value_col>__<symbol>` column per value and ticker.

    Tickers are passed explicitly so that the output schema does not depend on the data. They are
    uppercased before matching, so either case is accepted.
    """
    pivot_exprs = [
        F.max(F.when(F.col("ticker") == ticker.upper(), F.col(value_col))).alias(
            f"{value_col}{_SEPARATOR}{ticker.lower()}"
        )
        for value_col in value_cols
        for ticker in tickers
    ]
    return bars.groupBy("date").agg(*pivot_exprs)


def bars_to_arrays(bars: DataFrame, rosters: DataFrame) -> DataFrame:
    """Return one row per list and date, with each measure as an array aligned with `tickers`.

    `rosters` has one row per `list_id`. Each roster comes from one page, which bounds the row size.
    """
    rosters = materialize(rosters)
    ticker_positions = rosters.select(
        "list_id", F.posexplode("tickers").alias("slot", "ticker")
    )
    sparse_bars = (
        join_members(bars.select(*BAR_KEY, *MEASURES), ticker_positions)
        .groupBy("list_id", "date")
        .agg(F.sort_array(F.collect_list(F.struct("slot", *MEASURES))).alias("bars"))
    )
    aligned = sparse_bars.join(
        rosters.select("list_id", "tickers"), "list_id"
    ).withColumn("bars", _fill_empty_slots(F.col("bars"), F.size("tickers")))
    return aligned.select(
        "list_id", "date", "tickers", *(f"bars.{name}" for name in MEASURES)
    )


def _fill_empty_slots(entries: Column, length: Column) -> Column:
    """Pad `entries`, which must be sorted by `slot`, to `length` with nulls in the unused slots."""

    def prepend_padding(entry: Column, index: Column) -> Column:
        previous_slot = F.coalesce(F.get(entries, index - 1)["slot"], F.lit(-1))
        padding = F.array_repeat(F.lit(None), entry["slot"] - previous_slot - 1)
        return F.concat(padding, F.array(entry))

    trailing_padding = F.array_repeat(
        F.lit(None), length - F.element_at(entries, -1)["slot"] - 1
    )
    return F.concat(F.flatten(F.transform(entries, prepend_padding)), trailing_padding)


def stack_batches(batches: Mapping[str, DataFrame]) -> DataFrame:
    """Union batches by column name, with the batch name in `source`. Missing columns are null."""
    labelled = [
        batch.select(F.lit(name).alias("source"), "*")
        for name, batch in batches.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )

"""Parse a vendor's CSV price files into typed bars.

Each file has its own header, so columns are resolved by name per file. Spark's CSV reader would
apply a single header to all files.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.dates import parse_date
from marketpanel.functions.text import (
    parse_decimal,
    parse_whole_number,
    with_columns_evaluated_once,
)
from marketpanel.operators.deliveries import get_latest_records
from marketpanel.schemas import BAR_KEY, MEASURES, PRICE_MEASURES, VENDOR_BARS

# Strings that the vendor uses for missing values.
_NULL_VALUES = ("", "null", "NaN")
_PARSERS = {
    "date": parse_date,
    **dict.fromkeys(PRICE_MEASURES, parse_decimal),
    "volume": parse_whole_number,
}
_FILE_COLUMNS = ("file_id", "ticker", "landed_at")
_LINE_ORDER = ("landed_at", "file_id", "line_no")


def parse_quote_files(quote_files: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its typed values or a rejection `reason`.

    Line 1 is the header and carries the file-level status. It is always present and has no values.
    If it has a reason, the whole file is rejected and no other lines are returned for it.
    """
    lines = with_columns_evaluated_once(
        _split_into_lines(quote_files), fields=F.split("line_text", ",")
    )
    text_columns = {
        f"{name}_text": F.trim(F.get("fields", f"{name}_place")) for name in _PARSERS
    }
    typed_columns = {
        name: parse(F.col(f"{name}_text")) for name, parse in _PARSERS.items()
    }
    typed_df = with_columns_evaluated_once(
        lines.withColumns(text_columns), **typed_columns
    ).withColumn("reason", _line_rejection_reason())
    rejected_text = F.when(F.isnotnull("reason"), F.col("line_text")).alias("line_text")
    return typed_df.select(
        *_FILE_COLUMNS, "line_no", *_PARSERS, "reason", rejected_text
    )


def _split_into_lines(quote_files: DataFrame) -> DataFrame:
    """Explode files into lines, with the header's field count and column indexes (-1 if absent)."""
    header = F.transform(F.split(F.get("lines", 0), ","), _normalize_column_name)
    file_reason = (
        F.when(F.isnull("ticker"), "no_ticker")
        .when(F.isnull("body"), "no_body")
        .when(~F.array_contains("header", "date"), "no_date_column")
    )
    column_indices = [
        (F.array_position("header", name) - 1).cast("int").alias(f"{name}_place")
        for name in _PARSERS
    ]
    files_df = (
        quote_files.withColumn(
            "lines", F.split(F.coalesce("body", F.lit("")), r"\r?\n")
        )
        .withColumn("header", header)
        .select(
            *_FILE_COLUMNS,
            "lines",
            file_reason.alias("file_reason"),
            F.size("header").alias("width"),
            *column_indices,
        )
    )
    lines_to_parse = F.when(F.isnull("file_reason"), F.col("lines")).otherwise(
        F.slice("lines", 1, 1)
    )
    return (
        files_df.select("*", F.posexplode(lines_to_parse).alias("line_no", "line_text"))
        .drop("lines")
        .withColumn("line_no", F.col("line_no") + 1)
        .filter(_is_header() | (F.trim("line_text") != ""))
    )


def _normalize_column_name(heading: Column) -> Column:
    return F.translate(F.trim(heading), f"{ascii_uppercase} ", f"{ascii_lowercase}_")


def _line_rejection_reason() -> Column:
    reason = (
        F.when(_is_header(), F.col("file_reason"))
        .when(F.size("fields") != F.col("width"), "wrong_field_count")
        .when(F.isnull("date"), "bad_date")
    )
    for name in MEASURES:
        reason = reason.when(
            F.isnull(name) & ~F.col(f"{name}_text").isin(*_NULL_VALUES), f"bad_{name}"
        )
    return reason


def _is_header() -> Column:
    return F.col("line_no") == 1


def _is_valid() -> Column:
    return ~_is_header() & F.isnull("reason")


def valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return each valid line as a bar, with its source file and line number."""
    return parsed_df.filter(_is_valid()).select(*BAR_KEY, *MEASURES, *_LINE_ORDER)


def get_rejections(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected files and lines, each with its `reason`."""
    return parsed_df.filter(F.isnotnull("reason")).select(
        "file_id", "line_no", "reason", "line_text"
    )


def vendor_bars(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate valid bars by ticker and date, keeping the last line of the latest file."""
    return get_latest_records(valid_lines(parsed_df), BAR_KEY, _LINE_ORDER).select(
        *VENDOR_BARS.names
    )


def load_report(parsed_df: DataFrame) -> DataFrame:
    """Return one row per file with its load status, line counts and date range."""
    is_rejected = F.isnotnull("reason")
    status = F.when(F.bool_or(_is_header() & is_rejected), "rejected").otherwise(
        "loaded"
    )
    valid_date = F.when(_is_valid(), F.col("date"))
    return parsed_df.groupBy("file_id", "ticker").agg(
        status.alias("status"),
        F.count(valid_date).alias("valid_lines"),
        F.count_if(~_is_header() & is_rejected).alias("rejected_lines"),
        F.min(valid_date).alias("first_date"),
        F.max(valid_date).alias("last_date"),
    )

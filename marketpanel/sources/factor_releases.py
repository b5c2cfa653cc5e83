"""Parse the five daily risk factors from their text releases.

A release mixes free text, headers, daily records and annual figures. Each release contains the
full history and may revise earlier values.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.dates import parse_date
from marketpanel.functions.numeric import percent_to_fraction
from marketpanel.functions.text import PLAIN_DECIMAL, with_columns_evaluated_once
from marketpanel.operators.deliveries import get_latest_records
from marketpanel.schemas import FACTORS

FACTOR_HISTORY_START = dt.date(2000, 1, 1)

_DATE_PREFIX_PATTERN = r"^\s*\d{8}\s*(?:,|\z)"
# A date followed by the five factors and the risk-free rate, all as percentages.
_DAILY_LINE_PATTERN = rf"^\s*\d{{8}}\s*(?:,\s*{PLAIN_DECIMAL}\s*){{6}}\z"
_RELEASE_ORDER = ("released_at", "release_id", "line_no")


def _parse_daily_lines(lines: DataFrame) -> DataFrame:
    """Parse date-prefixed lines into `fields` and `date`, with a `reason` for malformed lines."""
    text = F.col("line_text")
    split_lines = with_columns_evaluated_once(
        lines.filter(text.rlike(_DATE_PREFIX_PATTERN)),
        day=F.regexp_extract(text, r"\d{8}", 0),
        fields=F.when(text.rlike(_DAILY_LINE_PATTERN), F.split(text, ",")),
    )
    reason = F.when(F.isnull("fields"), "bad_values").when(F.isnull("date"), "bad_date")
    return with_columns_evaluated_once(
        split_lines, date=parse_date(F.col("day"))
    ).withColumn("reason", reason)


def daily_factors(lines: DataFrame, start: dt.date = FACTOR_HISTORY_START) -> DataFrame:
    """Return one row per date on or after `start`, with the five factors as fractions.

    Keeps the latest valid line per date, so a malformed line falls back to an earlier release.
    """
    factor_columns = [
        percent_to_fraction(F.get("fields", index).try_cast("double")).alias(name)
        for index, name in enumerate(FACTORS, start=1)
    ]
    valid_df = _parse_daily_lines(lines).filter(
        F.isnull("reason") & (F.col("date") >= start)
    )
    candidates = valid_df.select("date", *factor_columns, *_RELEASE_ORDER)
    return get_latest_records(candidates, ["date"], _RELEASE_ORDER).select(
        "date", *FACTORS
    )


def malformed_factor_lines(lines: DataFrame) -> DataFrame:
    """Return the date-prefixed lines that fail to parse, each with its rejection `reason`."""
    malformed_df = _parse_daily_lines(lines).filter(F.isnotnull("reason"))
    return malformed_df.select("release_id", "line_no", "reason", "line_text")

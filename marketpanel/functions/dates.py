"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType, TimestampType

_MICROS_PER_DAY = 86_400 * 10**6
_NANOS_PER_DAY = 86_400 * 10**9


def parse_date(text: Column) -> Column:
    """Parse `yyyyMMdd`, or `yyyy-MM-dd` with any suffix. Invalid dates become null."""
    dashed = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    iso_date = (
        F.when(text.startswith("0000"), None)
        .when(text.rlike(r"^\d{4}-\d{2}-\d{2}"), text.substr(1, 10))
        .when(text.rlike(r"^\d{8}\z"), dashed)
    )
    return iso_date.try_cast("date")


def to_calendar_date(value: Column, data_type: DataType) -> Column:
    """Convert a date, timestamp, string or epoch-nanosecond column to a date.

    Instants are interpreted in UTC, which is how files from pandas and Arrow store midnight.
    """
    if isinstance(data_type, StringType):
        return parse_date(value)
    if isinstance(data_type, LongType):
        return _epoch_ticks_to_date(value, _NANOS_PER_DAY)
    if isinstance(data_type, TimestampType):
        return _epoch_ticks_to_date(F.unix_micros(value), _MICROS_PER_DAY)
    return value.cast("date")


def _epoch_ticks_to_date(ticks: Column, ticks_per_day: int) -> Column:
    midnight = ticks - F.pmod(ticks, F.lit(ticks_per_day))
    return F.date_from_unix_date(F.rint(midnight / ticks_per_day).cast("int"))


def year_and_month(date: Column | str = "date") -> list[Column]:
    """Extract `year` and `month` columns from a date."""
    return [F.year(date).alias("year"), F.month(date).alias("month")]


def month_index(year: Column, month: Column) -> Column:
    """Return a sequential month index in which consecutive months differ by exactly 1."""
    return year * 12 + month - 1


def month_index_from_date(date: Column | str) -> Column:
    """Return the `month_index` of a date."""
    return month_index(F.year(date), F.month(date))

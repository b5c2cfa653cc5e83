"""Strict parsing of vendor text. A plain cast would also accept `1e3` or `inf` as a number."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLAIN_DECIMAL = r"-?\d++(?:\.\d++)?"


def quoted(name: str) -> Column:
    """Return a backtick-quoted column reference, safe for names with dots like `close__brk.b`."""
    return F.col("`" + name.replace("`", "``") + "`")


def parse_decimal(text: Column) -> Column:
    """Parse a plain, possibly negative decimal as a double. Any other text becomes null."""
    return F.when(text.rlike(rf"^{PLAIN_DECIMAL}\z"), text.try_cast("double"))


def parse_whole_number(text: Column) -> Column:
    """Parse a plain decimal like `12` or `12.0` as a bigint; null unless it is a 64-bit integer."""
    integer_part = F.substring_index(text, ".", 1)
    return F.when(text.rlike(r"^-?\d++(?:\.0++)?\z"), integer_part.try_cast("bigint"))


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, but evaluate each once per row regardless of later filters.

    Spark inlines an expression into every filter that references it, but not across a generator.
    """
    struct_col = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(struct_col)))

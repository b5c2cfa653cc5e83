"""Column groups and schemas for the input tables and stored datasets."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BAR_KEY = ("ticker", "date")
PRICE_MEASURES = ("open", "high", "low", "close", "adj_close")
MEASURES = (*PRICE_MEASURES, "volume")

# Sort key for deliveries of the same bar: the greatest value is the latest.
DELIVERY_ORDER = ("fetched_at", "fetch_id")

# Market, size, value, profitability and investment.
FACTORS = ("mkt_rf", "smb", "hml", "rmw", "cma")

# Return horizons in trading days: a day, one and two weeks, and one, two and three months.
HORIZONS = (1, 5, 10, 21, 42, 63)
RETURNS = tuple(f"return_{horizon}" for horizon in HORIZONS)
TRADING_DAYS_PER_YEAR = 252


def _build_schema(*bases: StructType, **columns: DataType) -> StructType:
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def _double_fields(names: tuple[str, ...]) -> dict[str, DataType]:
    return dict.fromkeys(names, DoubleType())


# Stored datasets, without their partition columns.

BARS = _build_schema(
    ticker=StringType(),
    date=DateType(),
    **_double_fields(PRICE_MEASURES),
    volume=LongType(),
)
DELIVERIES = _build_schema(BARS, fetch_id=LongType(), fetched_at=TimestampNTZType())
VENDOR_BARS = _build_schema(BARS, file_id=LongType())
DAILY_FACTORS = _build_schema(date=DateType(), **_double_fields(FACTORS))
DAILY_RETURNS = _build_schema(BARS, **_double_fields(RETURNS))
FACTOR_PANEL = _build_schema(DAILY_RETURNS, **_double_fields(FACTORS))

# Input tables. Downloaded bars use the DELIVERIES schema.

WIDE_SHEETS = _build_schema(
    fetch_id=LongType(),
    date=TimestampNTZType(),
    cells=ArrayType(
        _build_schema(measure=StringType(), ticker=StringType(), amount=DoubleType())
    ),
    fetched_at=TimestampNTZType(),
)
QUOTE_FILES = _build_schema(
    file_id=LongType(),
    ticker=StringType(),
    landed_at=TimestampNTZType(),
    body=StringType(),
)
CONSTITUENT_PAGES = _build_schema(
    page_id=LongType(),
    list_id=LongType(),
    fetched_at=TimestampNTZType(),
    html=StringType(),
)
FACTOR_LINES = _build_schema(
    release_id=LongType(),
    line_no=IntegerType(),
    released_at=TimestampNTZType(),
    line_text=StringType(),
)
ZONE_FILES = _build_schema(
    run_id=LongType(),
    file_path=StringType(),
    size_bytes=LongType(),
    modified_at=TimestampNTZType(),
)
UPLOAD_LOGS = _build_schema(
    log_id=LongType(), run_id=LongType(), saved_at=TimestampNTZType(), body=StringType()
)
LAKE_FILES = _build_schema(
    run_id=LongType(),
    target_path=StringType(),
    size_bytes=LongType(),
    modified_at=TimestampNTZType(),
)
INHERITED_FILES = _build_schema(
    zone_id=LongType(),
    file_path=StringType(),
    modified_at=TimestampNTZType(),
    content=BinaryType(),
)

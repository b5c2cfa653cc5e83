"""Helpers for building small inputs and for comparing results."""

import datetime as dt
import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketpanel import schemas
from marketpanel.catalog import build_reference_sql
from marketpanel.schemas import DELIVERIES, MEASURES

INPUT_SCHEMAS = {
    "price_bars": DELIVERIES,
    "constituent_pages": schemas.CONSTITUENT_PAGES,
    "factor_lines": schemas.FACTOR_LINES,
    "quote_files": schemas.QUOTE_FILES,
    "zone_files": schemas.ZONE_FILES,
    "upload_logs": schemas.UPLOAD_LOGS,
    "lake_files": schemas.LAKE_FILES,
    "inherited_files": schemas.INHERITED_FILES,
}


def sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as `sf0.01`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def parse_timestamp(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def business_days(start: str, count: int) -> list[dt.date]:
    return list(pd.bdate_range(start, periods=count).date)


def make_delivery(
    ticker, date, close=None, fetch_id=1, fetched_at="2024-06-01", **measures
) -> dict:
    """Build a delivery record for one bar. With no close or other measure, it is a withdrawal."""
    return {
        "ticker": ticker,
        "date": day(date) if isinstance(date, str) else date,
        **dict.fromkeys(MEASURES),
        "close": close,
        **measures,
        "fetch_id": fetch_id,
        "fetched_at": (
            parse_timestamp(fetched_at) if isinstance(fetched_at, str) else fetched_at
        ),
    }


def history(
    ticker: str, closes: Sequence[float | None], start: str = "2024-01-01"
) -> list[dict]:
    """Build one bar per weekday from `start`. Volume is set so a null close is not a withdrawal."""
    dates = business_days(start, len(closes))
    return [
        make_delivery(ticker, date, close, volume=1)
        for date, close in zip(dates, closes)
    ]


def approx_rows(rows: Iterable[tuple]) -> list:
    """Wrap each row in `pytest.approx` to compare with floating-point tolerance."""
    return [pytest.approx(row) for row in rows]


def make_constituent_page(*tickers: str) -> str:
    """Build an HTML index constituents page that lists `tickers`."""
    rows = "".join(f"<tr><td>{ticker}</td></tr>" for ticker in tickers)
    return f'<table class="wikitable sortable"><tr><th>Symbol</th></tr>{rows}</table>'


def make_arrow_table(rows: Iterable[dict | Sequence], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_inputs(folder: Path, **tables: Iterable[dict | Sequence]) -> str:
    """Write each named input table to `folder` as Parquet and return the folder path."""
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, INPUT_SCHEMAS[name]), folder / f"{name}.parquet"
        )
    return str(folder)


def make_dataframe(
    spark: SparkSession,
    rows: Iterable[dict | Sequence],
    schema: StructType | str = DELIVERIES,
) -> DataFrame:
    """Create a DataFrame from `rows`, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` of `df` (all by default) as tuples, sorted with nulls first."""
    table = df.select(*columns or "*").toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def list_parquet_files(folder: Path | str) -> set[str]:
    """Return the relative paths of all Parquet part files under `folder`."""
    return {
        str(path.relative_to(folder)) for path in Path(folder).rglob("part-*.parquet")
    }


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run `sql` in DuckDB with each table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(data_dir: str, name: str) -> pd.DataFrame:
    """Run the library's reference SQL query `name` and return a pandas DataFrame."""
    return run_sql(data_dir, build_reference_sql(name)).to_pandas()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point noise."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    fields_floats_last = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_list(actual_col.type):
            assert actual_col.type.value_type == expected_col.type.value_type, name
        else:
            assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            actual_col = actual_col.fill_null(math.nan)
            expected_col = expected_col.fill_null(math.nan)
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=2e-12, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col.cast(actual_col.type)), name

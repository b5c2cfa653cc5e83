"""Convert the monthly pandas-written files in legacy raw zones to long format.

A price file has few rows but thousands of (measure, ticker) columns, which vary between files.
Spark's Parquet read time is quadratic in the column count, so tasks read the files with Arrow.
"""

import ast
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketpanel.sources.inherited_zone import snake_case

# Sort key that orders the rows for a ticker and date from oldest to newest.
ROW_ORDER = ("modified_at", "zone_id", "file_path", "row")
_LONG_FORMAT_SCHEMA = (
    "modified_at timestamp_ntz, zone_id long, file_path string, row long, ticker string, "
    "date date, values map<string, double>, whole_volume long, error string"
)


def parse_pandas_files(files_df: DataFrame) -> DataFrame:
    """Unpivot each file's `content` into one row per source row and ticker.

    `values` is keyed by snake-case measure name. Single-level columns, such as factors, have a
    null ticker. `whole_volume` holds an exact copy of integer volumes, which could lose precision
    as doubles. An unreadable file produces a single row with an `error` and no data.
    """
    schema = StructType.fromDDL(_LONG_FORMAT_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *metadata, content in zip(*batch.columns):
                try:
                    parquet_file = pq.ParquetFile(pa.BufferReader(content.as_buffer()))
                    columns = _to_long_format(parquet_file.read(use_threads=False))
                except (pa.ArrowException, OSError, KeyError) as error:
                    columns = {"error": [f"{type(error).__name__}: {error}"]}
                num_rows = max(map(len, columns.values()), default=0)
                columns |= {
                    name: pa.repeat(value, num_rows)
                    for name, value in zip(ROW_ORDER, metadata)
                }
                arrays = [
                    columns.get(f.name, pa.nulls(num_rows, f.type))
                    for f in arrow_schema
                ]
                yield pa.record_batch(arrays, arrow_schema)

    content = F.coalesce("content", F.lit(b"")).alias("content")
    return files_df.select(*ROW_ORDER[:-1], content).mapInArrow(parse_batches, schema)


def _to_long_format(table: pa.Table) -> dict[str, pa.Array]:
    columns_by_ticker: dict[str | None, dict[str, pa.ChunkedArray]] = defaultdict(dict)
    for name, column in zip(table.column_names, table.columns):
        measure, ticker = _parse_column_levels(name)
        if ticker is not None or _is_numeric(column.type):
            columns_by_ticker[ticker][measure] = column
    if not (columns_by_ticker and table.num_rows):
        return {}

    measures = sorted(
        {measure for columns in columns_by_ticker.values() for measure in columns}
    )
    values = np.full((len(columns_by_ticker), table.num_rows, len(measures)), np.nan)
    volumes = [pa.nulls(table.num_rows, pa.int64())] * len(columns_by_ticker)
    for ticker_index, columns in enumerate(columns_by_ticker.values()):
        for measure, column in columns.items():
            if _is_numeric(column.type):
                values[ticker_index, :, measures.index(measure)] = column.to_numpy()
            if measure == "volume" and pa.types.is_int64(column.type):
                volumes[ticker_index] = column.combine_chunks()

    ticker_indices, row_indices = np.divmod(
        np.arange(len(columns_by_ticker) * table.num_rows), table.num_rows
    )
    offsets = np.arange(len(row_indices) + 1) * len(measures)
    map_keys = pa.array(measures).take(np.arange(values.size) % len(measures))
    return {
        "row": pa.array(row_indices),
        "ticker": pa.array(list(columns_by_ticker), pa.string()).take(ticker_indices),
        "date": table["Date"].combine_chunks().cast(pa.date32()).take(row_indices),
        "values": pa.MapArray.from_arrays(offsets, map_keys, values.ravel()),
        "whole_volume": pa.concat_arrays(volumes),
    }


def _parse_column_levels(name: str) -> tuple[str, str | None]:
    """Parse the measure and ticker from a column name such as `('Adj Close', 'BRK.B')` or `SMB`."""
    try:
        measure, ticker = (
            ast.literal_eval(name) if name.startswith("(") else (name, None)
        )
    except (SyntaxError, TypeError, ValueError):
        measure, ticker = name, None
    return snake_case(str(measure)), None if ticker is None else str(ticker)


def _is_numeric(data_type: pa.DataType) -> bool:
    return pa.types.is_floating(data_type) or pa.types.is_integer(data_type)

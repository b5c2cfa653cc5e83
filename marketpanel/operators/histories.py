"""Apply NumPy functions to each ticker's history, for recursions and fits SQL cannot express.

Rows must be unique per ticker and date, so that a history's size is bounded by the number of dates.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

History = Mapping[str, np.ndarray]
Columns = Mapping[str, ArrayLike]


def map_histories(
    df: DataFrame,
    func: Callable[[History], Columns | None],
    output_ddl: str,
    min_rows: int = 1,
) -> DataFrame:
    """Apply `func` to the date-ordered columns of each ticker with at least `min_rows` rows.

    `func` must return equal-length arrays for the columns in `output_ddl`, or None to emit no rows.
    The result has `ticker` followed by those columns. Each batch holds many tickers, because the
    per-group serialization overhead of `applyInArrow` would dominate for short histories.
    """
    schema = StructType.fromDDL(f"ticker string, {output_ddl}")
    arrow_schema = to_arrow_schema(schema)
    output_columns = schema.names[1:]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_ticker(batches):
            results = _results_by_first_row(batch, func, min_rows)
            if results:
                chunks = [
                    [result[name] for result in results.values()]
                    for name in output_columns
                ]
                tickers = batch["ticker"].take(
                    np.repeat(list(results), list(map(len, chunks[0])))
                )
                yield pa.record_batch(
                    [tickers, *map(np.concatenate, chunks)], schema=arrow_schema
                )

    # Spark skips this shuffle and sort if an upstream per-ticker window has already done them.
    sorted_df = df.repartition("ticker").sortWithinPartitions("ticker", "date")
    return sorted_df.mapInArrow(process_partition, schema)


def _rebatch_by_ticker(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no ticker is split across batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_ticker_start = batch["ticker"].index(batch["ticker"][-1]).as_py()
        yield batch[:last_ticker_start]
        pending = [batch[last_ticker_start:]]
    yield from pending


def _results_by_first_row(
    batch: pa.RecordBatch, func: Callable[[History], Columns | None], min_rows: int
) -> dict[int, Columns]:
    names = [name for name in batch.column_names if name != "ticker"]
    arrays = {name: batch[name].to_numpy(zero_copy_only=False) for name in names}
    run_ends = pc.run_end_encode(batch["ticker"]).run_ends.to_pylist()
    results = {
        start: func({name: values[start:end] for name, values in arrays.items()})
        for start, end in zip([0, *run_ends], run_ends)
        if end - start >= min_rows
    }
    return {start: result for start, result in results.items() if result is not None}

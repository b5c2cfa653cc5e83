"""Sparse vectors of returns, one series per row, that tasks can batch into matrices.

Each row has a `points` array of (day, value) structs, bounded in length by the number of days.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.operators.returns import clipped_daily_returns

DAYS_IN_YEAR = 366
MIN_RETURNS_PER_YEAR = 100

_PARTIAL_SUM_SHARDS = 64


def points(day: Column) -> Column:
    """Aggregate `return_1` into an array of (day, value) structs, where `day` is an integer."""
    point = F.struct(day.alias("day"), F.col("return_1").alias("value"))
    return F.collect_list(point).alias("points")


def yearly_vectors(returns: DataFrame) -> DataFrame:
    """Collect clipped daily returns per ticker and `year`, indexed by zero-based day of year."""
    grouped = clipped_daily_returns(returns).groupBy(
        "ticker", F.year("date").alias("year")
    )
    return grouped.agg(points(F.dayofyear("date") - 1))


def filter_informative_vectors(
    vectors: DataFrame, min_returns: int = MIN_RETURNS_PER_YEAR
) -> DataFrame:
    """Keep vectors with at least `min_returns` returns and at least one nonzero value."""
    has_nonzero = F.exists("points", lambda point: point["value"] != 0)
    return vectors.filter((F.size("points") >= min_returns) & has_nonzero)


def to_coo_arrays(
    vectors: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, days and values of all points in coordinate (COO) format."""
    lengths = pc.list_value_length(vectors["points"]).to_numpy()
    days, values = pc.list_flatten(vectors["points"]).flatten()
    return (
        np.repeat(np.arange(len(lengths)), lengths),
        days.to_numpy(),
        values.to_numpy(),
    )


def year_matrix(vectors: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert yearly vectors to a dense matrix with one column per day, 0 for missing returns."""
    row_indices, days, values = to_coo_arrays(vectors)
    matrix = np.zeros((vectors.num_rows, DAYS_IN_YEAR))
    matrix[row_indices, days] = values
    return matrix


def sum_arrays(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the equal-length arrays in `values` element-wise, grouped by `keys`.

    Groups are streamed and aggregated in two stages, so no single task reads every task's array.
    """
    partials = partials.select(*keys, "values")

    def sum_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            values = batch["values"].flatten().to_numpy()
            total = total + values.reshape(batch.num_rows, -1).sum(axis=0)
        yield pa.record_batch(
            {**{key: batch[key][:1] for key in keys}, "values": [total]}
        )

    salted = partials.withColumn("_part", F.spark_partition_id() % _PARTIAL_SUM_SHARDS)
    shard_sums = salted.groupBy(*keys, "_part").applyInArrow(sum_group, partials.schema)
    return shard_sums.groupBy(*keys).applyInArrow(sum_group, partials.schema)

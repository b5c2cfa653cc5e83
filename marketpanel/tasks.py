"""Size partitions by row count to keep per-task memory bounded as the data grows.

Spark sizes partitions by compressed bytes, which underestimates narrow or repetitive rows.
"""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.session import configured

ROWS_PER_TASK_SETTING = "spark.marketpanel.rowsPerTask"
TASK_COLUMN = "_task"
# The number of source rows that a pre-aggregated row represents.
ROW_COUNT_COLUMN = "_rows"

# Row count per non-empty period, such as {(2024, 3): 1000}.
PeriodRowCounts = Counter[tuple[int, ...]]

_ROWS_PER_TASK = 500_000


def rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per sort or aggregation task."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_ROWS_PER_TASK)))


def task_count(spark: SparkSession, num_rows: int) -> int:
    """Return the number of tasks needed for `num_rows` rows, with at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(num_rows / rows_per_task(spark)),
    )


def parallelism_for(frame: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that scales scan and shuffle parallelism to `frame`'s row count."""
    spark = frame.sparkSession
    num_tasks = str(task_count(spark, frame.count()))
    settings = {
        "spark.sql.files.minPartitionNum": num_tasks,
        "spark.sql.files.openCostInBytes": "16k",
        "spark.sql.shuffle.partitions": num_tasks,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    }
    return configured(spark, settings)


def count_rows_by_period(
    frame: DataFrame, period_columns: Iterable[str]
) -> PeriodRowCounts:
    """Count rows grouped by `period_columns`, summing `ROW_COUNT_COLUMN` instead if present."""
    row_count = (
        F.sum(ROW_COUNT_COLUMN) if ROW_COUNT_COLUMN in frame.columns else F.count("*")
    )
    counts = frame.groupBy(*period_columns).agg(row_count)
    return Counter({row[:-1]: row[-1] for row in counts.collect()})


def repartition_by_period(
    frame: DataFrame,
    period_columns: Sequence[str],
    row_counts: PeriodRowCounts | None = None,
) -> DataFrame:
    """Repartition `frame` so one shuffle serves both ticker-period windows and writes by period.

    `period_columns` are low-cardinality integer calendar columns. Small periods share a partition,
    and large ones are sharded by ticker. A window needs no further shuffle if its partition keys
    include the added `TASK_COLUMN`. Pass `row_counts` covering all or most of `frame` to skip the
    count; only the periods in `row_counts` are then returned.
    """
    spark = frame.sparkSession
    row_counts = (
        count_rows_by_period(frame, period_columns)
        if row_counts is None
        else row_counts
    )
    total_rows = row_counts.total()
    num_tasks = task_count(spark, total_rows)
    target_rows = rows_per_task(spark)

    lookup_columns = [*(f"_of_{name}" for name in period_columns), "_first", "_shards"]
    assignments = []
    row_offset = 0
    for period in sorted(
        row_counts, key=lambda period: [value or 0 for value in period]
    ):
        count = row_counts[period]
        assignments.append(
            dict(
                zip(
                    lookup_columns,
                    [
                        *period,
                        row_offset * num_tasks // total_rows,
                        math.ceil(count / target_rows),
                    ],
                )
            )
        )
        row_offset += count
    schema = pa.schema([(name, pa.int32()) for name in lookup_columns])
    partition_lookup = spark.createDataFrame(pa.Table.from_pylist(assignments, schema))

    join_condition = [
        F.col(name).eqNullSafe(F.col(f"_of_{name}")) for name in period_columns
    ]
    partition_id = F.col("_first") + F.pmod(
        F.xxhash64("ticker"), F.col("_shards")
    ).cast("int")
    assigned = (
        frame.join(F.broadcast(partition_lookup), join_condition)
        .withColumn(TASK_COLUMN, partition_id)
        .drop(*lookup_columns)
    )
    return assigned.repartitionById(num_tasks, F.col(TASK_COLUMN))

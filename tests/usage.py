"""Helpers for collecting input, shuffle, output and memory metrics from Spark jobs."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketpanel.schemas import DELIVERIES, PRICE_MEASURES


@dataclass
class ResourceUsage:
    """Totals across all stages. `task_memory` is the highest per-stage mean of peak task memory."""

    read_rows: int = 0
    shuffled_bytes: int = 0
    shuffled_rows: int = 0
    written_rows: int = 0
    task_memory: float = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[ResourceUsage]:
    """Yield resource usage for the Spark jobs run in the block. Metrics are populated on exit."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    usage = ResourceUsage()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield usage
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if (
            stage_info := tracker.getStageInfo(stage_id)
        ) and stage_info.numCompletedTasks:
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            usage.read_rows += stage.inputRecords()
            usage.shuffled_bytes += stage.shuffleWriteBytes()
            usage.shuffled_rows += stage.shuffleWriteRecords()
            usage.written_rows += stage.outputRecords()
            mean_task_memory = (
                stage.peakExecutionMemory() / stage_info.numCompletedTasks
            )
            usage.task_memory = max(usage.task_memory, mean_task_memory)


def generate_synthetic_deliveries(
    spark: SparkSession, num_tickers: int, num_days: int
) -> DataFrame:
    """Generate one delivery with synthetic prices per ticker and day, starting on 2023-01-01."""
    df = spark.range(num_tickers * num_days, numPartitions=4).selectExpr(
        f"concat('T', id div {num_days}) AS ticker",
        f"date_add(DATE'2023-01-01', int(id % {num_days})) AS date",
        *(
            f"1 + pmod(hash(id, '{name}'), 9999) / 100D AS {name}"
            for name in PRICE_MEASURES
        ),
        "id AS volume",
        "1L AS fetch_id",
        "TIMESTAMP_NTZ'2024-06-01' AS fetched_at",
    )
    return df.select(*DELIVERIES.names)

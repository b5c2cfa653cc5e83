"""Tests that the feed monitor sizes partitions by row count when recomputing hourly counts."""

from pyspark.sql import functions as F

from marketpanel.session import configured
from marketpanel.streaming import feed_monitor
from marketpanel.tasks import ROWS_PER_TASK_SETTING
from tests.support import collect_sorted_rows
from tests.usage import generate_synthetic_deliveries


def test_distinct_arrival_partitions_are_sized_by_row_count(
    spark, tmp_path, monkeypatch
):
    max_partition_sizes = []
    original_hourly_counts = feed_monitor.hourly_counts

    def hourly_counts_spy(arrivals):
        with configured(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            for df in (arrivals, arrivals.distinct()):
                partition_sizes = df.groupBy(F.spark_partition_id()).count()
                max_partition_sizes.append(
                    partition_sizes.agg(F.max("count")).first()[0]
                )
        return original_hourly_counts(arrivals)

    monkeypatch.setattr(feed_monitor, "hourly_counts", hourly_counts_spy)
    arrival_time = F.col("date").cast("timestamp_ntz")
    job = feed_monitor.FeedMonitorStream(spark, str(tmp_path))
    with configured(spark, {ROWS_PER_TASK_SETTING: "500"}):
        job.process(
            generate_synthetic_deliveries(spark, 400, 30).withColumn(
                "fetched_at", arrival_time
            ),
            0,
        )
    assert collect_sorted_rows(job.read(), "bar_count") == [(400,)] * 30
    assert max(max_partition_sizes) <= 1000

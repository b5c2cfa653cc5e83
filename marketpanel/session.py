"""Helpers for building and configuring a Spark session and running actions concurrently."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings do not affect results. They improve performance, limit scratch space usage, and
# let Spark read the nanosecond timestamps that pandas writes.
_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master and resources come from `settings` or `spark-submit`."""
    merged = {**_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("marketpanel").config(map=merged).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override runtime settings for actions inside the block, then restore the previous values.

    Settings that already have the requested value are neither set nor restored, so concurrent jobs
    sharing a session cannot make a temporary override permanent.
    """
    current = {key: spark.conf.get(key, None) for key in settings}
    previous = {key: value for key, value in current.items() if value != settings[key]}
    for key in previous:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently to improve cluster utilization.

    Wait for all of them to finish, then return their results or raise the first error in
    submission order.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

"""The load stage: copy the zones to the data lake and record the published files in a manifest.

The target is any location that Spark can write to, such as `abfss://files@account.../data`.
Credentials belong in the cluster's Hadoop configuration.
"""

import re
from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.plans.journal import Journal, read_manifest
from marketpanel.session import run_concurrently
from marketpanel.storage import files
from marketpanel.storage.dataset import save_table
from marketpanel.storage.zones import PROCESSED, UNPROCESSED, Zone

# Called with the zone and dataset names after each copy, possibly from multiple threads.
ProgressCallback = Callable[[str, str], None]


def publish_zones(
    processed: Zone,
    unprocessed: Zone,
    target: str,
    journal: Journal | None = None,
    progress: ProgressCallback | None = None,
) -> DataFrame:
    """Copy each zone's contents to `<target>/<zone>`, then write and return the manifest.

    The processed zone is copied first, since consumers wait for it. An interrupted publish resumes
    with the datasets that are not yet copied or have changed since. Non-Parquet files fail the
    job; use `file_delivery` to copy files of any type.
    """
    spark = processed.spark
    zones = {PROCESSED: processed, UNPROCESSED: unprocessed}
    dataset_names = {
        zone_name: _list_dataset_names(zone) for zone_name, zone in zones.items()
    }
    journal = journal or Journal.resume_or_start(spark, target, "publish")

    def publish_dataset(zone_name: str, name: str) -> None:
        source = zones[zone_name]
        destination = Zone(spark, f"{target}/{zone_name}")
        if name in dataset_names[zone_name]:
            step = f"publish-{zone_name}-{name}"
            datasets = [source[name], destination[name]]
            journal.once(
                step, datasets, partial(destination[name].copy_from, source[name])
            )
        elif table := _infer_table(source, name):
            save_table(table.rows, destination.path, name, table.partition_columns)
        if progress:
            progress(zone_name, name)

    for zone_name, zone in zones.items():
        names = dataset_names[zone_name] + zone.other_tables()
        run_concurrently(
            spark, [partial(publish_dataset, zone_name, name) for name in names]
        )
    return journal.finish(_build_manifest(spark, target))


class _Table(NamedTuple):
    rows: DataFrame
    partition_columns: list[str]


def _list_dataset_names(zone: Zone) -> list[str]:
    if names := zone.stored_names():
        return names
    raise FileNotFoundError(f"No dataset is stored in {zone.path}")


def _infer_table(zone: Zone, name: str) -> _Table | None:
    """Read a table, inferring its schema and partition columns. Returns None if it has no files."""
    location = files.escape(f"{zone.path}/{name}")
    if not (
        sample_file := zone.spark.read.load(location, "binaryFile")
        .select("path")
        .first()
    ):
        return None
    df = zone.spark.read.option("mergeSchema", "true").parquet(location)
    partition_columns = re.findall(
        r"/([^/=]+)=", sample_file.path.rpartition(f"/{name}")[2]
    )
    return _Table(df, partition_columns)


def _with_file_metadata(zone_name: str, name: str, table: _Table) -> DataFrame:
    """Select each row's file metadata, plus its date and year/month partition where available."""
    periods = {"year": F.lit(None).cast("int"), "month": F.lit(0)}
    periods |= {
        column: F.col(column) for column in periods if column in table.partition_columns
    }
    has_date = ("date", "date") in table.rows.dtypes
    return table.rows.select(
        F.lit(zone_name).alias("zone"),
        F.lit(name).alias("dataset"),
        *(value.alias(column) for column, value in periods.items()),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("date") if has_date else F.lit(None).cast("date").alias("date"),
    )


def _build_manifest(spark: SparkSession, target: str) -> DataFrame:
    """Build one row per file by reading the target, to reflect what was actually written."""
    listings = []
    for zone_name in (PROCESSED, UNPROCESSED):
        zone = Zone(spark, f"{target}/{zone_name}")
        for name in _list_dataset_names(zone):
            table = _Table(zone[name].read(), list(zone[name].layout))
            listings.append(_with_file_metadata(zone_name, name, table))
        for name in zone.other_tables():
            if table := _infer_table(zone, name):
                listings.append(_with_file_metadata(zone_name, name, table))
    combined = reduce(DataFrame.unionByName, listings)
    return combined.groupBy(
        "zone", "dataset", "year", "month", "path", "size_bytes"
    ).agg(
        F.count("*").alias("row_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def summarize_manifest(manifest: DataFrame) -> DataFrame:
    """Aggregate a manifest by zone, dataset, year and month. Yearly partitions have month 0."""
    partitioned_files = manifest.filter(F.isnotnull("year"))
    return partitioned_files.groupBy("zone", "dataset", "year", "month").agg(
        F.sum("row_count").alias("row_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count("*").alias("file_count"),
        F.sum("size_bytes").alias("size_bytes"),
    )


def verify_lake(spark: SparkSession, target: str) -> DataFrame:
    """Compare `target` to its manifest and return the 'missing', 'unexpected' or 'changed' files."""
    manifest = read_manifest(spark, target)
    file_stats = F.struct("size_bytes", "row_count")
    actual = _build_manifest(spark, target).select("path", file_stats.alias("found"))
    joined = manifest.select("path", file_stats.alias("listed")).join(
        actual, "path", "full"
    )
    problem = (
        F.when(F.isnull("found"), "missing")
        .when(F.isnull("listed"), "unexpected")
        .when(F.col("found") != F.col("listed"), "changed")
    )
    return joined.select("path", problem.alias("problem")).dropna()

"""Audit file-by-file uploads of legacy zones using their file listings and JSON logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.operators.deliveries import get_latest_records
from marketpanel.operators.ordered_groups import choose_group_strategy
from marketpanel.sources.upload_logs import parse_upload_logs, unreadable_logs
from marketpanel.storage.dataset import save_table
from marketpanel.storage.scratch import cached, materialize
from marketpanel.storage.task_files import list_files
from marketpanel.storage.zones import PROCESSED, UNPROCESSED, Zone

# Listed paths are `./data/<zone>/<year>/<name>`. Monthly names end in `_<year>_<month>.parquet`.
_UPLOADABLE_PATH_PATTERN = rf"^\./data/({PROCESSED}|{UNPROCESSED})/[^/]+/[^/]+\z"
_DATA_PATH_PATTERN = r"^\./data/[^/]+/\d{4}/[^/]+\.parquet\z"
_FILE_SUFFIX_PATTERN = r"(_\d{4}_\d{1,2})?\.parquet\z"
_FILE_KEY = ["run_id", "file_path"]


def _infer_zone(path: Column) -> Column:
    return F.when(path.contains(UNPROCESSED), UNPROCESSED).otherwise(PROCESSED)


def _deduplicate_files(zone_files: DataFrame) -> DataFrame:
    return zone_files.groupBy(*_FILE_KEY).agg(F.max("size_bytes").alias("size_bytes"))


def zone_inventory(zone_files: DataFrame) -> DataFrame:
    """Count files and bytes per run, zone and dataset. Null or non-positive sizes are suspect."""
    path_parts = F.split("file_path", "/")
    size = F.col("size_bytes")
    labelled = _deduplicate_files(
        zone_files.filter(F.col("file_path").rlike(_DATA_PATH_PATTERN))
    ).select(
        "run_id",
        _infer_zone(path_parts[2]).alias("zone"),
        path_parts[3].cast("int").alias("year"),
        F.regexp_replace(path_parts[4], _FILE_SUFFIX_PATTERN, "").alias("dataset"),
        size,
    )
    return labelled.groupBy("run_id", "zone", "dataset").agg(
        F.count("*").alias("file_count"),
        F.coalesce(F.sum(size), F.lit(0)).alias("total_bytes"),
        F.count_if(size.isNull() | (size <= 0)).alias("suspect_files"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def build_upload_manifest(
    logs: DataFrame, zone_files: DataFrame, audit: Zone
) -> DataFrame:
    """Save and return a manifest of the uploads recorded in each run's latest readable log.

    `listed` indicates whether the file is in the run's listing. `saved_at` is the log timestamp.
    Unreadable logs are quarantined.
    """
    with cached(parse_upload_logs(logs)) as parsed:
        audit.quarantine("upload_logs", unreadable_logs(parsed))
        latest_logs = get_latest_records(
            parsed.filter(F.isnotnull("paths")), ["run_id"], ["saved_at", "log_id"]
        )
        uploaded = (
            latest_logs.select(
                "run_id", "saved_at", F.posexplode("paths").alias("index", "file_path")
            )
            .groupBy(*_FILE_KEY, "saved_at")
            .agg(
                F.count("*").alias("times_uploaded"),
                (F.min("index") + 1).alias("first_position"),
            )
        )
        listing = _deduplicate_files(zone_files).withColumn("listed", F.lit(True))
        manifest = uploaded.join(listing, _FILE_KEY, "left").select(
            *_FILE_KEY,
            _infer_zone(F.col("file_path")).alias("zone"),
            "times_uploaded",
            "first_position",
            F.isnotnull("listed").alias("listed"),
            "size_bytes",
            "saved_at",
        )
        return save_table(manifest, audit.path, "upload_manifest")


def list_lakes(lakes: DataFrame) -> DataFrame:
    """List the files in each `run_id`'s lake `folder`, using the `lake_files` schema."""
    return (
        list_files(lakes).withColumnRenamed("file_path", "target_path").drop("folder")
    )


def find_lake_discrepancies(manifest: DataFrame, lake_files: DataFrame) -> DataFrame:
    """Return the lake files that are 'missing', 'unexpected' or 'changed' relative to `manifest`.

    A file has changed if its size differs or it was modified after the upload log was saved. A
    null size or timestamp does not count as a change.
    """
    path = F.concat(F.lit("./"), "target_path").alias("file_path")
    actual = lake_files.groupBy("run_id", path).agg(
        F.max("size_bytes").alias("found_bytes"),
        F.max("modified_at").alias("modified_at"),
        F.count("*").alias("sightings"),
    )
    expected = manifest.select(
        *_FILE_KEY, "saved_at", F.col("size_bytes").alias("expected_bytes")
    )
    size_mismatch = F.col("found_bytes") != F.col("expected_bytes")
    discrepancy_type = (
        F.when(F.isnull("sightings"), "missing")
        .when(F.isnull("saved_at"), "unexpected")
        .when(size_mismatch | (F.col("modified_at") > F.col("saved_at")), "changed")
    )
    compared = expected.join(actual, _FILE_KEY, "full").withColumn(
        "problem", discrepancy_type
    )
    discrepancies = compared.filter(F.isnotnull("problem"))
    return discrepancies.select(*_FILE_KEY, "problem", "expected_bytes", "found_bytes")


def remaining_uploads(logs: DataFrame, zone_files: DataFrame, audit: Zone) -> DataFrame:
    """Return the files not recorded in any readable log for their run, with their `upload_order`.

    Files in the processed zone are ordered first. Unreadable logs are quarantined.
    """
    uploadable = _deduplicate_files(
        zone_files.filter(F.col("file_path").rlike(_UPLOADABLE_PATH_PATTERN))
    )
    with cached(parse_upload_logs(logs)) as parsed:
        audit.quarantine("upload_logs", unreadable_logs(parsed))
        uploaded = parsed.select(
            "run_id", F.explode("paths").alias("file_path")
        ).distinct()
        remaining = materialize(uploadable.join(uploaded, _FILE_KEY, "left_anti"))
    # By path, `./data/processed/` sorts before `./data/unprocessed/`.
    ordered = choose_group_strategy(remaining, ["run_id"]).numbered(
        remaining, ["run_id"], ["file_path"]
    )
    return ordered.select(
        *_FILE_KEY,
        F.regexp_extract("file_path", _UPLOADABLE_PATH_PATTERN, 1).alias("zone"),
        F.regexp_replace("file_path", r"^\./", "").alias("target_path"),
        "size_bytes",
        F.col("position").cast("int").alias("upload_order"),
    )

"""Copy every file in a zone to the data lake byte for byte, regardless of name or type."""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.storage.dataset import save_table
from marketpanel.storage.task_files import list_files, open_input, open_output

_CHUNK_BYTES = 8 << 20


def deliver_files(zones: DataFrame, audit_folder: str) -> DataFrame:
    """Copy each zone's `folder` to `<target>/data/<zone_name>`, overwriting existing files.

    Tasks copy each file and read it back to verify its checksum. Returns the `delivered_files`
    table, committed to `audit_folder` only after all copies succeed. It contains the remaining
    columns of `zones` and each file's `file_path`, `target_path`, `size_bytes` and `sha256`.
    """
    source_files = list_files(zones).drop("size_bytes", "modified_at")
    pending = source_files.withColumns(
        {
            "target_path": F.concat_ws("/", F.lit("data"), "zone_name", "file_path"),
            "size_bytes": F.lit(None).cast("long"),
            "sha256": F.lit(None).cast("string"),
        }
    )
    # Rows are tiny but the files they refer to are not, so AQE must not coalesce these partitions.
    num_partitions = int(zones.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copied = pending.repartition(num_partitions, "target", "target_path").mapInArrow(
        _copy_file_batches, pending.schema
    )
    manifest = copied.drop("folder", "zone_name", "target")
    return save_table(manifest, audit_folder, "delivered_files")


def _copy_file_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        copied = [file | _copy_and_verify(file) for file in batch.to_pylist()]
        yield pa.RecordBatch.from_pylist(copied, batch.schema)


def _copy_and_verify(file: dict) -> dict:
    destination = file["target"], file["target_path"]
    src_hash = hashlib.sha256()
    dst_hash = hashlib.sha256()
    size_bytes = 0
    with open_input(file["folder"], file["file_path"]) as src, open_output(
        *destination
    ) as dst:
        while chunk := src.read(_CHUNK_BYTES):
            src_hash.update(chunk)
            dst.write(chunk)
    with open_input(*destination) as dst:
        while chunk := dst.read(_CHUNK_BYTES):
            dst_hash.update(chunk)
            size_bytes += len(chunk)
    if dst_hash.digest() != src_hash.digest():
        raise OSError(f"{'/'.join(destination)} differs from its source")
    return {"size_bytes": size_bytes, "sha256": dst_hash.hexdigest()}

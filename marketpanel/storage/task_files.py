"""List and open files inside Spark tasks using Arrow filesystems.

Spark's built-in readers skip empty files and names that start with a dot or an underscore, and it
has no writer for raw bytes. A folder is an absolute path or an Arrow-supported URI such as `s3://`.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.storage.scratch import materialize_as_table

_ENTRIES_SCHEMA = "folder string, file_path string, is_folder boolean, size_bytes long, modified_at timestamp_ntz"


def open_input(folder: str, path: str) -> pa.NativeFile:
    """Open a binary input stream for `path`, relative to `folder`."""
    filesystem, root = fs.FileSystem.from_uri(folder)
    return filesystem.open_input_stream(f"{root}/{path}", compression=None)


def open_output(folder: str, path: str) -> pa.NativeFile:
    """Open a binary output stream that creates or overwrites `path`, relative to `folder`."""
    filesystem, root = fs.FileSystem.from_uri(folder)
    filesystem.create_dir(f"{root}/{path}".rpartition("/")[0])
    return filesystem.open_output_stream(f"{root}/{path}", compression=None)


def list_files(folders: DataFrame) -> DataFrame:
    """Recursively list the files under each row's `folder`, repeating the row once per file.

    Adds `file_path`, `size_bytes` and `modified_at` (UTC). Each level of subfolders is listed in
    parallel. A missing folder raises an error.
    """
    num_tasks = folders.sparkSession.sparkContext.defaultParallelism
    pending = folders.select("folder", F.lit("").alias("file_path")).distinct()
    levels = []
    while not levels or not pending.isEmpty():
        levels.append(
            materialize_as_table(
                pending.repartition(num_tasks).mapInArrow(
                    _list_folder_entries, _ENTRIES_SCHEMA
                )
            )
        )
        pending = levels[-1].filter("is_folder")
    file_entries = (
        reduce(DataFrame.union, levels).filter(~F.col("is_folder")).drop("is_folder")
    )
    return folders.join(file_entries, "folder")


def _list_folder_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for parent in batch.to_pylist():
            filesystem, root = fs.FileSystem.from_uri(parent["folder"])
            subtree = fs.SubTreeFileSystem(root, filesystem)
            if entries := subtree.get_file_info(fs.FileSelector(parent["file_path"])):
                yield pa.record_batch(
                    {
                        "folder": [parent["folder"]] * len(entries),
                        "file_path": [entry.path for entry in entries],
                        "is_folder": [
                            entry.type == fs.FileType.Directory for entry in entries
                        ],
                        "size_bytes": pa.array(
                            [entry.size for entry in entries], pa.int64()
                        ),
                        "modified_at": pa.array(
                            [e.mtime for e in entries], pa.timestamp("us")
                        ),
                    }
                )

"""Lightweight Hadoop file system metadata operations on paths and URIs."""

import re
import uuid
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> None:
    """Raise `FileNotFoundError` if `path` does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Nothing is stored at {path}")


def escape(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths of the files and folders matching `pattern`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path)
    if not matches:
        return []
    # Fetch the whole list at once to avoid a JVM round trip per path.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(matches)
    return sorted(
        spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")
    )


def hash_matching_paths(spark: SparkSession, pattern: str) -> int:
    """Hash the paths matching `pattern` in the JVM, without transferring them to Python."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path)
    return (
        spark._jvm.scala.Predef.genericWrapArray(matches).hashCode() if matches else 0
    )


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> int | None:
    """Hash the path, size and modification time of all data files at or under `paths`."""
    listing = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return listing.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder `path` and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It has no content, so it cannot be partially written."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, True).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a text file written by `write_text`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


class OwnedFolder:
    """A new, uniquely named folder. This module can only delete folders created by this class."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent}/{label}-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Remove the folder immediately."""
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Remove the folder when the application exits."""
        self._file_system.deleteOnExit(self._location)

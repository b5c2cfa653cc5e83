"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from marketpanel.session import configured
from marketpanel.storage.dataset import save_table
from marketpanel.storage.files import OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Upstream shuffle files are never read again once a result has been written.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def _get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary folder only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="marketpanel-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a new folder on shared storage that is deleted when the application exits."""
    folder = OwnedFolder(spark, _get_checkpoint_folder(spark), label)
    folder.remove_at_exit()
    return folder.path


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to shared storage, truncating its lineage."""
    _get_checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_table(
    frame: DataFrame, flag_columns: Sequence[str] = ()
) -> DataFrame:
    """Materialize `frame` as Parquet so that the optimizer has accurate size statistics.

    A checkpoint from `materialize` inherits its plan's size estimate instead. In a loop, joins
    multiply that estimate until planning stalls. The table is partitioned by `flag_columns`, a
    small set of boolean columns, so filters on them benefit from partition pruning.
    """
    return _save_scratch_table(
        frame, scratch_folder(frame.sparkSession, "table"), "rows", flag_columns
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `materialize_as_table` whose tables are deleted on context exit."""
    folder = OwnedFolder(spark, _get_checkpoint_folder(spark), "tables")
    table_ids = count()
    try:
        yield lambda frame: _save_scratch_table(
            frame, folder.path, f"rows-{next(table_ids)}"
        )
    finally:
        folder.remove()


def _save_scratch_table(
    frame: DataFrame, folder: str, name: str, flag_columns: Sequence[str] = ()
) -> DataFrame:
    # Spark sorts by the partition columns unless the writer limit exceeds the partition count.
    writer_settings = (
        {_OPEN_FILES_SETTING: str(2 ** len(flag_columns) + 1)} if flag_columns else {}
    )
    with configured(
        frame.sparkSession, {**_SHUFFLE_CLEANUP_SETTINGS, **writer_settings}
    ):
        return save_table(frame, folder, name, flag_columns)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` on the executors until the context exits. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()

"""Base class for streaming jobs, an idempotent batch log, and replay of tables as streams."""

import math
from abc import ABC, abstractmethod
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marketpanel.session import configured
from marketpanel.storage.dataset import Dataset, Layout
from marketpanel.storage.scratch import scratch_folder

_FILES_PER_BATCH = 8
_UNPARTITIONED: Layout = {}


class StreamJob(ABC):
    """Base class for jobs that apply each micro-batch to tables in `folder`.

    Corrections can affect any past date, so a watermark could never safely evict state. State lives
    in the stored tables instead, and each batch reads only the data it affects. Spark retries the
    last batch after a failure, so `process` must be idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch. Must be idempotent, even after a partial attempt."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output from storage."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume processing `stream`, passing `trigger` to `DataStreamWriter.trigger`."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with configured(batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
                self.process(batch, batch_id)

        writer = stream.writeStream.option(
            "checkpointLocation", f"{self.folder}/_checkpoint"
        )
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.foreachBatch(process_batch).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data in `stream`, then stop and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.read()


class BatchLog:
    """An append-only table with idempotent writes: a retried batch overwrites its own output.

    Each batch gets its own subfolder in every `layout` partition that it writes to.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        layout: Layout = _UNPARTITIONED,
    ):
        self._table = Dataset(spark, path, schema, layout).create()

    def add(self, frame: DataFrame, batch_id: int) -> None:
        """Write `frame` as the complete output of batch `batch_id`."""
        replace(
            self._table, layout={**self._table.layout, "batch": str(batch_id)}
        ).write(frame)

    def read(self) -> DataFrame:
        """Read the rows from all batches."""
        return self._table.read().select(*self._table.schema.names)


def replay(
    spark: SparkSession, path: str, schema: StructType, batches: int = 3
) -> DataFrame:
    """Stream the Parquet table at `path` in about `batches` micro-batches, for backfills.

    The table is read in place unless it has too few files. A file source cannot split a file across
    batches, so in that case the table is first copied into smaller files.
    """

    def count_files() -> int:
        return spark.read.load(path, "binaryFile").count()

    if count_files() < batches:
        table = spark.read.schema(schema).parquet(path)
        path = f"{scratch_folder(spark, 'replay')}/rows"
        rows_per_file = math.ceil(table.count() / (batches * _FILES_PER_BATCH))
        table.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    files_per_batch = math.ceil(count_files() / batches)
    return (
        spark.readStream.schema(schema)
        .options(maxFilesPerTrigger=files_per_batch)
        .parquet(path)
    )

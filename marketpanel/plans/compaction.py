"""Compact the small files that repeated loads leave in a dataset, without changing any rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketpanel.functions.text import quoted
from marketpanel.storage import files
from marketpanel.storage.dataset import BY_MONTH, Dataset, Layout
from marketpanel.storage.scratch import materialize

TARGET_FILE_BYTES = 128 << 20


def compact(
    spark: SparkSession,
    path: str,
    target_bytes: int = TARGET_FILE_BYTES,
    layout: Layout = BY_MONTH,
) -> DataFrame:
    """Rewrite partitions at `path` that have too many files for their size, keeping all columns.

    Any interrupted compaction is completed first. Rows are staged and their counts validated before
    old files are deleted. Returns `files_before`, `bytes_before` and `files_after` per partition.
    """
    dataset = Dataset(spark, path, StructType(), layout)
    keys = list(layout)
    dataset.recover()
    dataset = dataset.with_stored_columns()
    stats_before = _compute_file_stats(dataset, "before")
    file_limits = stats_before.withColumn(
        "_limit", F.ceil(F.col("bytes_before") / target_bytes)
    )
    file_limits = file_limits.filter(F.col("files_before") > F.col("_limit")).select(
        *keys, "_limit"
    )
    fragmented_partitions = {
        tuple(partition) for partition in file_limits.select(keys).collect()
    }
    source_df = dataset.read_partitions(fragmented_partitions)

    def count_rows_by_partition(df: DataFrame) -> set[tuple]:
        return set(map(tuple, df.groupBy(keys).count().collect()))

    def validate_and_repartition(staged: DataFrame) -> DataFrame:
        if count_rows_by_partition(staged) != count_rows_by_partition(source_df):
            raise OSError(
                f"The staged copy of {path} has other row counts than the original"
            )
        row_json = F.to_json(F.struct(*map(quoted, staged.columns)))
        bucket = F.pmod(F.xxhash64(row_json), F.col("_limit"))
        # Safe to broadcast: there is only one row per calendar partition.
        return (
            staged.join(F.broadcast(file_limits), keys)
            .repartition(*keys, bucket)
            .drop("_limit")
        )

    dataset.rewrite(fragmented_partitions, source_df, validate_and_repartition)
    return stats_before.join(
        _compute_file_stats(dataset, "after").drop("bytes_after"), keys
    )


def _compute_file_stats(dataset: Dataset, suffix: str) -> DataFrame:
    listing = dataset.spark.read.format("binaryFile").load(files.escape(dataset.path))
    keys = [
        F.regexp_extract("path", rf".*/{name}=(-?\d+)/", 1) for name in dataset.layout
    ]
    totals = listing.groupBy([key.cast("int") for key in keys]).agg(
        F.count("*"), F.sum("length")
    )
    return materialize(
        totals.toDF(*dataset.layout, f"files_{suffix}", f"bytes_{suffix}")
    )

"""Plain Parquet datasets with partition-level writes and overwrites."""

import logging
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import repeat

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from marketpanel.functions.text import quoted
from marketpanel.schemas import BAR_KEY, DELIVERY_ORDER, RETURNS
from marketpanel.session import configured
from marketpanel.storage import files
from marketpanel.tasks import (
    TASK_COLUMN,
    PeriodRowCounts,
    repartition_by_period,
    count_rows_by_period,
)

log = logging.getLogger(__name__)

# A layout maps each partition column to the SQL expression that derives it from a row.
Layout = Mapping[str, str]
# A partition is identified by its partition column values, such as (2024, 3).
Partition = tuple[int, ...]
# Distributes rows across write tasks. The input already includes the partition columns.
Arrangement = Callable[[DataFrame], DataFrame]

BY_YEAR: Layout = {"year": "year(date)"}
BY_MONTH: Layout = {"year": "year(date)", "month": "month(date)"}

# Opening a file has a fixed cost regardless of its size, so even small writes should use all cores.
_PARALLEL_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"
}
# Keep input splits small: each task sorts its output, and rows are far larger in memory than on disk.
_SCAN_SIZE_SETTING = "spark.sql.files.maxPartitionBytes"
_SCAN_SIZE = "32m"
# Adjusted closes and returns have too many distinct values to benefit from dictionary encoding.
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    **{
        f"parquet.enable.dictionary#{name}": "false" for name in ("adj_close", *RETURNS)
    },
}
# Disable Hadoop's sidecar checksum files on mounted folders. Parquet has its own checksums.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# Only the V2 Parquet data source can push counts down to the file footers.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "avro,csv,json,kafka,orc,text",
    "spark.sql.parquet.aggregatePushdown": "true",
}
# Spark lists up to this many folders on the driver. Above that, it runs a job with a task per folder.
_FOLDER_COUNT_THRESHOLD = 32
# Lineage and partition columns, which are not part of a row's data.
_METADATA_COLUMNS = {*DELIVERY_ORDER, *BY_MONTH}


def by_hash(column: str, num_buckets: int) -> Layout:
    """Return a hash-partitioned layout for tables that are not keyed by time."""
    return {"bucket": f"pmod(hash({column}), {num_buckets})"}


def by_month_and_ticker(num_buckets: int) -> Layout:
    """Return a monthly layout bucketed by ticker, so that a correction rewrites only one bucket."""
    return (
        {**BY_MONTH, **by_hash("ticker", num_buckets)} if num_buckets > 1 else BY_MONTH
    )


def as_stored(rows: DataFrame) -> DataFrame:
    """Return `rows` unchanged, avoiding a shuffle when they are already partitioned for writing."""
    return rows


def save_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table `name` in `folder` with `df` and return a DataFrame that reads it back."""
    path = f"{folder}/{name}"
    writer = df.write.options(**_PARQUET_WRITE_OPTIONS, **_NO_CHECKSUM_OPTIONS)
    writer.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(files.escape(path))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table written by `save_table`."""
    return spark.read.parquet(files.escape(f"{folder}/{name}"))


@dataclass(frozen=True)
class Dataset:
    """A single-writer Parquet dataset with a declared schema and Hive-style partitions.

    Partition columns are derived on write and included on read. Writes with undeclared columns
    are rejected. Files are sorted by ticker and date to enable data skipping.
    """

    spark: SparkSession
    path: str
    schema: StructType
    layout: Layout

    def exists(self) -> bool:
        """Return whether the dataset exists, even if it is empty."""
        return files.exists(self.spark, self.path)

    def create(self) -> "Dataset":
        """Create the folder so it can be read before the first write. Existing data is preserved."""
        files.make_folder(self.spark, self.path)
        return self

    def with_stored_columns(self) -> "Dataset":
        """Return this dataset with the merged schema of its files, including undeclared columns."""
        if not self.partitions():
            return self
        stored_df = self.spark.read.option("mergeSchema", "true").parquet(
            files.escape(self.path)
        )
        return Dataset(
            self.spark, self.path, stored_df.drop(*self.layout).schema, self.layout
        )

    def partitions(self) -> set[Partition]:
        """Return the existing partitions."""
        folders = files.glob(self.spark, self._pattern(repeat("*")))
        return {self._partition_at(folder) for folder in folders}

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Collect the distinct partitions of `rows`, a set bounded by the calendar or bucket count."""
        return {
            tuple(row)
            for row in rows.selectExpr(*self.layout.values()).distinct().collect()
        }

    def sizes(self, partitions: Collection[Partition] | None = None) -> PeriodRowCounts:
        """Return row counts for the non-empty `partitions` (default: all), using only metadata."""
        with configured(self.spark, _AGGREGATE_PUSHDOWN_SETTINGS):
            rows = (
                self.read() if partitions is None else self.read_partitions(partitions)
            )
            row_counts = count_rows_by_period(rows, self.layout)
        return Counter(
            {partition: count for partition, count in row_counts.items() if count}
        )

    def sizes_of(self, rows: DataFrame) -> PeriodRowCounts:
        """Count `rows` per partition. For pre-aggregated input, count the underlying rows."""
        return count_rows_by_period(self._with_partition_columns(rows), self.layout)

    def is_in(self, partitions: Collection[Partition]) -> Column:
        """Return a predicate that matches rows belonging to any of `partitions`."""
        return _partition_filter(self.layout.values(), partitions)

    def is_read_from(self, partitions: Collection[Partition]) -> Column:
        """Like `is_in`, but enables partition pruning for rows read from this dataset."""
        return _partition_filter(self.layout.keys(), partitions)

    def dealt(
        self, rows: DataFrame, row_counts: PeriodRowCounts | None = None
    ) -> DataFrame:
        """Add partition columns and apply `repartition_by_period`, for writing with `as_stored`."""
        return repartition_by_period(
            self._with_partition_columns(rows), list(self.layout), row_counts
        )

    def version(self) -> int:
        """Return a hash of the file paths. Every write changes it, as Spark never reuses a name."""
        return files.hash_matching_paths(
            self.spark, f"{self._pattern(repeat('*'))}/*.parquet"
        )

    def read(self) -> DataFrame:
        """Read all rows. Raises `FileNotFoundError` if the dataset does not exist."""
        files.require_path(self.spark, self.path)
        return self.spark.read.schema(self._stored_schema()).parquet(
            files.escape(self.path)
        )

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read `partitions` without opening any other files. Missing partitions are ignored."""
        if len(partitions) > _FOLDER_COUNT_THRESHOLD and self.exists():
            return self.read().filter(_partition_filter(self.layout.keys(), partitions))
        folders = (
            f"{self.path}/{self._folder(partition)}" for partition in set(partitions)
        )
        existing_folders = [
            folder for folder in folders if files.exists(self.spark, folder)
        ]
        reader = self.spark.read.schema(self._stored_schema())
        if existing_folders:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*map(files.escape, existing_folders))

    def write(
        self, rows: DataFrame, distribute: Arrangement | None = None
    ) -> set[Partition]:
        """Overwrite only the partitions present in `rows` and return those partitions."""
        return self._save(rows, "overwrite", distribute)

    def append(
        self, rows: DataFrame, distribute: Arrangement | None = None
    ) -> set[Partition]:
        """Append `rows` and return the affected partitions."""
        return self._save(rows, "append", distribute)

    def replace(
        self,
        partitions: Collection[Partition],
        rows: DataFrame,
        distribute: Arrangement | None = None,
    ) -> None:
        """Like `write`, but also truncate any of `partitions` that receive no rows."""
        if unwritten := set(partitions) - self.write(rows, distribute):
            empty_df = self.spark.read.schema(self.schema).parquet()
            for partition in self.partitions_of(self.read_partitions(unwritten)):
                save_table(empty_df, self.path, self._folder(partition))

    def replace_all(
        self, rows: DataFrame, distribute: Arrangement | None = None
    ) -> None:
        """Overwrite the entire dataset with `rows`."""
        self.replace(self.partitions(), rows, distribute)

    def copy_from(self, source: "Dataset") -> None:
        """Overwrite this dataset with all rows and stored columns of `source`, without a shuffle."""
        source = source.with_stored_columns()
        target = Dataset(self.spark, self.path, source.schema, self.layout)
        target.replace_all(source.read(), as_stored)

    def rewrite(
        self,
        partitions: Collection[Partition],
        rows: DataFrame,
        distribute: Arrangement | None = None,
    ) -> None:
        """Like `replace`, but for `rows` derived from the `partitions` being overwritten.

        Spark replaces partitions one at a time, so rows are staged first to prevent data loss if
        the write is interrupted. Call `recover` before reading them. `distribute` receives the
        staged rows before anything is overwritten and can abort the rewrite by raising an error.
        """
        if not partitions:
            return
        staging = files.OwnedFolder(self.spark, f"{self.path}/_staged", "rewrite")
        staged_df = save_table(self._conformed(rows), staging.path, "rows")
        if distribute:
            staged_df = distribute(self._with_partition_columns(staged_df))
            distribute = as_stored
        manifest = "\n".join(map(self._folder, partitions))
        files.write_text(self.spark, f"{staging.path}/partitions", manifest)
        files.touch(self.spark, f"{staging.path}/complete")
        self.replace(partitions, staged_df, distribute)
        files.touch(self.spark, f"{staging.path}/applied")
        staging.remove()

    def replace_keys(self, keys: DataFrame, rows: DataFrame) -> set[Partition]:
        """Replace the records matching `keys` with `rows` and return the rewritten partitions.

        The columns of `keys` must determine the partition.
        """
        partitions = self.partitions_of(keys)
        rows = self._conformed(rows)
        unchanged_df = self.read_partitions(partitions).join(
            keys, keys.columns, "left_anti"
        )
        self.rewrite(
            partitions,
            self._conformed(unchanged_df).union(rows.filter(self.is_in(partitions))),
        )
        return partitions

    def apply_changes(
        self,
        outdated_keys: DataFrame,
        rows: DataFrame,
        merged_df: DataFrame | None = None,
    ) -> None:
        """Delete the bars matching `outdated_keys` and insert `rows`, which must not read those bars.

        Insert-only partitions keep their files and get a new one. To avoid a shuffle, pass
        `merged_df`: `rows` combined with the retained bars of the rewritten partitions, already
        repartitioned with `dealt` and materialized.
        """
        partitions = self.partitions_of(outdated_keys)
        is_rewritten = self.is_in(partitions)
        distribute = None if merged_df is None else as_stored
        if partitions:
            if merged_df is None:
                merged_df = self._merged(
                    partitions, outdated_keys, rows.filter(is_rewritten)
                )
            self.rewrite(partitions, merged_df.filter(is_rewritten), as_stored)
        self.append(rows.filter(~is_rewritten), distribute)

    def recover(self) -> None:
        """Complete any interrupted `rewrite` from its staged data."""
        for marker in files.glob(
            self.spark, f"{files.escape(self.path)}/_staged/*/complete"
        ):
            staging_path = marker.removesuffix("/complete")
            if not files.exists(self.spark, f"{staging_path}/applied"):
                folders = files.read_text(
                    self.spark, f"{staging_path}/partitions"
                ).split()
                rows = read_table(self.spark, staging_path, "rows")
                target = Dataset(self.spark, self.path, rows.schema, self.layout)
                target.replace(set(map(self._partition_at, folders)), rows)
                files.touch(self.spark, f"{staging_path}/applied")
                log.warning(
                    "Finished an interrupted rewrite; %s is no longer needed",
                    staging_path,
                )

    def _merged(
        self,
        partitions: Collection[Partition],
        outdated_keys: DataFrame,
        rows: DataFrame,
    ) -> DataFrame:
        combined_df = self._conformed(self.read_partitions(partitions))
        for flag, changes_df in {
            "_outdated": outdated_keys,
            "_new": self._conformed(rows),
        }.items():
            combined_df = combined_df.unionByName(
                changes_df.withColumn(flag, F.lit(True)), True
            )
        is_current = (
            F.count("_outdated").over(
                Window.partitionBy(TASK_COLUMN, *outdated_keys.columns)
            )
            == 0
        )
        flagged_df = self.dealt(combined_df).withColumn(
            "_stays", is_current | F.col("_new")
        )
        return flagged_df.filter("_stays").drop(
            TASK_COLUMN, "_outdated", "_new", "_stays"
        )

    def _stored_schema(self) -> StructType:
        partition_fields = [StructField(name, IntegerType()) for name in self.layout]
        return StructType(self.schema.fields + partition_fields)

    def _conformed(self, rows: DataFrame) -> DataFrame:
        if extra_columns := set(rows.columns) - {
            *self.schema.names,
            *self.layout,
            *_METADATA_COLUMNS,
        }:
            raise ValueError(
                f"{self.path} has no place for the columns {sorted(extra_columns)}"
            )
        return rows.select(*map(quoted, self.schema.names)).to(self.schema)

    def _with_partition_columns(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {name: F.expr(expr) for name, expr in self.layout.items()}
        )

    def _save(
        self, rows: DataFrame, mode: str, distribute: Arrangement | None
    ) -> set[Partition]:
        rows, observation = (
            self._with_partition_columns(self._conformed(rows)),
            Observation(),
        )
        # Rebalancing writes one file per small partition and splits large partitions across tasks.
        rows = distribute(rows) if distribute else rows.hint("rebalance", *self.layout)
        rows = rows.observe(
            observation, F.collect_set(F.array(*self.layout)).alias("partitions")
        )
        rows = rows.sortWithinPartitions(
            *self.layout, *(n for n in BAR_KEY if n in rows.columns)
        )
        writer = rows.write.options(
            partitionOverwriteMode="dynamic", **_NO_CHECKSUM_OPTIONS
        )
        scan_size = rows.sparkSession.conf.get(_SCAN_SIZE_SETTING, _SCAN_SIZE)
        with configured(
            rows.sparkSession,
            {**_PARALLEL_WRITE_SETTINGS, _SCAN_SIZE_SETTING: scan_size},
        ):
            writer.options(**_PARQUET_WRITE_OPTIONS).mode(mode).partitionBy(
                *self.layout
            ).parquet(self.path)
        return set(map(tuple, observation.get["partitions"]))

    def _folder(self, partition: Iterable[int | str]) -> str:
        return "/".join(
            f"{name}={value}" for name, value in zip(self.layout, partition)
        )

    def _pattern(self, partition: Iterable[int | str]) -> str:
        return f"{files.escape(self.path)}/{self._folder(partition)}"

    def _partition_at(self, folder: str) -> Partition:
        segments = folder.split("/")[-len(self.layout) :]
        return tuple(int(segment.partition("=")[2]) for segment in segments)


def _partition_filter(
    expressions: Iterable[str], partitions: Collection[Partition]
) -> Column:
    partition_key = F.concat_ws("/", *map(F.expr, expressions))
    return partition_key.isin(
        ["/".join(map(str, partition)) for partition in partitions]
    )

"""Read a legacy zone that predates the lake, where all datasets share the same year folders.

Entries are named `<year>/<dataset>_<year>_<month>.parquet`. Many were written by pandas, with
vendor column names, MultiIndex columns such as `('Close', 'BRK.B')` and nanosecond timestamps as
dates. Reading them requires `spark.sql.legacy.parquet.nanosAsLong`, which `build_session` sets.
"""

import re
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.functions.dates import to_calendar_date
from marketpanel.storage import files

# Globs for monthly entries. The digit excludes the yearly `prices_and_five-factors.parquet`.
MONTHLY_PRICES = "*/prices_[0-9]*.parquet"
MONTHLY_FACTORS = "*/five-factors_[0-9]*.parquet"

_TWO_LEVEL_NAME_PATTERN = re.compile(r"\('(?P<measure>[^']*)', '(?P<ticker>[^']*)'\)")


def scan_zone(
    spark: SparkSession,
    root: str | None = None,
    pattern: str | None = None,
    entry_glob: str = MONTHLY_PRICES,
) -> DataFrame:
    """Read entries matching `entry_glob` under `root`, or the full-path `pattern` if no root is set.

    An entry is a Parquet file or folder. Column names and dates are normalized, and the `entry`
    column holds each row's source `<year>/<name>`. Raises `FileNotFoundError` if nothing matches.
    """
    if root is not None:
        pattern = f"{files.escape(root)}/{entry_glob}"
    if pattern is None:
        raise ValueError("Give a root folder or a pattern")
    matches = files.glob(spark, pattern)
    if not matches:
        raise FileNotFoundError(f"Nothing matches {pattern}")

    depth = matches[0].count("/")
    try:
        return _scan(spark, [pattern], depth)
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
    # pandas writes volumes as integers, or as floats in months with missing values. Schema merging
    # cannot reconcile these types, but a union can.
    dfs = (_scan(spark, paths, depth) for paths in _paths_by_schema(spark, pattern))
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _paths_by_schema(spark: SparkSession, pattern: str) -> list[list[str]]:
    """Group file paths by schema, skipping empty files because their types are unreliable."""

    @F.arrow_udf("string")
    def extract_schema(contents: pa.Array) -> pa.Array:
        footers = (
            pq.read_metadata(pa.BufferReader(content.as_buffer()))
            for content in contents
        )
        schemas = (
            footer.schema.to_arrow_schema() if footer.num_rows else ()
            for footer in footers
        )
        return pa.array(
            [", ".join(map(str, schema)) for schema in schemas], pa.string()
        )

    by_schema = spark.read.load(pattern, "binaryFile").groupBy(
        extract_schema("content").alias("schema")
    )
    groups = sorted(by_schema.agg(F.collect_list("path")).collect())
    return [list(map(files.escape, paths)) for schema, paths in groups if schema]


def _scan(spark: SparkSession, patterns: list[str], depth: int) -> DataFrame:
    """Read files matching `patterns`. `depth` is the number of slashes in an entry's full path."""
    df = spark.read.option("mergeSchema", "true").parquet(*patterns)
    entry = F.substring_index(
        F.substring_index("_metadata.file_path", "/", depth + 1), "/", -2
    )
    decoded_entry = F.url_decode(F.replace(entry, F.lit("+"), F.lit("%2B")))
    return normalize_dates(normalize_columns(df.withColumn("entry", decoded_entry)))


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename `Adj Close` to `adj_close`, and `('Adj Close', 'BRK.B')` to `adj_close__BRK.B`."""
    return df.toDF(*map(_normalize_column_name, df.columns))


def normalize_dates(df: DataFrame, column: str = "date") -> DataFrame:
    """Convert `column` to a calendar date, regardless of its stored type."""
    return df.withColumn(
        column, to_calendar_date(F.col(column), df.schema[column].dataType)
    )


def snake_case(name: str) -> str:
    """Convert `name` to snake case, e.g. `Adj Close` to `adj_close` and `Mkt-RF` to `mkt_rf`."""
    return re.sub(r"[\s-]+", "_", name.strip()).lower()


def _normalize_column_name(name: str) -> str:
    if levels := _TWO_LEVEL_NAME_PATTERN.fullmatch(name):
        return "__".join(
            filter(None, [snake_case(levels["measure"]), levels["ticker"]])
        )
    return snake_case(name)

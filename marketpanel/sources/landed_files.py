"""Ingest downloaded files as rows of the input tables.

Downloading is handled externally. These readers take a glob pattern and read the matching files
in parallel. A downloader can embed metadata in a file name as `<id>@<time>@<name>.<type>`, with
the time in epoch microseconds and the optional name URL-encoded. Any other file uses its UTC
modification time as its arrival time and gets a new id each time it is downloaded.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.storage import files

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_STAMPED_NAME_PATTERN = r"^-?\d+@-?\d+(@|\z)"


@dataclass(frozen=True)
class LandingZone:
    """A folder containing `pages/<list_id>/*`, `quotes/<ticker>.csv` and `factors/*`.

    Reading a missing subfolder raises `FileNotFoundError`.
    """

    spark: SparkSession
    folder: str

    def constituent_pages(self) -> DataFrame:
        """Read the index pages, one row per file."""
        return read_index_pages(self.spark, self.location("pages"))

    def quote_files(self) -> DataFrame:
        """Read the vendor's price files, one row per file."""
        return read_quote_files(self.spark, self.location("quotes"))

    def factor_lines(self) -> DataFrame:
        """Read the factor releases, one row per line."""
        return read_factor_releases(self.spark, self.location("factors"))

    def location(self, subfolder: str) -> str:
        """Return the path of `subfolder`, glob-escaped for Spark readers."""
        files.require_path(self.spark, f"{self.folder}/{subfolder}")
        return files.escape(f"{self.folder}/{subfolder}")


def _read_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return one row per file matching `pattern`, reading matching folders recursively."""
    stem = F.regexp_extract("path", r"([^/]*?)(?:\.[^./]*)?\z", 1)
    name_parts = F.when(stem.rlike(_STAMPED_NAME_PATTERN), F.split(stem, "@", 3))
    micros = F.coalesce(name_parts[1].cast("long"), F.unix_micros("modificationTime"))
    since_epoch = micros * F.expr("INTERVAL '0.000001' SECOND")
    text = F.make_valid_utf8(F.col("content").cast("string"))
    return spark.read.load(pattern, "binaryFile", recursiveFileLookup=True).select(
        F.coalesce(
            name_parts[0].cast("long"), F.xxhash64("path", "modificationTime")
        ).alias("id"),
        (F.expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch).alias("arrived_at"),
        "path",
        F.when(F.isnull(name_parts), stem)
        .otherwise(F.url_decode(F.get(name_parts, 2)))
        .alias("stem"),
        F.ltrim(text, F.lit(_BYTE_ORDER_MARK)).alias("text"),
        "content",
    )


def read_index_pages(spark: SparkSession, pattern: str) -> DataFrame:
    """Read web pages stored as `<list_id>/<any name>` into `constituent_pages` rows."""
    return _read_files(spark, pattern).select(
        F.col("id").alias("page_id"),
        F.element_at(F.split("path", "/"), -2).cast("bigint").alias("list_id"),
        F.col("arrived_at").alias("fetched_at"),
        F.col("text").alias("html"),
    )


def read_quote_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read price files named `<ticker>.csv` into `quote_files` rows."""
    return _read_files(spark, pattern).select(
        F.col("id").alias("file_id"),
        F.col("stem").alias("ticker"),
        F.col("arrived_at").alias("landed_at"),
        F.col("text").alias("body"),
    )


def read_factor_releases(spark: SparkSession, pattern: str) -> DataFrame:
    """Read text files, one per release, into `factor_lines` rows."""
    lines = _read_files(spark, pattern).select("*", F.posexplode(F.split("text", "\n")))
    return lines.select(
        F.col("id").alias("release_id"),
        (F.col("pos") + 1).alias("line_no"),
        F.col("arrived_at").alias("released_at"),
        F.col("col").alias("line_text"),
    )


def read_inherited_zone(spark: SparkSession, root: str, zone_id: int = 0) -> DataFrame:
    """Read a legacy raw zone with one folder per year into `inherited_files` rows."""
    files.require_path(spark, root)
    (qualified_root,) = files.glob(spark, files.escape(root))
    return _read_files(spark, files.escape(root)).select(
        F.lit(zone_id).cast("long").alias("zone_id"),
        F.substr("path", F.lit(len(qualified_root) + 2)).alias("file_path"),
        F.col("arrived_at").alias("modified_at"),
        "content",
    )

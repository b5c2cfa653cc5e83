"""Readers for the raw input tables, each a Parquet file or folder named `<table>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketpanel import schemas
from marketpanel.storage import files


@dataclass(frozen=True)
class Inputs:
    """The input tables in `folder`. Reading a missing table raises `FileNotFoundError`."""

    spark: SparkSession
    folder: str

    def price_bars(self) -> DataFrame:
        """Read raw daily bars, one row per delivery, so a bar may appear more than once."""
        return self._read("price_bars", schemas.DELIVERIES)

    def wide_sheets(self) -> DataFrame:
        """Read wide downloads, one row per download and date with its (measure, ticker) cells."""
        return self._read("wide_sheets", schemas.WIDE_SHEETS)

    def prices_wide(self) -> DataFrame:
        """Read wide watchlist downloads. The schema depends on the tickers, so it is inferred."""
        return self.spark.read.option("mergeSchema", "true").parquet(
            self.location("prices_wide")
        )

    def quote_files(self) -> DataFrame:
        """Read the second vendor's CSV price files, one row per file."""
        return self._read("quote_files", schemas.QUOTE_FILES)

    def constituent_pages(self) -> DataFrame:
        """Read stored web pages that list index constituents, one row per fetch."""
        return self._read("constituent_pages", schemas.CONSTITUENT_PAGES)

    def factor_lines(self) -> DataFrame:
        """Read text releases of the five daily risk factors, one row per line."""
        return self._read("factor_lines", schemas.FACTOR_LINES)

    def zone_files(self) -> DataFrame:
        """Read the listing of files that each upload run found in its two zones."""
        return self._read("zone_files", schemas.ZONE_FILES)

    def upload_logs(self) -> DataFrame:
        """Read the JSON log written by each upload attempt."""
        return self._read("upload_logs", schemas.UPLOAD_LOGS)

    def lake_files(self) -> DataFrame:
        """Read the listing of files actually present in the lake after each upload run."""
        return self._read("lake_files", schemas.LAKE_FILES)

    def inherited_files(self) -> DataFrame:
        """Read the files from legacy raw zones, including their binary content."""
        return self._read("inherited_files", schemas.INHERITED_FILES)

    def location(self, table: str) -> str:
        """Return the path of `table`, glob-escaped for Spark readers."""
        path = f"{self.folder}/{table}.parquet"
        files.require_path(self.spark, path)
        return files.escape(path)

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.location(table))

"""Exactly-once streaming ingestion of landed vendor files."""

from pyspark.sql import DataFrame, SparkSession

from marketpanel.schemas import QUOTE_FILES
from marketpanel.sources.quote_files import (
    load_report,
    parse_quote_files,
    get_rejections,
    valid_lines,
)
from marketpanel.storage.dataset import BY_YEAR
from marketpanel.storage.scratch import cached
from marketpanel.streaming.job import BatchLog, StreamJob


class QuoteFileStream(StreamJob):
    """Appends each file's valid lines (partitioned by year), rejections and load report row.

    `folder` is the unprocessed zone. Rows from overlapping files are all retained; see
    `vendor_bars` for how to deduplicate them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        parsed = parse_quote_files(spark.createDataFrame([], QUOTE_FILES))
        self.bars = BatchLog(
            spark, f"{folder}/vendor_lines", valid_lines(parsed).schema, BY_YEAR
        )
        self.quarantine = BatchLog(
            spark, f"{folder}/rejected_lines", get_rejections(parsed).schema
        )
        self.report = BatchLog(
            spark, f"{folder}/load_report", load_report(parsed).schema
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(parse_quote_files(batch)) as parsed:
            self.bars.add(valid_lines(parsed), batch_id)
            self.quarantine.add(get_rejections(parsed), batch_id)
            self.report.add(load_report(parsed), batch_id)

    def read(self) -> DataFrame:
        return self.report.read()

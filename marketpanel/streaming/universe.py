"""Maintain each index list's current constituents from a stream of page snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketpanel.operators.membership import get_latest_snapshots
from marketpanel.sources.index_pages import (
    PAGE_COLUMNS,
    PAGE_ORDER,
    listed_tickers,
    parse_pages,
)
from marketpanel.storage.dataset import Dataset, by_hash
from marketpanel.storage.scratch import materialize
from marketpanel.streaming.job import StreamJob

_MEMBERS_SCHEMA = "list_id bigint, ticker string, position int, page_id bigint, fetched_at timestamp_ntz"


class UniverseStream(StreamJob):
    """Replaces a list's constituents whenever a newer, non-empty snapshot arrives."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 8):
        super().__init__(spark, folder)
        schema = StructType.fromDDL(_MEMBERS_SCHEMA)
        layout = by_hash("list_id", buckets)
        self.members = Dataset(spark, f"{folder}/members", schema, layout).create()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.members.recover()
        version = F.struct(*PAGE_ORDER)
        current_versions = (
            self.members.read().groupBy("list_id").agg(F.max(version).alias("in_force"))
        )
        incoming = get_latest_snapshots(parse_pages(batch)).join(
            current_versions, "list_id", "left"
        )
        newer_snapshots = materialize(
            incoming.filter(F.isnull("in_force") | (version > F.col("in_force")))
        )
        members = (
            listed_tickers(newer_snapshots)
            .groupBy(*PAGE_COLUMNS, "ticker")
            .agg(F.min("position").alias("position"))
        )
        self.members.replace_keys(newer_snapshots.select("list_id"), members)

    def read(self) -> DataFrame:
        return self.members.read().drop("bucket")

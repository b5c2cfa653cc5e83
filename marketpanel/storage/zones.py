"""Data lake folder layout: `<zone>/<dataset>/year=Y[/month=M]`."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructField, StructType

from marketpanel import schemas
from marketpanel.storage import files
from marketpanel.storage.dataset import BY_MONTH, BY_YEAR, Dataset, save_table
from marketpanel.storage.scratch import scratch_folder

log = logging.getLogger(__name__)

UNPROCESSED = "unprocessed"
PROCESSED = "processed"
_QUARANTINE = "quarantine"

_DATASETS = {
    "prices": (schemas.BARS, BY_MONTH),
    "vendor_prices": (schemas.VENDOR_BARS, BY_MONTH),
    "factors": (schemas.DAILY_FACTORS, BY_MONTH),
    "returns": (schemas.DAILY_RETURNS, BY_MONTH),
    "factor_panel": (schemas.FACTOR_PANEL, BY_YEAR),
}


@dataclass(frozen=True)
class Zone:
    """A data lake zone with one subfolder per dataset, so that scans never mix datasets.

    `further_measures` lists extra numeric bar columns, such as dividends, after the standard six.
    """

    spark: SparkSession
    path: str
    further_measures: tuple[str, ...] = ()

    @classmethod
    def in_scratch(cls, spark: SparkSession, label: str) -> "Zone":
        """Create an empty temporary zone that is deleted when the application exits."""
        return cls(spark, scratch_folder(spark, label))

    def __getitem__(self, name: str) -> Dataset:
        """Return the dataset `name`, whether or not it has been written."""
        schema, layout = _DATASETS[name]
        if "volume" in schema.names:
            insert_at = schema.names.index("volume") + 1
            extra_fields = [
                StructField(measure, DoubleType()) for measure in self.further_measures
            ]
            schema = StructType(
                [*schema[:insert_at], *extra_fields, *schema[insert_at:]]
            )
        return Dataset(self.spark, f"{self.path}/{name}", schema, layout)

    def stored_names(self) -> list[str]:
        """Return the names of the datasets that have been written."""
        return [name for name in _DATASETS if self[name].exists()]

    def other_tables(self) -> list[str]:
        """List unregistered and quarantine tables, skipping names that start with `_` or a dot."""

        def list_names(prefix: str) -> list[str]:
            entries = files.glob(
                self.spark, f"{files.escape(self.path)}/{prefix}[^_.]*"
            )
            return [prefix + entry.rpartition("/")[2] for entry in entries]

        unregistered = [
            name for name in list_names("") if name not in (*_DATASETS, _QUARANTINE)
        ]
        return unregistered + list_names(f"{_QUARANTINE}/")

    def quarantine(self, name: str, rejected: DataFrame) -> None:
        """Write rejected rows to the table `quarantine/<name>` and log the count, if nonzero."""
        folder = f"{self.path}/{_QUARANTINE}"
        if count := save_table(rejected, folder, name).count():
            log.warning("Set %d rows aside in %s/%s", count, folder, name)

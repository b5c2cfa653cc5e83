"""Checkpoint a run's progress under its target path so that it can resume from storage alone.

Each run has a folder `<target>/runs/<number>-<name>` with an empty marker file per finished step
and, once the run is complete, its manifest.
"""

import hashlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketpanel.storage import files
from marketpanel.storage.dataset import Dataset, read_table, save_table

log = logging.getLogger(__name__)


class IncompleteRunError(RuntimeError):
    """The target's latest run has not finished, so its datasets may be inconsistent."""


@dataclass(frozen=True)
class Journal:
    """Tracks the completed steps and manifest of a single run."""

    spark: SparkSession
    path: str

    @classmethod
    def latest(cls, spark: SparkSession, target: str) -> "Journal | None":
        """Return the latest run at `target`, finished or not, or None if there are no runs."""
        run_paths = files.glob(spark, f"{files.escape(target)}/runs/[0-9]*-*")
        return cls(spark, run_paths[-1]) if run_paths else None

    @classmethod
    def resume_or_start(cls, spark: SparkSession, target: str, name: str) -> "Journal":
        """Resume the latest run if it is unfinished and named `name`; otherwise start a new run."""
        run_number = 0
        if latest := cls.latest(spark, target):
            latest_number, _, latest_name = latest.path.rpartition("/")[2].partition(
                "-"
            )
            if latest_name == name and not latest.is_finished():
                return latest
            run_number = int(latest_number)
        journal = cls(spark, f"{target}/runs/{run_number + 1:08d}-{name}")
        files.touch(spark, f"{journal.path}/started")
        return journal

    def once(
        self, step: str, datasets: Sequence[Dataset], action: Callable[[], object]
    ) -> None:
        """Run `action`, unless this run completed `step` and `datasets` have not changed since."""
        step_markers = files.glob(self.spark, f"{files.escape(self.path)}/{step}-*")
        if step_markers and files.exists(self.spark, self._marker(step, datasets)):
            log.info("Skipping %s, which is already done", step)
            return
        log.info("Running %s", step)
        action()
        files.touch(self.spark, self._marker(step, datasets))

    def finish(self, manifest: DataFrame) -> DataFrame:
        """Write the manifest, mark the run as complete and return the saved manifest."""
        saved_manifest = save_table(manifest, self.path, "manifest")
        files.touch(self.spark, f"{self.path}/manifest/_SUCCESS")
        return saved_manifest

    def is_finished(self) -> bool:
        """Return whether the manifest has been fully written."""
        return files.exists(self.spark, f"{self.path}/manifest/_SUCCESS")

    def _marker(self, step: str, datasets: Sequence[Dataset]) -> str:
        return f"{self.path}/{step}-{fingerprint(*(dataset.version() for dataset in datasets))}"


def fingerprint(*values: object) -> str:
    """Return a short, filename-safe hash of `values`."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:16]


def read_manifest(spark: SparkSession, target: str) -> DataFrame:
    """Read the latest run's manifest. Raises `IncompleteRunError` if it is missing or partial."""
    latest = Journal.latest(spark, target)
    if latest is None or not latest.is_finished():
        raise IncompleteRunError(f"No finished run describes {target}")
    return read_table(spark, latest.path, "manifest")

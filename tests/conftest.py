"""Shared fixtures for the Spark session and input tables."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from marketpanel.operators.ordered_groups import MAX_GROUP_ROWS_SETTING
from marketpanel.session import build_session, configured
from marketpanel.storage.zones import Zone
from tests.awkward_inputs import write_edge_case_inputs
from tests.support import sample_data_dir


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session in a time zone with DST. Results must not depend on the time zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.default.parallelism": "4",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.execution.arrow.pyspark.enabled": "true",
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest sample dataset."""
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def market_dir() -> str:
    """Return the path to a sample dataset with enough tickers for cross-sectional statistics."""
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small synthetic edge-case tables and return their folder."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_inputs(folder)
    return str(folder)


@pytest.fixture
def zone(spark: SparkSession, tmp_path) -> Zone:
    return Zone(spark, str(tmp_path / "zone"))


@pytest.fixture
def tiny_tasks(spark: SparkSession) -> Iterator[None]:
    """Treat every group of more than one row as too large for a task."""
    with configured(spark, {MAX_GROUP_ROWS_SETTING: "1"}):
        yield


@pytest.fixture
def no_automatic_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so that joins are planned as for large tables."""
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield

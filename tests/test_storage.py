"""Tests for partition writes, overwrites and recovery, and for scratch directory placement."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from marketpanel.schemas import DELIVERIES
from marketpanel.session import configured
from marketpanel.storage.dataset import Dataset
from marketpanel.storage.scratch import CHECKPOINT_SETTING, scratch_folder
from marketpanel.storage.zones import Zone
from tests.support import (
    list_parquet_files,
    make_delivery,
    make_dataframe,
    collect_sorted_rows,
)

DECEMBER, JANUARY = (2023, 12), (2024, 1)


@pytest.fixture
def prices(spark, tmp_path) -> Dataset:
    dataset = Zone(spark, str(tmp_path / "a zone"))["prices"]
    bars = [
        make_delivery("A", "2023-12-29", 1.0),
        make_delivery("A", "2024-01-02", 2.0),
    ]
    dataset.write(make_dataframe(spark, bars))
    return dataset


def closes(dataset: Dataset) -> list[tuple]:
    return collect_sorted_rows(dataset.read(), "year", "month", "close")


def test_write_creates_only_non_empty_partitions(prices):
    assert prices.partitions() == {DECEMBER, JANUARY}
    assert len(list_parquet_files(prices.path)) == 2


def test_write_overwrites_only_affected_partitions(spark, prices):
    december_files = list_parquet_files(f"{prices.path}/year=2023")
    version = prices.version()
    prices.write(make_dataframe(spark, [make_delivery("B", "2024-01-03", 3.0)]))
    assert closes(prices) == [(*DECEMBER, 1), (*JANUARY, 3)]
    assert list_parquet_files(f"{prices.path}/year=2023") == december_files
    assert prices.version() != version


def test_read_partitions_scans_only_requested_partitions(prices):
    (input_file,) = prices.read_partitions([JANUARY, (2024, 12)]).inputFiles()
    assert "year=2024/month=1/" in input_file
    assert prices.read_partitions([(1999, 1)]).isEmpty()
    assert prices.read_partitions([]).columns == prices.read().columns


def test_read_distinguishes_empty_from_missing_dataset(spark, zone):
    with pytest.raises(FileNotFoundError):
        zone["prices"].read()
    zone["prices"].write(make_dataframe(spark, []))
    assert zone["prices"].read().isEmpty()
    assert zone.stored_names() == ["prices"]


def test_write_rejects_missing_columns(spark, zone):
    with pytest.raises(AnalysisException, match="return_1"):
        zone["returns"].write(make_dataframe(spark, []))


def test_write_accepts_extra_measures_only_if_declared(spark, zone):
    df = make_dataframe(spark, [make_delivery("A", "2024-01-02", 1.0)]).withColumn(
        "dividends", F.lit(0.5)
    )
    with pytest.raises(ValueError, match="dividends"):
        zone["prices"].write(df)
    prices = replace(zone, further_measures=("dividends",))["prices"]
    prices.write(df)
    assert collect_sorted_rows(prices.read(), "close", "dividends") == [(1, 0.5)]


def test_copy_propagates_emptied_partitions(spark, prices, zone):
    zone["prices"].copy_from(prices)
    prices.replace([JANUARY], make_dataframe(spark, []))
    zone["prices"].copy_from(prices)
    assert closes(zone["prices"]) == closes(prices) == [(*DECEMBER, 1)]


def test_copy_preserves_columns_not_in_schema(spark, zone, tmp_path):
    source = Zone(spark, str(tmp_path / "source"))["prices"]
    replace(source, schema=DELIVERIES).write(
        make_dataframe(spark, [make_delivery("A", "2024-01-02", 1.0, 7)])
    )
    zone["prices"].copy_from(source)
    assert collect_sorted_rows(
        spark.read.parquet(zone["prices"].path), "fetch_id", "month"
    ) == [(7, 1)]


def test_rewrite_cleans_up_staging_files(prices):
    prices.rewrite(
        [JANUARY], prices.read_partitions([JANUARY]).withColumn("close", F.lit(5.0))
    )
    assert closes(prices) == [(*DECEMBER, 1), (*JANUARY, 5)]
    assert len(list_parquet_files(prices.path)) == 2


def test_interrupted_rewrite_recovers_without_data_loss(spark, prices, monkeypatch):
    def delete_old_files_then_fail(*_):
        for file in Path(prices.path, "year=2024/month=1").iterdir():
            file.unlink()
        raise ConnectionError

    doubled = prices.read_partitions([JANUARY]).withColumn("close", F.col("close") * 2)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Dataset, "write", delete_old_files_then_fail)
        prices.rewrite([JANUARY], doubled)
    assert closes(prices) == [(*DECEMBER, 1)]

    prices.recover()
    assert closes(prices) == [(*DECEMBER, 1), (*JANUARY, 4)]

    prices.write(make_dataframe(spark, [make_delivery("A", "2024-01-02", 9.0)]))
    prices.recover()
    assert closes(prices) == [(*DECEMBER, 1), (*JANUARY, 9)]


def test_recover_clears_partitions_emptied_by_rewrite(spark, prices, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Dataset, "write", None)
        prices.rewrite([DECEMBER, JANUARY], prices.read_partitions([DECEMBER]))
    prices.recover()
    assert closes(prices) == [(*DECEMBER, 1)]


def test_scratch_folders_are_created_under_checkpoint_dir(spark, tmp_path):
    with (
        configured(
            spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
        ),
        configured(spark, {CHECKPOINT_SETTING: str(tmp_path)}),
    ):
        folders = {scratch_folder(spark, "work") for _ in range(2)}
    assert folders == {str(folder) for folder in tmp_path.glob("work-*")}
    assert len(folders) == 2


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(spark, "work")

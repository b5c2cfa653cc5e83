"""File delivery, compaction, migration and verification. The corrupt files are synthetic."""

import hashlib
import math

import pandas as pd
import pytest
from pyspark.errors import PythonException

from marketpanel import cli, schemas
from marketpanel.plans import uploads
from marketpanel.plans.compaction import compact
from marketpanel.plans.file_delivery import deliver_files
from marketpanel.plans.migration import migrate
from marketpanel.storage.dataset import BY_MONTH, Dataset, read_table
from tests.support import (
    list_parquet_files,
    day,
    make_delivery,
    make_dataframe,
    parse_timestamp,
    collect_sorted_rows,
)

CONTENTS = {
    "2024/prices.parquet": b"PAR1 cut off",
    "2024/deep/er/a b:é%20.gz": b"not compressed",
    "2024/.prices.parquet.crc": b"\0",
    "_private/empty": b"",
}


@pytest.fixture
def raw_zone(tmp_path):
    for name, content in CONTENTS.items():
        (tmp_path / "zone" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "zone" / name).write_bytes(content)
    return tmp_path / "zone"


def test_delivery_copies_all_files_unchanged_and_overwrites_existing(
    spark, raw_zone, tmp_path
):
    target_dir = tmp_path / "lake/data/unprocessed"
    (target_dir / "2024").mkdir(parents=True)
    (target_dir / "2024/prices.parquet").write_text("A longer file of an earlier run")
    assert (
        cli.main(
            ["deliver", "--zone", str(raw_zone), "--target", str(tmp_path / "lake")]
        )
        == 0
    )
    assert {name: (target_dir / name).read_bytes() for name in CONTENTS} == CONTENTS
    manifest = read_table(
        spark, f"{tmp_path}/lake/deliveries/unprocessed", "delivered_files"
    )
    assert collect_sorted_rows(manifest) == sorted(
        (
            name,
            f"data/unprocessed/{name}",
            len(content),
            hashlib.sha256(content).hexdigest(),
        )
        for name, content in CONTENTS.items()
    )


def test_failed_delivery_writes_no_manifest(spark, raw_zone, tmp_path):
    (tmp_path / "lake").write_text("A file is in the way of the lake")
    zones = [(str(raw_zone), "processed", str(tmp_path / "lake"))]
    zones = make_dataframe(
        spark, zones, "folder string, zone_name string, target string"
    )
    with pytest.raises(PythonException):
        deliver_files(zones, str(tmp_path / "audit"))
    assert not list_parquet_files(tmp_path / "audit")


def test_reconciles_lake_directory_with_manifest(spark, raw_zone):
    first, second, third, fourth = (f"./{name}" for name in CONTENTS)
    future = parse_timestamp("2999-01-01")
    past = parse_timestamp("2000-01-01")
    rows = [
        (1, first, 12, future),
        (1, second, 1, future),
        (1, third, None, past),
        (1, "x", 1, future),
    ]
    manifest = make_dataframe(spark, rows, schemas.ZONE_FILES).withColumnRenamed(
        "modified_at", "saved_at"
    )
    listing = uploads.list_lakes(
        make_dataframe(spark, [(1, str(raw_zone))], "run_id long, folder string")
    )
    discrepancies = dict(
        collect_sorted_rows(
            uploads.find_lake_discrepancies(manifest, listing), "file_path", "problem"
        )
    )
    assert discrepancies == {
        second: "changed",
        third: "changed",
        fourth: "unexpected",
        "x": "missing",
    }


def test_compaction_preserves_all_rows_after_interruption(spark, tmp_path, monkeypatch):
    dataset = Dataset(spark, str(tmp_path), schemas.DELIVERIES, BY_MONTH)
    dataset.append(make_dataframe(spark, [make_delivery("A", "2023-12-29", 1.0)]))
    december_files = list_parquet_files(tmp_path)
    for _ in range(3):
        dataset.append(
            make_dataframe(
                spark, [make_delivery(None, "2024-01-02", math.inf, fetch_id=7)]
            )
        )
    rows = collect_sorted_rows(dataset.read())

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Dataset, "write", None)
        compact(spark, dataset.path)
    next(tmp_path.glob("year=2024/*/*.parquet")).unlink()
    assert cli.main(["compact", "--dataset", dataset.path]) == 0
    assert collect_sorted_rows(dataset.read()) == rows

    compacted_files = list_parquet_files(tmp_path)
    report = collect_sorted_rows(
        compact(spark, dataset.path), "year", "files_before", "files_after"
    )
    assert report == [(2023, 1, 1), (2024, 1, 1)]
    assert december_files <= compacted_files == list_parquet_files(tmp_path)


def make_parquet_bytes(dates: list[str | None], columns: dict) -> bytes:
    return pd.DataFrame(columns, pd.DatetimeIndex(dates, name="Date")).to_parquet()


def test_migration_keeps_entire_latest_bar_and_extra_measures(spark, zone):
    older = {
        ("Close", "A"): [1.0, 2.0],
        ("Open", "A"): [1.0, 2.0],
        ("Close", "B"): [1.0, 2.0],
    }
    newer = {
        ("Close", "A"): [9.0, 3.0, 7.0],
        ("Volume", "A"): [1, 2**62 + 1, 1],
        ("Close", "B"): [9.0, math.inf, 7.0],
        ("Div. Yield", "O'X"): [9.0, 0.5, 7.0],
        ("Year", "O'X"): [9.0, None, 7.0],
    }
    monday = "2024-01-01"
    tuesday = "2024-01-02"
    noon = parse_timestamp("2024-02-01 12:00")
    legacy_files = [
        (
            1,
            "2024/prices_2024_1.parquet",
            noon,
            make_parquet_bytes([monday, tuesday], older),
        ),
        (
            2,
            "2024/prices_2024_1.parquet",
            noon,
            make_parquet_bytes([tuesday, tuesday, None], newer),
        ),
        (
            3,
            "2024/five-factors_1.parquet",
            noon,
            make_parquet_bytes([tuesday], {"Mkt-RF": [0.01]}),
        ),
        (3, "2024/prices_2024_2.parquet", noon, b"PAR1 cut off"),
        (3, "2024/prices_2024_3.parquet", noon, None),
        (
            3,
            "2024/old/prices_2024_1.parquet",
            noon,
            make_parquet_bytes([monday, tuesday], older),
        ),
    ]
    panel = migrate(
        make_dataframe(spark, legacy_files * 2, schemas.INHERITED_FILES), zone
    ).read()
    columns = ["ticker", "date", "open", "volume", "`div._yield`", "return_1", "mkt_rf"]
    assert collect_sorted_rows(panel, *columns) == [
        ("A", day(monday), 1.0, None, None, None, None),
        ("A", day(tuesday), None, 2**62 + 1, None, 2.0, 0.01),
        ("B", day(monday), None, None, None, None, None),
        ("O'X", day(tuesday), None, None, 0.5, None, 0.01),
    ]
    assert "year_measure" in zone["prices"].with_stored_columns().schema.names
    quarantined = read_table(spark, f"{zone.path}/quarantine", "inherited_files")
    assert collect_sorted_rows(quarantined, "zone_id", "file_path") == [
        row[:2] for row in legacy_files[3:5]
    ]

    factors_only = make_dataframe(spark, legacy_files[2:3], schemas.INHERITED_FILES)
    with pytest.raises(FileNotFoundError):
        migrate(factors_only, zone)

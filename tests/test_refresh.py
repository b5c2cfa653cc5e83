"""Test the daily refresh and its stages: outputs, reporting, validation and restarts."""

from dataclasses import replace
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from marketpanel import cli, schemas
from marketpanel.plans import ingest, queries, transform
from marketpanel.plans.journal import IncompleteRunError, read_manifest
from marketpanel.plans.publish import summarize_manifest, verify_lake
from marketpanel.plans.refresh import DailyRefresh
from marketpanel.quality.feed import validate_bars
from marketpanel.sources.inputs import Inputs
from marketpanel.storage.dataset import read_table
from marketpanel.storage.zones import PROCESSED, UNPROCESSED
from marketpanel.streaming.quote_files import QuoteFileStream
from tests.support import (
    make_arrow_table,
    list_parquet_files,
    day,
    make_delivery,
    make_dataframe,
    make_constituent_page,
    parse_timestamp,
    run_reference_sql,
    collect_sorted_rows,
    write_inputs,
)

NOON = parse_timestamp("2024-02-01 12:00")
PUBLISHED_ROWS = [
    ("processed", "factor_panel", 2023, 0, 1),
    ("processed", "factor_panel", 2024, 0, 1),
    ("processed", "prices", 2023, 12, 1),
    ("processed", "prices", 2024, 1, 1),
    ("processed", "returns", 2023, 12, 1),
    ("processed", "returns", 2024, 1, 1),
    ("unprocessed", "factors", 2024, 1, 1),
    ("unprocessed", "prices", 2023, 12, 1),
    ("unprocessed", "prices", 2024, 1, 2),
]


@pytest.fixture
def refresh(spark, tmp_path) -> DailyRefresh:
    bars = [
        make_delivery("A", "2023-12-29", 100.0),
        make_delivery("A", "2024-01-02"),
        make_delivery("A", "2024-01-03", 150.0),
        make_delivery("A", "2024-01-04", 160.0),
        make_delivery("UNLISTED", "2024-01-03", 1.0),
        make_delivery(None, "2024-01-03", 1.0),
    ]
    pages = [(1, 1, NOON, make_constituent_page("A", "A")), (2, 1, NOON, "Not found")]
    lines = [(1, 1, NOON, "20240103,1.50,0,0,0,0,0"), (1, 2, NOON, "20240104,n/a")]
    write_inputs(tmp_path, price_bars=bars, constituent_pages=pages, factor_lines=lines)
    return DailyRefresh.below(
        str(tmp_path), Inputs(spark, str(tmp_path)), day("2024-01-04")
    )


def collect_manifest_summary(manifest) -> list[tuple]:
    return collect_sorted_rows(
        summarize_manifest(manifest), "zone", "dataset", "year", "month", "row_count"
    )


def make_failing_callback(fail_after: tuple[str, str]):
    def on_progress(*dataset_key: str) -> None:
        if dataset_key == fail_after:
            raise ConnectionError

    return on_progress


def test_refresh_is_idempotent(spark, refresh):
    published_datasets = []
    assert (
        collect_manifest_summary(
            refresh.run(lambda *dataset_key: published_datasets.append(dataset_key))
        )
        == PUBLISHED_ROWS
    )
    assert [zone for zone, _ in published_datasets] == ["processed"] * 3 + [
        "unprocessed"
    ] * 3
    assert ("unprocessed", "quarantine/factor_lines") in published_datasets

    first_run_files = list_parquet_files(refresh.processed.path)
    assert collect_manifest_summary(refresh.run()) == PUBLISHED_ROWS
    assert list_parquet_files(refresh.processed.path).isdisjoint(first_run_files)

    panel = refresh.published(PROCESSED)["factor_panel"].read()
    assert collect_sorted_rows(panel, "close", "return_1", "mkt_rf") == [
        (100, None, None),
        (150, 0.5, 0.015),
    ]
    manifest_sizes = dict(
        collect_sorted_rows(read_manifest(spark, refresh.target), "path", "size_bytes")
    )
    published_files = Path(refresh.target).glob("*processed/**/*.parquet")
    assert manifest_sizes == {
        f"file:{path}": path.stat().st_size for path in published_files
    }


def test_restart_rewrites_only_missing_or_corrupt_outputs(spark, refresh, tmp_path):
    with pytest.raises(ConnectionError):
        refresh.run(make_failing_callback(("processed", "returns")))
    with pytest.raises(IncompleteRunError):
        read_manifest(spark, refresh.target)

    completed_dirs = ["unprocessed", "processed", "lake/processed/prices"]
    files_before = [
        list_parquet_files(tmp_path / directory) for directory in completed_dirs
    ]
    next(tmp_path.glob("lake/processed/returns/**/*.parquet")).unlink()

    restarted = DailyRefresh.below(str(tmp_path), refresh.inputs, refresh.run_date)
    assert collect_manifest_summary(restarted.run()) == PUBLISHED_ROWS
    assert [
        list_parquet_files(tmp_path / directory) for directory in completed_dirs
    ] == files_before
    assert verify_lake(spark, refresh.target).isEmpty()

    published_file = next(tmp_path.glob("lake/unprocessed/factors/**/*.parquet"))
    published_file.rename(published_file.with_name("stray.parquet"))
    assert collect_sorted_rows(verify_lake(spark, refresh.target), "problem") == [
        ("missing",),
        ("unexpected",),
    ]
    assert cli.main(["verify", "--target", refresh.target]) == 1


def read_published_closes(refresh: DailyRefresh) -> list[list[tuple]]:
    processed_keys = [
        (PROCESSED, name) for name in ("prices", "returns", "factor_panel")
    ]
    datasets = [
        refresh.published(zone)[name]
        for zone, name in [(UNPROCESSED, "prices"), *processed_keys]
    ]
    return [
        collect_sorted_rows(dataset.read().dropna(subset="close"), "close")
        for dataset in datasets
    ]


def test_refresh_removes_former_members_and_out_of_range_dates(refresh, tmp_path):
    closes = {"2024-01-02": 100.0, "2024-01-25": 200.0, "2024-02-01": 202.0}
    bars = [make_delivery("A", *bar) for bar in closes.items()] + [
        make_delivery("OLD", "2023-06-01", 5.0)
    ]
    pages = [
        (1, 1, NOON, make_constituent_page("A", "OLD")),
        (2, 1, NOON, make_constituent_page("A")),
    ]
    refresh = replace(refresh, run_date=day("2024-03-01"))
    write_inputs(tmp_path, price_bars=bars, constituent_pages=pages[:1])
    refresh.run()

    write_inputs(tmp_path, constituent_pages=pages)
    replace(refresh, run_date=day("2024-01-10")).run()
    assert read_published_closes(refresh) == [[(100,)]] * 4
    replace(refresh, start=day("2024-02-01")).run()
    assert read_published_closes(refresh) == [[(202,)]] * 4


def test_restart_reprocesses_corrected_input(refresh, tmp_path):
    with pytest.raises(ConnectionError):
        refresh.run(make_failing_callback(("processed", "returns")))
    write_inputs(tmp_path, price_bars=[make_delivery("A", "2023-12-29", 10.0)])
    refresh.run()
    assert read_published_closes(refresh) == [[(10,)]] * 4


def test_publish_includes_streamed_tables_and_rejects_non_table_files(
    spark, refresh, tmp_path
):
    batch_df = make_dataframe(
        spark, [(1, "A", NOON, "Date,Close\n2022-01-03,7")], schemas.QUOTE_FILES
    )
    QuoteFileStream(spark, refresh.unprocessed.path).process(batch_df, 0)
    manifest_rows = collect_sorted_rows(refresh.run(), "dataset", "year", "row_count")
    assert {("vendor_lines", 2022, 1), ("load_report", None, 1)} <= set(manifest_rows)
    published_df = read_table(
        spark, refresh.published(UNPROCESSED).path, "vendor_lines"
    )
    assert collect_sorted_rows(published_df, "close", "year", "batch") == [(7, 2022, 0)]

    (tmp_path / "unprocessed/notes.txt").write_text("No table")
    with pytest.raises(Py4JJavaError, match="notes.txt"):
        refresh.load()


def test_cli_refresh_processes_landed_files_end_to_end(spark, refresh, tmp_path):
    for name, text in {
        "pages/1/today.html": make_constituent_page("A"),
        "quotes/A.csv": "Date,Close\n2024-01-03,150\noops",
        "quotes/7@0@A.csv": "Date,Close\n2023-12-29,100\n2024-01-03,1",
        "quotes/UNLISTED.csv": "Date,Close\n2024-01-03,1",
        "factors/daily.txt": "20240103,1.50,0,0,0,0,0",
    }.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    zone_args = [
        "--unprocessed",
        refresh.unprocessed.path,
        "--processed",
        refresh.processed.path,
    ]
    path_args = [
        "--landed",
        "--inputs",
        str(tmp_path),
        *zone_args,
        "--target",
        refresh.target,
    ]
    assert cli.main(["refresh", *path_args, "--run-date", "2024-01-04"]) == 0
    panel = refresh.published(PROCESSED)["factor_panel"].read()
    assert collect_sorted_rows(panel, "close", "return_1", "mkt_rf") == [
        (100, None, None),
        (150, 0.5, 0.015),
    ]
    quarantined_df = read_table(
        spark, f"{refresh.unprocessed.path}/quarantine", "quote_lines"
    )
    assert collect_sorted_rows(quarantined_df, "line_text", "reason") == [
        ("oops", "wrong_field_count")
    ]


def test_stages_run_separately_and_publish_errors_propagate(spark, refresh, tmp_path):
    def run_stage(stage: str) -> int:
        zone_args = [
            "--unprocessed",
            refresh.unprocessed.path,
            "--processed",
            refresh.processed.path,
        ]
        option_args = ["--run-date", "2024-01-04", "--rescale-factors", "--only", stage]
        path_args = ["--inputs", str(tmp_path), *zone_args, "--target", refresh.target]
        return cli.main(["refresh", *path_args, *option_args])

    for downstream_stage in ("transform", "load"):
        with pytest.raises(FileNotFoundError):
            run_stage(downstream_stage)
    assert [run_stage(stage) for stage in ("extract", "transform", "transform")] == [
        0,
        0,
        0,
    ]
    assert collect_sorted_rows(refresh.processed["factor_panel"].read(), "mkt_rf") == [
        (None,),
        (0.00015,),
    ]
    assert collect_sorted_rows(refresh.unprocessed["factors"].read(), "mkt_rf") == [
        (0.015,)
    ]
    quarantined_df = read_table(
        spark, f"{refresh.unprocessed.path}/quarantine", "factor_lines"
    )
    assert collect_sorted_rows(quarantined_df, "release_id", "line_no") == [(1, 2)]

    (tmp_path / "lake").mkdir()
    (tmp_path / "lake/processed").write_text("A file is in the way of the zone")
    with pytest.raises(Py4JJavaError):
        run_stage("load")
    assert not (tmp_path / "lake/unprocessed").exists()
    with pytest.raises(IncompleteRunError):
        read_manifest(spark, refresh.target)


def test_empty_universe_aborts_refresh(refresh, tmp_path):
    error_page = make_arrow_table(
        [(1, 1, NOON, "Not found")], schemas.CONSTITUENT_PAGES
    )
    pq.write_table(error_page, tmp_path / "constituent_pages.parquet")
    with pytest.raises(ingest.EmptyUniverseError):
        refresh.run()
    assert not list_parquet_files(tmp_path)


def test_pages_without_tickers_and_rows_with_null_keys_are_reported(
    spark, refresh, zone, caplog
):
    ingest.ingest_universe(refresh.inputs.constituent_pages(), zone)
    quarantined_df = read_table(
        spark, f"{zone.path}/quarantine", "pages_without_tickers"
    )
    assert collect_sorted_rows(quarantined_df, "page_id") == [(2,)]

    transform.build_returns_from_deliveries(refresh.inputs.price_bars(), zone)
    assert "1 delivered rows lack a ticker or a date" in caplog.text


def test_validation_accepts_or_quarantines_every_bar(spark, refresh, zone):
    deliveries = refresh.inputs.price_bars()
    quarantined_df = validate_bars(deliveries, zone.path)
    assert collect_sorted_rows(quarantined_df, "reasons") == [("empty",), ("null_key",)]
    accepted_df = read_table(spark, zone.path, "accepted")
    assert collect_sorted_rows(
        accepted_df.union(quarantined_df.drop("reasons"))
    ) == collect_sorted_rows(deliveries)


def test_panel_requires_both_inputs_and_unique_factor_dates(spark, zone):
    def build_panel() -> None:
        transform.build_factor_panel(zone["returns"], zone["factors"], zone)

    with pytest.raises(FileNotFoundError, match="returns"):
        build_panel()
    zone["returns"].create()
    with pytest.raises(FileNotFoundError, match="factors"):
        build_panel()
    duplicate_rows = [(day("2024-01-02"), *[0.0] * 5)] * 2
    zone["factors"].write(make_dataframe(spark, duplicate_rows, schemas.DAILY_FACTORS))
    with pytest.raises(ValueError, match="2 rows for 2024-01-02"):
        build_panel()


def test_migrates_legacy_zone_of_wide_pandas_files(zone, tmp_path):
    (tmp_path / "2024").mkdir()
    columns = pd.MultiIndex.from_product([["Close", "Volume"], ["A", "BRK.B"]])
    for month, row in [
        (1, [10.0, None, 5, None]),
        (2, [20.0, 1.0, 5, 7]),
        (10, [30.0, 3.0, 5, 7]),
    ]:
        dates = pd.DatetimeIndex([f"2024-{month}-01"], name="Date")
        wide_prices = pd.DataFrame([row], dates, columns).apply(pd.to_numeric)
        wide_prices.to_parquet(tmp_path / f"2024/prices_2024_{month}.parquet")
    factors = pd.DataFrame(0.015, dates, ["Mkt-RF", "SMB", "HML", "RMW", "CMA"])
    factors.to_parquet(tmp_path / "2024/five-factors_2024_10.parquet")

    cli.main(["migrate", "--inherited", str(tmp_path), "--processed", zone.path])
    panel = zone["factor_panel"].read()
    assert collect_sorted_rows(
        panel, "ticker", "date", "volume", "return_1", "mkt_rf"
    ) == [
        ("A", day("2024-01-01"), 5, None, None),
        ("A", day("2024-02-01"), 5, 1.0, None),
        ("A", day("2024-10-01"), 5, 0.5, 0.015),
        ("BRK.B", day("2024-02-01"), 7, None, None),
        ("BRK.B", day("2024-10-01"), 7, 2.0, 0.015),
    ]


def test_published_row_counts_match_reference(spark, awkward_dir):
    actual = queries.publish_zones(spark, awkward_dir).toPandas()
    expected = run_reference_sql(awkward_dir, "published_months")
    assert len(actual.merge(expected)) == len(actual) == len(expected)
    assert (actual[["file_count", "size_bytes"]] > 0).all(axis=None)


def test_month_with_only_empty_bars_is_removed_downstream(spark, refresh):
    refresh.unprocessed["factors"].create()
    for december_close in (100.0, None):
        bars = [
            make_delivery("A", "2023-12-29", december_close),
            make_delivery("A", "2024-01-03", 150.0),
        ]
        refresh.unprocessed["prices"].write(make_dataframe(spark, bars))
        refresh.transform()
    for name in ("prices", "returns", "factor_panel"):
        assert collect_sorted_rows(refresh.processed[name].read(), "close") == [(150,)]

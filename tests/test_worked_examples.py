"""Tests for reshaping, history, audit and quality queries on small inputs with hand-computed results."""

import json
import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketpanel import catalog
from marketpanel.operators.queries import watch_list_matrix
from tests.support import (
    approx_rows,
    day,
    make_delivery,
    history,
    make_constituent_page,
    parse_timestamp,
    collect_sorted_rows,
    business_days,
    write_inputs,
)

DAYS = business_days("2024-01-01", 70)
MON, TUE, WED, THU, FRI = DAYS[:5]
JAN, FEB, MAR, APR = (parse_timestamp(f"2024-0{month}-01") for month in range(1, 5))
PRICES_PATH = "./data/processed/2024/prices_2024_1.parquet"
FACTORS_PATH = "./data/unprocessed/2023/five-factors_2023_12.parquet"


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, columns: str = "", **tables) -> list[tuple]:
        result = catalog.queries()[name](spark, write_inputs(tmp_path, **tables))
        return collect_sorted_rows(result, *columns.split())

    return run_query


@pytest.fixture
def watch_list(tmp_path) -> str:
    wide_prices = {
        "fetch_id": [5, 5],
        "date": [JAN, FEB],
        "fetched_at": [MAR] * 2,
        "close__w": [2.0, 3.0],
    }
    pq.write_table(pa.table(wide_prices), tmp_path / "prices_wide.parquet")
    return str(tmp_path)


def make_upload_log(*paths: str) -> str:
    return json.dumps({"uploaded": paths})


def test_manifest_uses_latest_valid_upload_log(run):
    logs = [
        (9, 1, JAN, make_upload_log("older")),
        (2, 1, FEB, make_upload_log("same second")),
        (3, 1, FEB, make_upload_log(FACTORS_PATH, PRICES_PATH, FACTORS_PATH)),
        (4, 1, MAR, f'{make_upload_log("junk")}, "end of log"] junk'),
        (5, 2, JAN, '{"uploaded":["\\u0061"],"n":1,"n":2}'),
        (6, 3, JAN, make_upload_log("withdrawn")),
        (7, 3, FEB, make_upload_log()),
    ]
    assert run(
        "publish_manifest", upload_logs=logs, zone_files=[(1, PRICES_PATH, 10, JAN)] * 2
    ) == [
        (1, PRICES_PATH, "processed", 1, 2, True, 10),
        (1, FACTORS_PATH, "unprocessed", 2, 1, False, None),
        (2, "a", "processed", 1, 1, False, None),
    ]


def test_resume_skips_files_in_any_valid_log_of_same_run(run):
    listing = [
        (run_id, path, 1, JAN)
        for run_id in (1, 2, 2)
        for path in (FACTORS_PATH, PRICES_PATH, "./data/x")
    ]
    logs = [
        (1, 1, JAN, make_upload_log(PRICES_PATH)),
        (2, 1, FEB, make_upload_log()),
        (3, 2, JAN, make_upload_log(PRICES_PATH)[:-1]),
    ]
    assert run("publish_resume", upload_logs=logs, zone_files=listing) == [
        (1, FACTORS_PATH, "unprocessed", FACTORS_PATH[2:], 1, 1),
        (2, PRICES_PATH, "processed", PRICES_PATH[2:], 1, 1),
        (2, FACTORS_PATH, "unprocessed", FACTORS_PATH[2:], 1, 2),
    ]


def test_inventory_parses_zone_dataset_and_year_from_paths(run):
    sizes = {
        PRICES_PATH: 10,
        PRICES_PATH.replace("2024", "2022"): 0,
        FACTORS_PATH: None,
        f"{PRICES_PATH}.tmp": 1,
    }
    listing = [(1, path, size, JAN) for path, size in sizes.items()] * 2
    assert run("zone_inventory", zone_files=listing) == [
        (1, "processed", "prices", 2, 10, 1, 2022, 2024),
        (1, "unprocessed", "five-factors", 1, 0, 1, 2023, 2023),
    ]


def test_returns_join_to_every_delivery_of_current_bars(run):
    bars = history("A", [10, math.nan, 30])
    bars += [
        make_delivery("A", TUE, 15, fetch_id=2),
        make_delivery("A", WED, fetch_id=2),
    ]
    assert run(
        "join_returns_prices", "date fetch_id close return_1", price_bars=bars
    ) == [
        (MON, 1, 10, None),
        (TUE, 1, None, 0.5),
        (TUE, 2, 15, 0.5),
    ]


def test_union_batches_aligns_columns_by_name(run, watch_list):
    bars = [make_delivery(None, MON, math.inf)] * 2
    files = [(7, "F", JAN, "Close,Date\n4,20240101")]
    columns = "source ticker close fetch_id file_id"
    assert run("union_batches", columns, price_bars=bars, quote_files=files) == [
        *[("bars", None, None, 1, None)] * 2,
        ("files", "F", 4, None, 7),
        ("wide", "W", 2, 5, None),
        ("wide", "W", 3, 5, None),
    ]


def test_watch_list_accepts_lowercase_tickers(spark, watch_list):
    assert collect_sorted_rows(
        watch_list_matrix(spark, watch_list, ["w"]), "return_1__w"
    ) == [(None,), (0.5,)]


def test_distinct_periods_counts_all_rows_with_non_null_date(run):
    bars = [
        make_delivery("A", MON),
        make_delivery("a", MON),
        make_delivery(None, FRI, fetched_at=APR),
    ]
    bars += [make_delivery("A", None), make_delivery("A", "2023-02-28", fetched_at=JAN)]
    assert run("distinct_periods", price_bars=bars) == [
        (2023, 2, 1, 1, 1, day("2023-02-28"), day("2023-02-28"), JAN),
        (2024, 1, 3, 2, 2, MON, FRI, parse_timestamp("2024-06-01")),
    ]


def test_pct_change_and_forward_fill_skip_null_closes_but_not_zeros(run):
    bars = history("A", [None, 4, None, 0, 2, -1, 6])
    changes = [
        row[1:] for row in run("pct_change", "date change_1 change_5", price_bars=bars)
    ]
    assert changes == [*zip([None, None, 0, -1, None, -1.5], [None] * 6), (-7, 0.5)]
    filled_rows = run("forward_fill_close", "date filled_close filled_from")
    assert filled_rows[:4] == [
        (MON, None, None),
        (TUE, 4, TUE),
        (WED, 4, TUE),
        (THU, 0, THU),
    ]


def test_long_to_wide_aligns_constituents_in_code_point_order(run):
    pages = [
        (1, 1, JAN, make_constituent_page("a", "B", "NONE", "B")),
        (2, 1, FEB, "Not found"),
    ]
    bars = history("a", [1, 2]) + history("B", [3]) + history("UNLISTED", [4, 5, 6])
    assert run(
        "long_to_wide", "date tickers close", price_bars=bars, constituent_pages=pages
    ) == [
        (MON, ["B", "NONE", "a"], [3, None, 1]),
        (TUE, ["B", "NONE", "a"], [None, None, 2]),
    ]


def test_revision_history_creates_version_when_values_change(run):
    deliveries = [
        (1, 9, JAN),
        (1, 8, FEB),
        (math.nan, 1, MAR),
        (None, 2, MAR),
        (1, 3, MAR),
    ]
    bars = [make_delivery("A", MON, *delivery) for delivery in deliveries * 2]
    columns = "version close fetch_id valid_from valid_to"
    assert run("bar_revision_history", columns, price_bars=bars) == [
        (1, 1, 9, JAN, MAR),
        (2, None, 1, MAR, MAR),
        (3, 1, 3, MAR, None),
    ]


def test_membership_interval_ends_at_first_valid_snapshot_without_ticker(run):
    snapshots = [(JAN, "AB"), (FEB, ""), (MAR, "B"), (APR, "ABA")]
    pages = [
        (page_id, 1, time, make_constituent_page(*tickers))
        for page_id, (time, tickers) in enumerate(snapshots)
    ]
    assert run("membership_history", constituent_pages=pages) == [
        (1, "A", 1, JAN, MAR, 1, True),
        (1, "A", 2, APR, None, 1, False),
        (1, "B", 1, JAN, None, 3, True),
    ]


def test_snapshot_is_effective_from_its_fetch_date(run):
    snapshots = [
        (1, "01-02 23:00", "AA"),
        (1, "01-04 08:00", "A"),
        (1, "01-04 09:00", "B"),
    ]
    pages = [
        (
            page_id,
            list_id,
            parse_timestamp(f"2024-{time}"),
            make_constituent_page(*tickers),
        )
        for page_id, (list_id, time, tickers) in enumerate(
            [*snapshots, (2, "01-04 00:00", "A")]
        )
    ]
    tables = {"price_bars": history("A", [1, 2, 3, 6]), "constituent_pages": pages}
    actual = run(
        "point_in_time_panel",
        "list_id date page_id return_1",
        factor_lines=[],
        **tables,
    )
    assert actual == [(1, TUE, 0, 1.0), (1, WED, 0, 0.5), (2, THU, 3, 1.0)]


def test_panel_as_of_excludes_data_received_at_or_after_cutoff(run):
    bars = [make_delivery("A", MON, 1, 1, FEB), make_delivery("A", WED, 2, 1, FEB)]
    bars += [make_delivery("A", MON, None, 2, MAR), make_delivery("A", TUE, 9, 2, MAR)]
    lines = [(1, 1, FEB, "20240101,1,0,0,0,0,0")]
    lines += [(2, date, MAR, f"2024010{date},9,0,0,0,0,0") for date in (1, 3)]
    actual = run(
        "panel_as_of", "date return_1 mkt_rf", price_bars=bars, factor_lines=lines
    )
    assert actual == [(MON, None, 0.01), (WED, 1.0, None)]


def test_coverage_flags_stale_tickers_after_seven_days_and_suggests_aliases(run):
    last_bar_dates = {"OK": "2024-08-02", "STALE": "2024-08-01", "BRK-B": "2024-08-08"}
    bars = [make_delivery(ticker, date, 1) for ticker, date in last_bar_dates.items()]
    pages = [(1, 1, JAN, make_constituent_page("OK", "STALE", "brk .b", "X.Y"))]
    columns = "ticker bar_count status suggestion"
    assert run(
        "universe_coverage", columns, price_bars=bars, constituent_pages=pages
    ) == [
        ("OK", 1, "ok", None),
        ("STALE", 1, "stale", None),
        ("X.Y", 0, "missing", None),
        ("brk .b", 0, "missing", "BRK-B"),
    ]


def test_panel_completeness_requires_close_returns_and_factors(run):
    bars = history("A", [None] + [1] * 64) + history("B", [1], "2024-03-29")
    lines = [(1, 1, APR, "20240329,1,0,0,0,0,0")]
    assert run("panel_completeness", price_bars=bars, factor_lines=lines) == [
        (2024, 1, 23, 1, 2, 23, 23, 23, 0),
        (2024, 2, 21, 0, 0, 21, 21, 21, 0),
        (2024, 3, 22, 0, 1, 21, 20, 20, 1),
    ]


def test_reconcile_sources_uses_half_cent_tolerance(run):
    files = [
        (
            1,
            "A",
            JAN,
            "Date,Close\n20240102,2.004\n20240103,3.25\n20240104,4\n20240105,",
        )
    ]
    actual = run(
        "reconcile_sources",
        price_bars=history("A", [1, 2, 3, None, 5]),
        quote_files=files,
    )
    assert actual == [("A", 2, 1, 1, 1, 0.25, WED)]


def test_missing_sessions_counts_only_weekdays_with_any_bar(run):
    bars = [make_delivery("A", date, 1) for date in (MON, DAYS[5])]
    bars += [make_delivery("B", date, 1) for date in (TUE, THU, "2024-01-06")]
    assert run("missing_sessions", price_bars=bars) == [("A", TUE, THU, 2)]


def test_stale_close_run_requires_five_bars_including_forward_filled(run):
    bars = history("A", [None] * 5 + [1, 1, None, 1, None] + [2] * 4)
    assert run("stale_close_runs", price_bars=bars) == [
        ("A", DAYS[5], DAYS[9], 1, 5, 2)
    ]


def test_adjustment_factor_changes_are_classified_as_splits_or_dividends(run):
    prices = [(100, 40), (50, 40), (0, 40), (50, 40.05), (50, 44.055)]
    bars = [
        make_delivery("A", date, close, adj_close=adj)
        for date, (close, adj) in zip(DAYS, prices)
    ]
    assert run("adjustment_events", price_bars=bars) == approx_rows(
        [("A", TUE, MON, 2, "split", -0.5, 0), ("A", FRI, THU, 1.1, "dividend", 0, 0.1)]
    )


def test_outlier_detection_requires_thirty_returns_and_nonzero_mad(run):
    # Ten returns each of -0.5 and 0, nine of 1, and one of 11 give a median of 0 and a MAD of 0.5.
    closes = [2, 1, 1] * 10 + [12]
    bars = (
        history("A", closes)
        + history("SHORT", closes[1:])
        + history("FLAT", [1] * 40 + [12])
    )
    assert run("return_outliers", price_bars=bars) == [("A", DAYS[30], 11, 0.5, 22)]

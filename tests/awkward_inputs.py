"""Input tables covering every edge case that the jobs are expected to handle.

All tickers, prices, pages and malformed text are synthetic.
"""

import datetime as dt
import json
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from marketpanel import schemas
from tests.support import (
    make_arrow_table,
    make_delivery,
    make_constituent_page,
    parse_timestamp,
    business_days,
)

DAYS = business_days("2023-05-01", 335)
MAX_LONG = 2**63 - 1


def write_edge_case_inputs(folder: Path) -> None:
    rng = np.random.default_rng(7)
    factor_percents = rng.normal(0, 0.8, (len(DAYS), 6)).round(2)
    tables = {
        "price_bars": make_arrow_table(
            _price_bars(rng, factor_percents), schemas.DELIVERIES
        ),
        "factor_lines": make_arrow_table(
            _factor_lines(factor_percents), schemas.FACTOR_LINES
        ),
        "constituent_pages": make_arrow_table(_pages(), schemas.CONSTITUENT_PAGES),
        "wide_sheets": make_arrow_table(_wide_sheets(), schemas.WIDE_SHEETS),
        "quote_files": make_arrow_table(_quote_files(), schemas.QUOTE_FILES),
        "zone_files": make_arrow_table(_zone_files(), schemas.ZONE_FILES),
        "upload_logs": make_arrow_table(_upload_logs(), schemas.UPLOAD_LOGS),
        "lake_files": make_arrow_table(_lake_files(), schemas.LAKE_FILES),
        "prices_wide": _prices_wide(),
    }
    for name, table in tables.items():
        shuffled = table.take(rng.permutation(table.num_rows))
        pq.write_table(shuffled, folder / f"{name}.parquet")


def _price_bars(rng: np.random.Generator, factor_percents: np.ndarray) -> list[dict]:
    def make_history(ticker: str, days: list[dt.date], closes) -> list[dict]:
        return [
            make_delivery(
                ticker,
                date,
                close,
                fetch_id=date.toordinal(),
                fetched_at=dt.datetime.combine(date, dt.time(2, 30))
                + dt.timedelta(days=1),
                open=close,
                adj_close=close if date.year == 2024 else close / 2,
                volume=100 * (date.day % 7),
            )
            for date, close in zip(days, map(float, closes))
        ]

    rows = []
    # In code point order the full-width letter precedes the emoji; in UTF-16 order it follows.
    for ticker in [
        "AAA",
        "aaa",
        " AAA",
        "BRK-B",
        "CCC",
        "DDD",
        "EEE",
        "",
        "A\n",
        "Ｚ",
        "😀",
    ]:
        systematic_returns = factor_percents[:, :5] @ rng.normal(0.6, 0.5, 5) / 100
        returns = systematic_returns + rng.normal(0, 0.01, len(DAYS))
        closes = (50 * np.cumprod(1 + returns)).round(2)
        has_bar = rng.random(len(DAYS)) > 0.03
        rows += make_history(ticker, list(np.array(DAYS)[has_bar]), closes[has_bar])
    rows += make_history("TWIN", list(np.array(DAYS)[has_bar]), 4 * closes[has_bar])
    rows += make_history("FLAT", DAYS, [7.5] * len(DAYS))
    rows += make_history("RISE", DAYS[:110], 1.25 ** np.arange(110) / 1e6)
    rows += make_history(
        "SIGN", DAYS[170:], [nan, 4, 0, 5, -2, -4, -0.0, 3, inf, -inf, 6, 6, 6] * 6
    )
    rows += make_history("ONCE", DAYS[:1], [1])

    late = {"fetched_at": "2024-08-20"}
    rows += [
        make_delivery("AAA", "2023-06-01", 500.0, 1, **late),
        make_delivery("AAA", "2023-06-01", 501.0, 2, **late),
        make_delivery("AAA", "2023-06-01", 501.0, 0, "2024-08-21"),
        make_delivery("AAA", "2023-06-01", 500.0, -1, "2024-08-22"),
        make_delivery("AAA", "2024-05-02", None, 3, **late),
        make_delivery("AAA", DAYS[-1], nan, 3, **late, high=inf),
        make_delivery("CCC", DAYS[-1], None, 3, **late, volume=0),
        make_delivery("CCC", DAYS[-2], None, 3, **late),
        make_delivery(
            "CCC",
            "2024-03-09",
            48.0,
            4,
            "2024-03-10 02:30",
            high=1.0,
            low=2.0,
            volume=-5,
        ),
        make_delivery("DDD", "2024-02-29", 47.0, 5, "2024-03-01 00:00"),
        make_delivery("DDD", "2024-06-28", 47.0, 5, "2024-07-01 00:00"),
        make_delivery("DDD", "1999-12-31", 3.0, 6, **late, adj_close=1.49),
        make_delivery("DDD", "2009-12-31", 4.0, 6, **late),
        make_delivery("DDD", "2010-01-01", 5.0, 6, **late),
        make_delivery("GONE", "2022-02-01", 9.0, 7, "2023-11-05 01:30"),
        make_delivery("GONE", "2022-02-01", None, 8, **late),
        make_delivery("HUGE", "2024-01-02", None, 9, volume=MAX_LONG),
        make_delivery(None, "2024-01-02", 1.0, 9),
        make_delivery("AAA", None, 1.0, 9),
        make_delivery(None, None, None, 10, "2024-09-09 09:09"),
    ]
    return rows + rows[::40] + rows[-6:]


def _factor_lines(factor_percents: np.ndarray) -> list[tuple]:
    daily_lines = [
        f"{date:%Y%m%d}," + ",".join(f"{value:8.2f}" for value in values)
        for date, values in zip(DAYS, factor_percents)
    ]
    first_release = [
        "Prose, with commas",
        ",Mkt-RF,SMB,HML,RMW,CMA,RF",
        None,
        "",
        *daily_lines[:200],
    ]
    second_release = [
        *(f"{line}\r" for line in daily_lines[:300] if not line.startswith("20240315")),
        "19991231,1,1,1,1,1,1",
        "\t20230601 , 9 , -9 , 0 , 0 , 0 , 0 ",
        "20230602,1.00,n/a,0,0,0,0",
        "20230605,1.00,2.00",
        "20230606,1,1,1,1,1,1,1",
        "20230607,1e0,1,1,1,1,1",
        "20230631,1,1,1,1,1,1",
        "20230608",
        "  2023,1,1,1,1,1,1",
    ]
    releases = [
        (9, "2024-02-10", first_release),
        (2, "2024-08-06", second_release),
        (1, "2024-08-06", daily_lines[:30]),
    ]
    return [
        (release_id, line_number, parse_timestamp(released_at), text)
        for release_id, released_at, lines in releases
        for line_number, text in enumerate(lines, start=1)
    ]


def _pages() -> list[tuple]:
    page_with_sectors = """
        <!-- <table class="wikitable sortable"><tr></tr><tr><td>NO</td></tr></table> -->
        <table class="wikitable"><tr></tr><tr><td>NO</td></tr></table>
        <TABLE id="m" CLASS='wikitable sortable'><TR><TD>Symbol</TD></TR>
        <TR><TD><a href="x">AAA</a>\n</TD><TD>A<br>B</TD><TD> <i>Oil &amp; Gas</i> </TD></TR>
        <tr><td>AAA</td><td></td><td>Second choice</td></tr>
        <tr><th>More</th></tr><tr></tr>
        <tr><td>CCC</td><td></td><td> </td></tr>
        <tr><td>DDD</td><td></td><td>unknown</td></tr>
        <tr><td>EEE</td><td></td><td>Oil &amp; Gas</td></tr></TABLE>"""
    tickers = [
        "AAA",
        " AAA",
        "CCC",
        "DDD",
        "",
        "Ｚ",
        "😀",
        "TWIN",
        "FLAT",
        "RISE",
        "SIGN",
        "ONCE",
    ]
    pages = [
        (1, 1, "2023-06-15 23:59:59", page_with_sectors),
        (2, 1, "2023-09-02", make_constituent_page("AAA", "CCC", "TWIN")),
        (3, 1, "2023-10-02", "<h1>Service unavailable</h1>"),
        (5, 1, "2024-02-01", make_constituent_page("AAA", "DDD", "ONCE", "SIGN")),
        (4, 1, "2024-02-01", make_constituent_page("EEE")),
        (
            6,
            1,
            "2024-05-31",
            make_constituent_page(*tickers, "brk&#46;b&nbsp;", "NONE", "GONE", "AAA"),
        ),
        (7, 1, "2024-07-01", None),
        (8, 2, "2023-05-01", make_constituent_page("CCC")),
        (9, 2, "2023-05-03", make_constituent_page("AAA", "EEE", "aaa")),
        (10, 3, "2024-01-01", make_constituent_page()),
    ]
    return [
        (page_id, list_id, parse_timestamp(fetched_at), html)
        for page_id, list_id, fetched_at, html in pages
    ]


def _wide_sheets() -> list[tuple]:
    earlier, later = "2024-02-01", "2024-02-02"
    sheets = [
        (
            1,
            "2024-01-02",
            earlier,
            [("Close", "A", 1.0), ("Close", "B", 2.0), ("Open", "C", 3.0)],
        ),
        (2, "2024-01-02", later, [("Close", "B", nan), ("Dividends", "C", 1.0), None]),
        (
            1,
            "2024-01-03",
            earlier,
            [("Close", "A", 9.0), ("Close", "A", None), ("Low", "A", 1.0)],
        ),
        (
            1,
            "2024-01-04",
            earlier,
            [("Close", "A", 1.5), ("close", "B", 1.0), ("Low", None, 1.0)],
        ),
        (1, "2024-01-04 16:00", earlier, [("Close", "A", 1.6), ("Volume", "A", -7.9)]),
        (
            4,
            "2024-01-05",
            earlier,
            [("Volume", "A", 2.0**63), ("Volume", "B", -(2.0**63))],
        ),
        (3, "2024-01-05", earlier, [("Adj Close", "A", 5.0), ("High", "a", inf)]),
        (1, "2024-01-08", earlier, None),
        (1, "2024-01-09", earlier, []),
        (1, None, earlier, [("Close", "A", 1.0)]),
    ]
    rows = [
        (fetch_id, date and parse_timestamp(date), cells, parse_timestamp(fetched_at))
        for fetch_id, date, fetched_at, cells in sheets
    ]
    return rows + rows[:3]


def _prices_wide() -> pa.Table:
    dates = [
        "2024-01-02",
        "2024-01-03",
        "2024-01-03 12:00",
        "2024-01-04",
        "2024-01-04",
        None,
    ]
    columns = {
        "fetch_id": [1, 1, 1, 1, 2, 1],
        "date": [date and parse_timestamp(date) for date in dates],
        "fetched_at": [parse_timestamp("2024-02-01")] * 6,
        "close__qzxa": [1.0, 2.0, 3.0, 4.0, None, 6.0],
        "volume__qzxa": [10, None, 30, 40, 50, 60],
        "close__qzxb": [5.0, 6.0, nan, 7.0, 8.0, 9.0],
        "volume__qzxb": [1.9, -1.9, inf, 2.0**63, nan, 1.0],
        **{f"open__qzx{letter}": pa.nulls(6, pa.float64()) for letter in "cdefghjklm"},
    }
    return pa.table(columns).take([0, 0, 1, 2, 3, 4, 5])


def _quote_files() -> list[tuple]:
    lines = [
        "2024-01-02, 10.5 ,12.0",
        "20240103,null,NaN",
        "2024-01-04T21:00:00-04:00,,",
        "2024-01-05,1,1",
        f"2024-01-05,-2,{MAX_LONG}",
        "   ",
        f"2024-01-08,1,{MAX_LONG + 1}",
        "2024-01-09,1,12.5",
        "2024-01-10,1e3,1",
        "2024-01-11,#ERR,1",
        "2024-01-12,NULL,1",
        "2024-01-15,\t1,1",
        "2024-02-30,1,1",
        "202401160,1,1",
        "2024-1-17,1,1",
        "2024-01-18,1",
        "2024-01-19,1,1,",
        "Date,Close,Volume",
        ",,",
    ]
    irregular_header = " ADJ CLOSE , date,close,Close,Note"
    files = [
        (1, "AAA", "2024-03-01", "\n".join(["Date,Close,Volume", *lines, ""])),
        (3, "AAA", "2024-03-02", f"{irregular_header}\r\n1,2024-01-02,2,3,x\r\n\r\n"),
        (2, "AAA", "2024-03-02", "Date,Close\n2024-01-02,7"),
        (
            4,
            "FLAT",
            "2024-03-01",
            "Close,Date\n7.504,2024-01-02\n7.51,2024-01-03\n7.5,2021-01-04",
        ),
        (5, "only", "2024-03-01", "date\n2024-01-02"),
        (6, "BARE", "2024-03-01", "Date,Close"),
        (7, None, "2024-03-01", "Date,Close\n2024-01-02,1"),
        (8, "NULL", "2024-03-01", None),
        (9, "EMPTY", "2024-03-01", ""),
        (10, "LATE", "2024-03-01", "\nDate,Close\n2024-01-02,1"),
    ]
    return [
        (file_id, ticker, parse_timestamp(landed_at), body)
        for file_id, ticker, landed_at, body in files
    ]


def _zone_files() -> list[tuple]:
    sizes = {
        "./data/processed/2024/prices_2024_1.parquet": 10,
        "./data/processed/2023/prices_2023_12.parquet": 0,
        "./data/processed/2024/prices_2024_123.parquet": -1,
        "./data/processed/2024/prices_and_five-factors.parquet": None,
        "./data/processed/2024/unprocessed é.parquet": 5,
        "./data/processed/2024/_2024_1.parquet": 5,
        "./data/processed/2024/.parquet": 5,
        "./data/processed/2024/a.parquet\n": 5,
        "./data/processed/2024/deep/a.parquet": 5,
        "./data/processed/readme.txt": 5,
        "./data/unprocessed/2024/five-factors_2024_2.parquet": 20,
        "./data/unprocessed/misc/a.PARQUET": 5,
        "./data/old-unprocessed/0999/a.parquet": 5,
    }
    rows = [
        (run_id, path, size, None)
        for run_id in range(1, 6)
        for path, size in sizes.items()
    ]
    return rows + rows[::4]


def _lake_files() -> list[tuple]:
    first_path, second_path, _, _, accented_path = (
        path[2:] for _, path, _, _ in _zone_files()[:5]
    )
    return [
        (1, first_path, 11, None),
        (1, first_path, 11, None),
        (1, accented_path, None, parse_timestamp("2024-01-02")),
        (1, second_path, 0, None),
        (2, first_path, 10, None),
        (9, first_path, 10, parse_timestamp("2024-01-01 00:00:01")),
    ]


def _upload_logs() -> list[tuple]:
    first_path, _, _, _, accented_path = (path for _, path, _, _ in _zone_files()[:5])
    valid_body = json.dumps({"uploaded": [first_path]})
    retry_body = json.dumps(
        {"note": 1, "uploaded": [accented_path, first_path, "unlisted", first_path]}
    )
    malformed_bodies = [
        None,
        "",
        valid_body[:-3],
        f"{valid_body} junk",
        f"{valid_body}, {valid_body}",
        f"{valid_body}]",
        f'{valid_body}, {{"mark": "end of log"}}] junk',
        f"[{valid_body}]",
        valid_body.replace('"', "'"),
        valid_body.replace("uploaded", "Uploaded"),
        *(
            json.dumps({"uploaded": invalid})
            for invalid in (first_path, None, [first_path, 1], [first_path, None], [[]])
        ),
    ]
    logs = [
        (1, "2024-01-01", json.dumps({"uploaded": ["./data/processed/2024/.parquet"]})),
        (1, "2024-01-02", retry_body),
        (2, "2024-01-01", valid_body),
        (2, "2024-01-01", ' {"uploaded": []}\n'),
        *(
            (run_id, "2024-01-03", body)
            for run_id in (1, 3)
            for body in malformed_bodies
        ),
        (9, "2024-01-01", valid_body),
    ]
    return [
        (log_id, run_id, parse_timestamp(saved_at), body)
        for log_id, (run_id, saved_at, body) in enumerate(logs)
    ]

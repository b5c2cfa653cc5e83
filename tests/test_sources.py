"""Tests for parsing HTML pages, vendor text files and legacy Parquet files, using synthetic data."""

import html
import os
from html.entities import html5

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketpanel import schemas
from marketpanel.functions.html import decode_entities
from marketpanel.operators.reshape import columns_to_bars
from marketpanel.sources import landed_files
from marketpanel.sources.factor_releases import daily_factors, malformed_factor_lines
from marketpanel.sources.index_pages import parse_pages
from marketpanel.sources.inherited_zone import normalize_dates, scan_zone
from marketpanel.sources.inputs import Inputs
from marketpanel.sources.quote_files import (
    parse_quote_files,
    get_rejections,
    vendor_bars,
)
from tests.support import (
    day,
    make_dataframe,
    make_constituent_page,
    parse_timestamp,
    collect_sorted_rows,
)

NOON = parse_timestamp("2024-01-02 12:00")
TABLE_OPEN_TAG = '<table class="wikitable sortable">'
TABLE_ROWS_HTML = "<tr><td>Symbol</td></tr><tr><td>A</td></tr>"


def parse_page_tickers(spark, pages) -> list[list[str]]:
    rows = [(page_id, 1, NOON, page) for page_id, page in enumerate(pages)]
    snapshots = parse_pages(make_dataframe(spark, rows, schemas.CONSTITUENT_PAGES))
    return [
        tickers for _, tickers in collect_sorted_rows(snapshots, "page_id", "tickers")
    ]


def test_parse_pages_extracts_tickers_without_normalizing(spark):
    expected = {
        make_constituent_page("<a>AAA</a>\n", "BRK.B\n", " CCC", "AAA"): [
            "AAA",
            "BRK.B",
            " CCC",
            "AAA",
        ],
        make_constituent_page("", "A", ""): ["", "A", ""],
        make_constituent_page('<a title="a > b">A</a>', "1 < 2", "A<!-- </td> -->B"): [
            "A",
            "1 < 2",
            "AB",
        ],
        make_constituent_page('<a title="</td><td>">A</a>', "<b title='<!--'>B</b>"): [
            "A",
            "B",
        ],
        make_constituent_page("&lt;b&gt;", "&amp;amp;", "A&#10;B\r", "A&B"): [
            "<b>",
            "&amp;",
            "AB\r",
            "A&B",
        ],
        f"<TABLE\nid=x title='>' Class = 'wikitable sortable' >{TABLE_ROWS_HTML}</TABLE >": [
            "A"
        ],
        f"{TABLE_OPEN_TAG}<tr></tr><track>{TABLE_ROWS_HTML}</table>": ["Symbol", "A"],
        f"{TABLE_OPEN_TAG}{TABLE_ROWS_HTML}<tr><th>H</th><td>B</td></tr></table>": [
            "A",
            "B",
        ],
        f"<script>'{make_constituent_page('NO')}'</script>{make_constituent_page('A')}{make_constituent_page('NO')}": [
            "A"
        ],
        make_constituent_page() + make_constituent_page("NO"): [],
        f'<table data-class="wikitable sortable">{TABLE_ROWS_HTML}</table>': [],
        f'<table class="wikitable sortable wide">{TABLE_ROWS_HTML}</table>': [],
        f'<table class="Wikitable Sortable">{TABLE_ROWS_HTML}</table>': [],
        f"""<table title=' class="wikitable sortable"'>{TABLE_ROWS_HTML}</table>""": [],
        None: [],
    }
    assert parse_page_tickers(spark, expected) == list(expected.values())


def test_parse_pages_handles_large_and_malformed_html(spark):
    pages = [
        make_constituent_page(*map(str, range(20_000))),
        make_constituent_page("<b>x</b>" * 50_000),
        TABLE_OPEN_TAG + "<tr><td>" * 20_000,
        TABLE_OPEN_TAG + "<tr><tr><td>" + '<a x="' * 20_000,
        make_constituent_page(make_constituent_page("nested")),
        "<!--<table " * 20_000,
    ]
    many_rows, long_cell, *_ = parse_page_tickers(spark, pages)
    assert many_rows == list(map(str, range(20_000)))
    assert long_cell == ["x" * 50_000]


def test_decode_entities_matches_html_unescape(spark):
    code_points = [0, 10, 46, 128, 129, 160, 0xD800, 0x1F600, 0x110000, 10**12]
    texts = [
        *(f"a&{name}b" for name in html5),
        *(f"&#{code};&#x{code:x};&#X00{code:X} &#{code}z" for code in code_points),
        *(
            "&",
            "&&amp;&",
            "&;",
            "&#;",
            "&#x;",
            "&unknown;",
            "&notit;",
            "&ampx;",
            "plain",
            "",
        ),
    ]
    df = make_dataframe(spark, [(text,) for text in texts], "text string")
    decoded = dict(
        collect_sorted_rows(
            df.select("text", decode_entities(F.col("text")).alias("decoded"))
        )
    )
    assert decoded == {text: html.unescape(text) for text in texts}


def test_factors_convert_to_fractions_and_malformed_lines_fall_back_to_prior_release(
    spark,
):
    lines = [
        (1, 1, NOON, "20240102, 1.50, -0.25, 0.00, 0.10, -1.00, 0.02\r"),
        (2, 1, NOON, "20240102, n/a, 9, 9, 9, 9, 9"),
        (2, 2, NOON, "20240230, 9, 9, 9, 9, 9, 9"),
        (2, 3, NOON, "Prose is ignored"),
    ]
    lines = make_dataframe(spark, lines, schemas.FACTOR_LINES)
    assert collect_sorted_rows(daily_factors(lines)) == [
        (day("2024-01-02"), 0.015, -0.0025, 0, 0.001, -0.01)
    ]
    assert collect_sorted_rows(
        malformed_factor_lines(lines), "release_id", "line_no", "reason"
    ) == [
        (2, 1, "bad_values"),
        (2, 2, "bad_date"),
    ]


def test_invalid_quote_files_and_lines_report_rejection_reason(spark):
    bad_lines = ["20240102,1", "0000-01-01,1,1", "20240102,x,1", "20240102,1,.5"]
    body = "\n".join(["Date,Close,Volume", "", *bad_lines, "20240102,1,2"])
    files = [
        (1, "A", NOON, body),
        (2, None, NOON, body),
        (3, "A", NOON, None),
        (4, "A", NOON, "Oops"),
    ]
    parsed = parse_quote_files(make_dataframe(spark, files, schemas.QUOTE_FILES))
    assert collect_sorted_rows(vendor_bars(parsed), "open", "close", "volume") == [
        (None, 1, 2)
    ]
    assert collect_sorted_rows(
        get_rejections(parsed), "file_id", "line_no", "reason"
    ) == [
        (1, 3, "wrong_field_count"),
        (1, 4, "bad_date"),
        (1, 5, "bad_close"),
        (1, 6, "bad_volume"),
        (2, 1, "no_ticker"),
        (3, 1, "no_body"),
        (4, 1, "no_date_column"),
    ]


def test_missing_input_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="wide_sheets"):
        Inputs(spark, str(tmp_path)).wide_sheets()


def test_landed_files_load_with_input_table_schemas(spark, tmp_path):
    (tmp_path / "7").mkdir()
    contents = {
        "7/visit.html": make_constituent_page("É").encode() + b"\xff",
        "7/^BRK.B.csv": "Date,Close\n2024-01-02,3".encode("utf-8-sig"),
        "7/release.txt": b"Prose\n20240102,1,2,3,4,5,6",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
        os.utime(tmp_path / name, (0, pd.Timestamp(NOON).timestamp()))

    pages = landed_files.read_index_pages(spark, f"{tmp_path}/*/*.html")
    quotes = landed_files.read_quote_files(spark, f"{tmp_path}/*/*.csv")
    lines = landed_files.read_factor_releases(spark, f"{tmp_path}/*/*.txt")
    assert [table.schema.simpleString() for table in (pages, quotes, lines)] == [
        schema.simpleString()
        for schema in (
            schemas.CONSTITUENT_PAGES,
            schemas.QUOTE_FILES,
            schemas.FACTOR_LINES,
        )
    ]
    assert collect_sorted_rows(parse_pages(pages).drop("page_id")) == [(7, NOON, ["É"])]
    assert collect_sorted_rows(
        vendor_bars(parse_quote_files(quotes)), "ticker", "close"
    ) == [("^BRK.B", 3)]
    assert collect_sorted_rows(daily_factors(lines), "cma") == [(0.05,)]


@pytest.fixture
def inherited(tmp_path) -> str:
    """Write a legacy pandas zone with one month each of integer volumes, NaN volumes and no rows."""
    year_dir = tmp_path / "old [zone] + 1%" / "2024"
    year_dir.mkdir(parents=True)
    for name, date, volume in [
        ("prices_2024_1", "2024-01-31", 10),
        ("prices_2024_2", "2024-02-01", float("nan")),
        ("prices_and_five-factors", "2024-02-01", 10),
        ("daily returns_2024_2", "2024-02-02", 10),
    ]:
        bar = {"Ticker": "A", "Adj Close": 1.5, "Volume": volume}
        index = pd.DatetimeIndex([date], name="Date")
        pd.DataFrame(bar, index).to_parquet(year_dir / f"{name}.parquet")
    pd.DataFrame(bar, index)[:0].to_parquet(year_dir / "prices_2024_3.parquet")
    return str(year_dir.parent)


def test_scan_zone_normalizes_column_names_and_dates(spark, inherited):
    scanned = scan_zone(spark, inherited, pattern="ignored, as the root wins")
    assert collect_sorted_rows(
        scanned, "date", "ticker", "adj_close", "volume", "entry"
    ) == [
        (day("2024-01-31"), "A", 1.5, 10, "2024/prices_2024_1.parquet"),
        (day("2024-02-01"), "A", 1.5, None, "2024/prices_2024_2.parquet"),
    ]


def test_scan_zone_by_pattern_raises_if_no_files_match(spark, inherited, tmp_path):
    scanned = scan_zone(spark, pattern=f"{tmp_path}/*/*/daily*.parquet")
    assert collect_sorted_rows(scanned, "entry") == [
        ("2024/daily returns_2024_2.parquet",)
    ]
    with pytest.raises(FileNotFoundError):
        scan_zone(spark, pattern=f"{tmp_path}/*/*/weekly*.parquet")
    with pytest.raises(ValueError, match="root folder or a pattern"):
        scan_zone(spark)


def test_scan_zone_reads_multiindex_columns_as_measure_and_ticker(spark, tmp_path):
    columns = pd.MultiIndex.from_tuples([("Adj Close", "BRK.B")])
    index = pd.DatetimeIndex(["2024-01-02"], name="Date")
    pd.DataFrame(1.5, index, columns).to_parquet(tmp_path / "wide.parquet")
    bars = columns_to_bars(scan_zone(spark, pattern=f"{tmp_path}/*.parquet"))
    assert collect_sorted_rows(bars, "ticker", "date", "adj_close") == [
        ("BRK.B", day("2024-01-02"), 1.5)
    ]


@pytest.mark.parametrize(
    "stored",
    [
        "'19691231'",
        "'1969-12-31 23:00:00-05:00'",
        "TIMESTAMP '1969-12-31 00:00:00Z'",
        "TIMESTAMP_NTZ '1969-12-31 23:59:59'",
        "-1L",
    ],
)
def test_normalize_dates_handles_strings_timestamps_and_integers(spark, stored):
    assert collect_sorted_rows(
        normalize_dates(spark.sql(f"SELECT {stored} AS date"))
    ) == [(day("1969-12-31"),)]

"""Tests for streaming jobs with late, duplicate and out-of-order data, and across restarts."""

import math
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from marketpanel.catalog import build_reference_sql
from marketpanel.schemas import (
    CONSTITUENT_PAGES,
    DAILY_FACTORS,
    DELIVERIES,
    QUOTE_FILES,
)
from marketpanel.streaming.feed_monitor import FeedMonitorStream
from marketpanel.streaming.job import StreamJob, replay
from marketpanel.streaming.prices import PanelStream, PriceStream, QuoteBoardStream
from marketpanel.streaming.quote_files import QuoteFileStream
from marketpanel.streaming.universe import UniverseStream
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    list_parquet_files,
    day,
    make_delivery,
    make_dataframe,
    history,
    make_constituent_page,
    parse_timestamp,
    run_sql,
    collect_sorted_rows,
    business_days,
)

FIRST_BARS = [
    make_delivery("A", "2023-11-01", 5.0),
    make_delivery("A", "2023-12-29", 10.0),
    make_delivery("A", "2024-01-02", 20.0),
    make_delivery("A", "2024-02-01", 30.0),
    make_delivery("B", "2024-02-01", 1.0),
    make_delivery("C", "2024-02-01", None, 3, "2024-06-03"),
    make_delivery(None, "2024-02-01", 1.0),
]
LATER_BARS = [
    make_delivery("A", "2024-02-01", None, 2, "2024-06-02"),
    make_delivery("B", "2024-02-01", None, 2, "2024-06-02"),
    make_delivery("A", "2023-11-01", 8.0, 2, "2024-06-02"),
    make_delivery("C", "2024-02-01", 9.0),
    FIRST_BARS[3],
    FIRST_BARS[-1],
]


def run_with_failure_and_restart(
    spark, base_dir: Path, make_job, schema, first_batch, second_batch
) -> StreamJob:
    """Stream two batches, fail between processing and committing the second, and restart to replay it."""
    landing_dir = base_dir / "landing"
    output_dir = str(base_dir / "output")
    landing_dir.mkdir()
    stream = spark.readStream.schema(schema).parquet(str(landing_dir))

    pq.write_table(make_arrow_table(first_batch, schema), landing_dir / "first.parquet")
    make_job(spark, output_dir).catch_up(stream)

    pq.write_table(
        make_arrow_table(second_batch, schema), landing_dir / "later.parquet"
    )
    failing_job = make_job(spark, output_dir)
    original_process = failing_job.process

    def process_then_fail(batch, batch_id):
        original_process(batch, batch_id)
        raise ConnectionError("lost before the batch was committed")

    failing_job.process = process_then_fail
    with pytest.raises(StreamingQueryException, match="lost before"):
        failing_job.catch_up(stream)

    restarted_job = make_job(spark, output_dir)
    restarted_job.catch_up(stream)
    return restarted_job


def run_bar_stream(spark, base_dir: Path, make_job) -> StreamJob:
    return run_with_failure_and_restart(
        spark, base_dir, make_job, DELIVERIES, FIRST_BARS, LATER_BARS
    )


def test_late_stale_delivery_does_not_restore_deleted_bar(spark, tmp_path):
    job = run_bar_stream(spark, tmp_path, PriceStream)
    assert collect_sorted_rows(job.read(), "ticker", "close") == [
        ("A", 8),
        ("A", 10),
        ("A", 20),
    ]
    assert collect_sorted_rows(job.quarantine.read(), "ticker") == [(None,), (None,)]


def test_price_correction_recomputes_subsequent_returns(spark, tmp_path):
    factors = make_dataframe(spark, [(day("2024-01-02"), *[0.01] * 5)], DAILY_FACTORS)
    job = run_bar_stream(spark, tmp_path, lambda *args: PanelStream(*args, factors))
    assert collect_sorted_rows(job.read(), "close", "return_1", "hml") == [
        (8, None, None),
        (10, 0.25, None),
        (20, 1.0, 0.01),
    ]


def test_single_new_bar_appends_one_row_per_table(spark, tmp_path):
    job = PanelStream(spark, str(tmp_path), make_dataframe(spark, [], DAILY_FACTORS))
    *earlier_bars, latest_bar = history("A", [1.0] * 100 + [2.0])
    job.process(make_dataframe(spark, earlier_bars + history("B", [1.0] * 101)), 0)
    files_before = list_parquet_files(tmp_path)
    job.process(make_dataframe(spark, [latest_bar]), 1)
    assert files_before <= list_parquet_files(tmp_path)
    new_files = list_parquet_files(tmp_path) - files_before
    assert [pq.read_metadata(tmp_path / file).num_rows for file in new_files] == [1, 1]
    assert collect_sorted_rows(job.read().filter("close = 2"), "return_1") == [(1.0,)]


def test_deleting_latest_quote_falls_back_to_earlier_quotes(spark, tmp_path):
    job = run_bar_stream(spark, tmp_path, QuoteBoardStream)
    assert collect_sorted_rows(job.read()) == [
        ("A", day("2024-01-02"), 20, day("2023-12-29"), 10, 1.0)
    ]


def test_out_of_order_stream_matches_batch_result(spark, tmp_path):
    rng = np.random.default_rng(10)
    dates = business_days("2023-11-01", 100)[::12]
    rows = [
        make_delivery(
            f"T{rng.integers(150)}",
            dates[rng.integers(len(dates))],
            rng.choice([None, None, math.nan, 0.0, 1.0, 2.0, 3.0]),
            fetch_id,
            f"2024-06-0{rng.integers(1, 4)}",
            volume=rng.choice([None, None, 5]),
        )
        for fetch_id in rng.permutation(2000)
    ]
    pq.write_table(make_arrow_table(rows, DELIVERIES), tmp_path / "price_bars.parquet")

    job = QuoteBoardStream(spark, str(tmp_path / "output"))
    # After the initial load, each batch covers one month, so other months must come from the stored quote board.
    monthly_batches = [
        [row for row in rows[1000:] if row["date"].month == m]
        for m in (2, 11, 3, 12, 1)
    ]
    for batch_id, batch in enumerate([rows[:1000], *monthly_batches]):
        job.process(make_dataframe(spark, batch), batch_id)
    for actual_df, name in [
        (job.read(), "stream_latest_quote"),
        (job.prices.bars.read().select(*DELIVERIES.names), "stream_upsert_prices"),
    ]:
        assert_same_rows(
            actual_df.toArrow(), run_sql(str(tmp_path), build_reference_sql(name))
        )


def test_feed_monitor_deduplicates_across_batches(spark, tmp_path):
    job = run_bar_stream(spark, tmp_path, FeedMonitorStream)
    assert collect_sorted_rows(job.read(), "window_start", "bar_count", "no_close") == [
        (parse_timestamp("2024-06-01"), 7, 0),
        (parse_timestamp("2024-06-02"), 3, 2),
        (parse_timestamp("2024-06-03"), 1, 1),
    ]


def test_feed_monitor_reads_only_affected_day_partitions(spark, tmp_path):
    job = FeedMonitorStream(spark, str(tmp_path))
    job.process(make_dataframe(spark, FIRST_BARS), 0)
    next(tmp_path.glob("arrivals/**/day=3/*.parquet")).write_text(
        "Damaged for the test"
    )
    job.process(make_dataframe(spark, LATER_BARS), 1)
    assert collect_sorted_rows(job.read(), "bar_count") == [(1,), (3,), (7,)]


def test_only_newer_valid_page_replaces_constituents(spark, tmp_path):
    march = parse_timestamp("2024-03-01")
    april = parse_timestamp("2024-04-01")
    first_batch = [
        (10 + list_id, list_id, march, make_constituent_page("OLD", "KEPT"))
        for list_id in (1, 2, 3)
    ]
    second_batch = [
        (1, 1, april, make_constituent_page("KEPT", "NEW", "KEPT")),
        (2, 2, march, make_constituent_page("OLDER")),
        (3, 3, april, "Not found"),
    ]
    job = run_with_failure_and_restart(
        spark, tmp_path, UniverseStream, CONSTITUENT_PAGES, first_batch, second_batch
    )
    assert collect_sorted_rows(job.read(), "list_id", "position", "ticker") == [
        (1, 1, "KEPT"),
        (1, 2, "NEW"),
        *(
            (list_id, *member)
            for list_id in (2, 3)
            for member in [(1, "OLD"), (2, "KEPT")]
        ),
    ]


def test_each_vendor_file_is_loaded_exactly_once(spark, tmp_path):
    landed_at = parse_timestamp("2024-03-01")
    body = "Date,Close\n2024-01-02,1\n2024-01-03,oops"
    first_batch = [(1, "A", landed_at, body)]
    second_batch = [(2, "A", landed_at, body), (3, "B", landed_at, None)]
    job = run_with_failure_and_restart(
        spark, tmp_path, QuoteFileStream, QUOTE_FILES, first_batch, second_batch
    )
    assert collect_sorted_rows(job.bars.read(), "file_id", "close") == [(1, 1), (2, 1)]
    assert collect_sorted_rows(job.quarantine.read(), "file_id", "line_no") == [
        (1, 3),
        (2, 3),
        (3, 1),
    ]
    report = collect_sorted_rows(job.read(), "file_id", "status")
    assert report == [(1, "loaded"), (2, "loaded"), (3, "rejected")]


@pytest.mark.parametrize("files", [1, 6])
def test_replay_emits_each_row_once_across_batches(spark, tmp_path, files):
    df = spark.range(100, numPartitions=files)
    path = str(tmp_path / "table")
    batches = []
    df.write.parquet(path)
    writer = replay(spark, path, df.schema, batches=3).writeStream
    writer = writer.foreachBatch(
        lambda batch, _: batches.append(collect_sorted_rows(batch))
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path)
    ).awaitTermination()
    assert len(batches) == 3
    assert sorted(sum(batches, [])) == [(row_id,) for row_id in range(100)]

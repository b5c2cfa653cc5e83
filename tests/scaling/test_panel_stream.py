"""The panel stream rewrites a month once, and only if a delivery can affect it."""

import math
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketpanel.operators.deliveries import current_bars
from marketpanel.operators.returns import with_returns, with_returns_by_year
from marketpanel.schemas import DAILY_FACTORS, DAILY_RETURNS
from marketpanel.session import configured
from marketpanel.streaming.prices import PanelStream
from marketpanel.tasks import ROWS_PER_TASK_SETTING
from tests.support import (
    list_parquet_files,
    make_delivery,
    make_dataframe,
    collect_sorted_rows,
    business_days,
)
from tests.usage import generate_synthetic_deliveries, measured


def test_returns_by_year_look_back_over_any_gap(spark):
    rng = np.random.default_rng(3)
    dates = business_days("2018-01-01", 1500)
    rows = [
        make_delivery(
            f"{bar_prob}/{close_prob}",
            date,
            rng.random() if rng.random() < close_prob else None,
        )
        for bar_prob in (1, 0.3, 0.07)
        for close_prob in (1, 0.5, 0.003)
        for date in dates
        if rng.random() < bar_prob and date.year != 2020
    ]
    bars = make_dataframe(spark, rows)
    date_filter = F.month("date").isin(1, 3, 11) & (F.year("date") != 2022)
    with configured(spark, {ROWS_PER_TASK_SETTING: "300"}):
        assert collect_sorted_rows(with_returns_by_year(bars)) == collect_sorted_rows(
            with_returns(bars)
        )
        filtered_returns = with_returns_by_year(bars, date_filter)
        assert collect_sorted_rows(filtered_returns) == collect_sorted_rows(
            with_returns(bars).filter(date_filter)
        )


def test_repair_writes_affected_months_once_and_is_resumable(
    spark, tmp_path, monkeypatch
):
    job = PanelStream(spark, str(tmp_path), make_dataframe(spark, [], DAILY_FACTORS))
    job.process(generate_synthetic_deliveries(spark, 20, 212), 0)
    files_before = list_parquet_files(job.panel.path)
    correction = make_dataframe(
        spark, [make_delivery("T1", "2023-02-27", 7.0, fetch_id=2)]
    )
    job.prices.merge(correction)
    monkeypatch.setattr(job.prices, "merge", lambda _: None)
    # Simulate a failure between dropping a month partition and moving its replacement into place.
    shutil.rmtree(f"{job.panel.path}/year=2023/month=3")
    with measured(spark) as usage:
        job.process(correction, 1)

    assert 20 * 120 <= usage.written_rows < 1.1 * 20 * 120
    preserved_months = {
        file.split("/")[1] for file in files_before & list_parquet_files(job.panel.path)
    }
    assert preserved_months == {"month=1", "month=6", "month=7"}
    columns = DAILY_RETURNS.names
    assert collect_sorted_rows(job.read(), *columns) == collect_sorted_rows(
        with_returns(job.prices.bars.read()), *columns
    )


def test_repair_planning_does_not_rescan_batch(spark, tmp_path):
    job = PanelStream(spark, str(tmp_path), make_dataframe(spark, [], DAILY_FACTORS))
    with measured(spark) as usage:
        job.process(generate_synthetic_deliveries(spark, 50, 180), 0)
    # Three scans to merge the bars, two to plan the repair, and two to compute the returns.
    assert usage.read_rows < 7.5 * 50 * 180
    assert job.read().count() == 50 * 180


@pytest.mark.parametrize("buckets", [1, 2])
def test_panel_matches_full_rebuild_after_edge_case_batches(spark, tmp_path, buckets):
    *past_dates, today = business_days("2022-10-03", 350)
    initial_rows = [
        make_delivery("DENSE", date, 1.0 + i) for i, date in enumerate(past_dates)
    ]
    initial_rows += [
        make_delivery("", date, 1.0 + i) for i, date in enumerate(past_dates[::5])
    ]
    initial_rows += [
        make_delivery("NO_CLOSES", date, volume=1) for date in past_dates[1:]
    ]
    initial_rows += [
        make_delivery("NO_CLOSES", past_dates[0], 5.0),
        make_delivery("ALONE", "2021-05-03", 1.0),
    ]
    new_rows = [
        make_delivery(ticker, today, 9.0)
        for ticker in ("DENSE", "", "NO_CLOSES", "NEW")
    ]
    batches = [
        [],
        initial_rows * 2,
        [make_delivery(None, today, 1.0), make_delivery("DENSE", None, 1.0)],
        [make_delivery("ALONE", "2021-05-03", math.nan, fetch_id=2)],
        [*new_rows, *new_rows, make_delivery("DENSE", past_dates[50], 0.0, fetch_id=2)],
    ]
    job = PanelStream(
        spark, str(tmp_path), make_dataframe(spark, [], DAILY_FACTORS), buckets
    )
    for batch_id, batch in enumerate(batches):
        job.process(make_dataframe(spark, batch), batch_id)
    rebuilt = with_returns(current_bars(make_dataframe(spark, sum(batches, []))))
    assert collect_sorted_rows(job.read(), *DAILY_RETURNS.names) == collect_sorted_rows(
        rebuilt, *DAILY_RETURNS.names
    )


def test_partition_row_counts_do_not_scan_rows(spark, zone):
    prices = zone["prices"]
    bars = generate_synthetic_deliveries(spark, 100, 90)
    prices.write(bars)
    prices.append(bars.filter("date = '2023-03-01'"))
    prices.replace([(2023, 2)], bars.limit(0))
    with measured(spark) as usage:
        small_request_sizes = prices.sizes([(2023, 1), (2023, 2), (2024, 1)])
        large_request_sizes = prices.sizes(
            [(year, month) for year in range(2000, 2030) for month in (2, 3)]
        )
    assert (small_request_sizes, large_request_sizes) == (
        {(2023, 1): 3100},
        {(2023, 3): 3200},
    )
    assert usage.read_rows < 10
    assert (
        prices.sizes([]) == prices.sizes([(2024, 1)]) == prices.sizes([(2023, 2)]) == {}
    )

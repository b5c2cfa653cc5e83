"""Tests that the refresh shuffles full bar rows once to extract them and once to compute returns."""

from marketpanel.plans.refresh import DailyRefresh
from marketpanel.sources.inputs import Inputs
from tests.support import (
    day,
    make_delivery,
    make_dataframe,
    make_constituent_page,
    parse_timestamp,
    collect_sorted_rows,
    write_inputs,
)
from tests.usage import generate_synthetic_deliveries, measured


def test_extract_shuffles_once_and_transform_does_not_shuffle_returns(spark, tmp_path):
    page = make_constituent_page(*(f"T{i}" for i in range(100)))
    pages = [(1, 1, parse_timestamp("2024-01-01"), page)]
    data_dir = write_inputs(tmp_path, constituent_pages=pages, factor_lines=[])
    generate_synthetic_deliveries(spark, 100, 180).write.parquet(
        f"{data_dir}/price_bars.parquet"
    )
    refresh = DailyRefresh.below(data_dir, Inputs(spark, data_dir), day("2024-02-01"))
    with measured(spark) as extract_usage:
        refresh.extract()
    with measured(spark) as transform_usage:
        refresh.transform()
    assert refresh.processed["factor_panel"].read().count() == 100 * 180
    assert extract_usage.shuffled_rows < 1.2 * 100 * 180
    assert transform_usage.shuffled_bytes < 1.7 * extract_usage.shuffled_bytes


def test_stages_do_not_scan_bars_only_for_task_sizing(spark, tmp_path):
    page = make_constituent_page(*(f"T{i}" for i in range(100)))
    pages = [(1, 1, parse_timestamp("2024-01-01"), page)]
    data_dir = write_inputs(tmp_path, constituent_pages=pages, factor_lines=[])
    generate_synthetic_deliveries(spark, 100, 90).write.parquet(
        f"{data_dir}/price_bars.parquet"
    )
    refresh = DailyRefresh.below(data_dir, Inputs(spark, data_dir), day("2024-02-01"))
    with measured(spark) as extract_usage:
        refresh.extract()
    with measured(spark) as transform_usage:
        refresh.transform()
    assert extract_usage.read_rows < 2.5 * 100 * 90
    assert transform_usage.read_rows < 4.5 * 100 * 90


def test_refresh_handles_duplicates_null_keys_and_missing_bars(
    spark, tmp_path, tiny_tasks
):
    bars = [
        make_delivery("A", "2023-12-29", 1.0),
        make_delivery("A", "2024-01-02", 2.0),
    ]
    bars += [
        make_delivery("A", "2024-01-03"),
        make_delivery("A", None, 3.0),
        make_delivery(None, "2024-01-02"),
    ]
    pages = [(1, 1, parse_timestamp("2024-01-01"), make_constituent_page("A"))]
    data_dir = write_inputs(
        tmp_path, price_bars=bars * 2, constituent_pages=pages, factor_lines=[]
    )

    def transform_and_collect_panel(refresh: DailyRefresh) -> list[tuple]:
        refresh.transform()
        return collect_sorted_rows(
            refresh.processed["factor_panel"].read(), "close", "return_1"
        )

    for run_date, expected in [("2023-01-01", []), ("2024-02-01", [(1, None), (2, 1)])]:
        refresh = DailyRefresh.below(data_dir, Inputs(spark, data_dir), day(run_date))
        refresh.extract()
        assert transform_and_collect_panel(refresh) == expected
    refresh.unprocessed["prices"].append(
        make_dataframe(spark, [make_delivery("B", None, 5.0)])
    )
    assert transform_and_collect_panel(refresh) == [(1, None), (2, 1), (5, None)]

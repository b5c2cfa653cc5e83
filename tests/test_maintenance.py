"""Incremental updates match a full rebuild and rewrite only the affected partitions."""

import pytest

from marketpanel.operators.deliveries import current_bars
from marketpanel.operators.joins import attach_factors
from marketpanel.operators.periods import MonthRange
from marketpanel.operators.returns import with_returns
from marketpanel.plans import maintenance
from marketpanel.plans.price_table import PriceTable
from marketpanel.plans.transform import build_factor_panel, build_returns
from marketpanel.schemas import DAILY_FACTORS, DAILY_RETURNS, FACTOR_PANEL
from marketpanel.storage.dataset import Dataset
from tests.support import (
    list_parquet_files,
    day,
    make_delivery,
    make_dataframe,
    collect_sorted_rows,
    business_days,
)

LATER_FETCH = {"fetch_id": 2, "fetched_at": "2024-07-01"}
HISTORY = [
    make_delivery("A", "2023-12-29", 10.0),
    make_delivery("A", "2024-01-02", 20.0),
    make_delivery("A", "2024-02-01", 30.0),
    make_delivery("A", "2024-05-01", 60.0),
    make_delivery("B", "2024-01-02", 1.0),
    make_delivery("B", "2024-03-01", 2.0),
]


def get_preserved_partitions(dataset: Dataset, files_before: set[str]) -> set[str]:
    return {
        file.rpartition("/")[0]
        for file in list_parquet_files(dataset.path) & files_before
    }


def test_backfill_overwrites_requested_months_even_with_empty_result(spark, zone):
    prices = zone["prices"]
    prices.write(current_bars(make_dataframe(spark, HISTORY)))
    files_before = list_parquet_files(prices.path)
    changes = [
        make_delivery("A", "2023-12-29", 11.0, **LATER_FETCH),
        make_delivery("A", "2024-01-02", 21.0, **LATER_FETCH),
        make_delivery("A", "2024-02-01", **LATER_FETCH),
    ]
    for _ in range(2):
        months = MonthRange((2024, 1), (2024, 2))
        maintenance.backfill_months(
            prices, make_dataframe(spark, HISTORY + changes), months
        )
        assert collect_sorted_rows(prices.read(), "close") == [
            (1,),
            (2,),
            (10,),
            (21,),
            (60,),
        ]
    assert get_preserved_partitions(prices, files_before) == {
        "year=2023/month=12",
        "year=2024/month=3",
        "year=2024/month=5",
    }


def test_merge_upserts_and_deletes_only_in_affected_months(spark, tmp_path):
    table = PriceTable(spark, str(tmp_path))
    table.merge(make_dataframe(spark, HISTORY))
    files_before = list_parquet_files(table.bars.path)
    changes = [
        make_delivery("A", "2024-01-02", None, **LATER_FETCH, volume=5),
        make_delivery("B", "2024-01-02", 1.0, **LATER_FETCH),
        make_delivery("C", "2024-01-02", 7.0, **LATER_FETCH),
        make_delivery("A", "2024-02-01", **LATER_FETCH),
        make_delivery("B", "2024-03-01", 9.0, fetched_at="2024-03-02"),
    ]
    assert collect_sorted_rows(
        table.merge_and_compare(make_dataframe(spark, changes)), "close", "change"
    ) == [
        (None, "updated"),
        (1, "unchanged"),
        (2, "unchanged"),
        (7, "inserted"),
        (10, "unchanged"),
        (60, "unchanged"),
    ]
    assert get_preserved_partitions(table.bars, files_before) == {
        "year=2023/month=12",
        "year=2024/month=3",
        "year=2024/month=5",
    }

    # Replaying the same or older deliveries must not restore the withdrawn bar or change any file.
    merged_rows = collect_sorted_rows(table.bars.read())
    all_files = list_parquet_files(tmp_path)
    for replayed_batch in (changes, HISTORY):
        table.merge(make_dataframe(spark, replayed_batch))
        assert collect_sorted_rows(table.bars.read()) == merged_rows
        assert list_parquet_files(tmp_path) == all_files


def test_correction_rewrites_only_affected_bucket(spark, tmp_path):
    table = PriceTable(spark, str(tmp_path), buckets=4)
    table.merge(
        make_dataframe(
            spark, [make_delivery(f"T{i}", "2024-01-02", 1.0) for i in range(40)]
        )
    )
    files_before = list_parquet_files(tmp_path)
    table.merge(
        make_dataframe(spark, [make_delivery("T7", "2024-01-02", 2.0, **LATER_FETCH)])
    )
    assert (len(files_before), len(files_before & list_parquet_files(tmp_path))) == (
        4,
        3,
    )
    assert collect_sorted_rows(table.bars.read(), "close") == [(1,)] * 39 + [(2,)]


def test_retry_completes_merge_interrupted_after_recording_withdrawal(
    spark, tmp_path, monkeypatch
):
    table = PriceTable(spark, str(tmp_path))
    table.merge(make_dataframe(spark, HISTORY[:1]))
    withdrawal = make_dataframe(
        spark, [make_delivery("A", "2023-12-29", **LATER_FETCH)]
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Dataset, "apply_changes", None)
        table.merge(withdrawal)
    table.merge(withdrawal)
    assert table.bars.read().isEmpty()
    assert len(list_parquet_files(tmp_path / "withdrawals")) == 1


def test_new_deliveries_update_dependent_returns(spark, zone):
    returns = build_returns(current_bars(make_dataframe(spark, HISTORY)), zone)
    files_before = list_parquet_files(returns.path)
    changes = [
        make_delivery("A", "2024-02-01", **LATER_FETCH),
        make_delivery("B", "2024-03-01", 2.0, **LATER_FETCH, volume=5),
        make_delivery("B", "2024-04-01", 3.0, **LATER_FETCH),
        make_delivery("B", "2024-01-02", 1.0, **LATER_FETCH),
    ]
    deliveries = make_dataframe(spark, HISTORY + changes)
    bars = current_bars(deliveries)
    report = maintenance.update_returns(
        returns, deliveries, make_dataframe(spark, changes)
    )

    assert collect_sorted_rows(report, "ticker", "date", "change", "return_1") == [
        ("A", day("2024-02-01"), "deleted", None),
        ("A", day("2024-05-01"), "updated", 2.0),
        ("B", day("2024-04-01"), "inserted", 0.5),
    ]
    columns = DAILY_RETURNS.names
    assert collect_sorted_rows(returns.read(), *columns) == collect_sorted_rows(
        with_returns(bars), *columns
    )
    assert get_preserved_partitions(returns, files_before) == {
        "year=2023/month=12",
        "year=2024/month=1",
    }


def test_updates_use_sufficient_lookback_for_each_ticker(spark, zone):
    *past_dates, today = business_days("2023-01-02", 330)
    closes = {
        "DENSE": {date: 1.0 + i for i, date in enumerate(past_dates)},
        "SPARSE": {date: 1.0 + i for i, date in enumerate(past_dates[::4])},
        "NO_CLOSES": dict.fromkeys(past_dates) | {past_dates[0]: 5.0},
        "JUST_ENOUGH": {past_dates[0]: 5.0} | dict.fromkeys(past_dates[-63:], 7.0),
        "ONE_SHORT": {past_dates[0]: 5.0, past_dates[-63]: None}
        | dict.fromkeys(past_dates[-62:], 7.0),
        "CORRECTED": dict.fromkeys(past_dates, 2.0),
    }
    history = [
        make_delivery(ticker, date, close, volume=1)
        for ticker, series in closes.items()
        for date, close in series.items()
    ]
    changes = [
        make_delivery(ticker, today, 9.0, **LATER_FETCH) for ticker in [*closes, "NEW"]
    ]
    changes.append(make_delivery("CORRECTED", past_dates[3], 3.0, **LATER_FETCH))

    returns = build_returns(current_bars(make_dataframe(spark, history)), zone)
    bars = current_bars(make_dataframe(spark, history + changes))
    columns = DAILY_RETURNS.names
    maintenance.update_returns(returns, bars, make_dataframe(spark, changes))
    assert collect_sorted_rows(returns.read(), *columns) == collect_sorted_rows(
        with_returns(bars), *columns
    )
    assert maintenance.update_returns(
        returns, bars, make_dataframe(spark, [])
    ).isEmpty()


def test_restating_factors_rewrites_only_changed_years(spark, zone):
    def make_factors(values_by_date: dict[str, float]):
        rows = [(day(date), *[value] * 5) for date, value in values_by_date.items()]
        return make_dataframe(spark, rows, DAILY_FACTORS)

    returns = with_returns(current_bars(make_dataframe(spark, HISTORY)))
    panel = build_factor_panel(
        returns, make_factors({"2023-12-29": 0.0, "2024-01-02": 0.1}), zone
    )
    files_before = list_parquet_files(panel.path)

    revised = make_factors({"2023-12-29": -0.0, "2024-01-02": 0.2, "2024-02-01": 0.3})
    report = maintenance.restate_factors(panel, revised)
    assert collect_sorted_rows(report, "ticker", "change", "old_mkt_rf", "mkt_rf") == [
        ("A", "filled", None, 0.3),
        ("A", "revised", 0.1, 0.2),
        ("B", "revised", 0.1, 0.2),
    ]
    columns = FACTOR_PANEL.names
    assert collect_sorted_rows(panel.read(), *columns) == collect_sorted_rows(
        attach_factors(returns, revised), *columns
    )
    assert get_preserved_partitions(panel, files_before) == {"year=2023"}
    assert maintenance.restate_factors(panel, revised).isEmpty()

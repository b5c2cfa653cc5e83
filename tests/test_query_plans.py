"""Test the physical plan properties that the queries rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from marketpanel.market import Market
from marketpanel.operators import queries
from marketpanel.operators.membership import get_current_snapshots
from marketpanel.operators.periods import filter_dates
from marketpanel.plans import maintenance
from marketpanel.plans.refresh import DailyRefresh
from marketpanel.research import queries as research
from marketpanel.schemas import CONSTITUENT_PAGES
from marketpanel.sources.inputs import Inputs
from tests.support import (
    day,
    make_delivery,
    make_dataframe,
    make_constituent_page,
    parse_timestamp,
    collect_sorted_rows,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_shuffle_keys(plan: str) -> list[list[str]]:
    """Return the key columns of each hash or partition ID shuffle, in execution order."""
    partitioning_pattern = "hashpartitioning|shufflepartitionidpassthrough"
    shuffles = re.findall(rf"Arguments: (?:{partitioning_pattern})\((.*), \d+\)", plan)
    return [re.findall(r"(\w+)#", keys) for keys in shuffles]


def test_deliveries_are_deduplicated_before_shuffle_by_ticker(
    spark, sample_dir, plan_of
):
    plan = plan_of(Market(spark, sample_dir).returns())
    assert extract_shuffle_keys(plan) == [["ticker", "date"], ["ticker"]]
    assert "row_number(), 1, Partial" in plan


def test_universe_filter_does_not_shuffle_raw_deliveries_by_ticker(
    spark, sample_dir, plan_of, no_automatic_broadcast
):
    plan = plan_of(queries.restrict_to_universe(spark, sample_dir))
    assert extract_shuffle_keys(plan)[0] == ["ticker", "date"]


def test_panel_broadcasts_factors_and_avoids_python_udfs(
    spark, sample_dir, plan_of, no_automatic_broadcast
):
    plan = plan_of(Market(spark, sample_dir).panel())
    assert "BroadcastHashJoin LeftOuter" in plan
    assert not re.search("SortMergeJoin|Python|Arrow", plan)


def test_membership_join_is_salted_and_does_not_force_broadcast(
    spark, sample_dir, plan_of, no_automatic_broadcast
):
    plan = plan_of(research.equal_weight_index(spark, sample_dir))
    assert "Broadcast" not in plan
    assert ["ticker", "_shard"] in extract_shuffle_keys(plan)


def test_per_ticker_fits_reuse_returns_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(research.value_at_risk(spark, sample_dir))
    assert extract_shuffle_keys(plan) == [["ticker", "date"], ["ticker"]]


def test_incremental_update_filters_deliveries_before_deduplication(
    spark, sample_dir, zone, plan_of, monkeypatch
):
    input_plans = []
    original_current_bars = maintenance.current_bars

    def capture_plan_and_deduplicate(df):
        input_plans.append(plan_of(df))
        return original_current_bars(df)

    monkeypatch.setattr(maintenance, "current_bars", capture_plan_and_deduplicate)
    deliveries = Inputs(spark, sample_dir).price_bars()
    new_deliveries = make_dataframe(spark, [make_delivery("NEW", "2024-01-02", 1.0)])
    maintenance.update_returns(zone["returns"].create(), deliveries, new_deliveries)
    assert (
        "EqualTo(ticker,NEW)" in input_plans[0]
        and "GreaterThanOrEqual(date," in input_plans[0]
    )
    assert not extract_shuffle_keys(input_plans[0])


def test_transform_stage_shuffles_only_for_returns(
    spark, tmp_path, plan_of, monkeypatch
):
    refresh = DailyRefresh.below(
        str(tmp_path), Inputs(spark, str(tmp_path)), day("2024-02-01")
    )
    refresh.unprocessed["prices"].write(
        make_dataframe(spark, [make_delivery("A", "2024-01-02", 1.0)])
    )
    refresh.unprocessed["factors"].create()
    shuffles = []
    original_write = DataFrameWriter.parquet

    def capture_shuffles_and_write(writer, path):
        shuffles.append(extract_shuffle_keys(plan_of(writer._df)))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_shuffles_and_write)
    refresh.transform()
    assert shuffles == [[], [["ticker"], ["_task"]], []]


def test_older_pages_are_parsed_only_when_latest_has_no_tickers(spark):
    responses = [
        (1, make_constituent_page("A")),
        (1, make_constituent_page("B")),
        (2, make_constituent_page("C")),
        (2, "Not found"),
    ]
    pages = [
        (page_id, list_id, parse_timestamp("2024-01-01"), html)
        for page_id, (list_id, html) in enumerate(responses)
    ]
    snapshots = get_current_snapshots(make_dataframe(spark, pages, CONSTITUENT_PAGES))
    assert set(collect_sorted_rows(snapshots, "page_id")) == {(1,), (2,), (3,)}


def test_top_movers_apply_partial_limit_before_shuffle(spark, sample_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        research.top_movers(spark, sample_dir)
    )


def test_wide_to_long_needs_no_shuffle(spark, sample_dir, plan_of):
    assert "Exchange" not in plan_of(queries.wide_to_long(spark, sample_dir))


def test_scan_uses_date_predicate_pushdown_and_column_pruning(
    spark, sample_dir, plan_of
):
    plan = plan_of(queries.filter_date_range(spark, sample_dir))
    assert "GreaterThanOrEqual(date,2010-01-01), LessThan(date,2024-08-09)" in plan
    plan = plan_of(queries.distinct_periods(spark, sample_dir))
    assert (
        "ReadSchema: struct<ticker:string,date:date,fetched_at:timestamp_ntz>" in plan
    )


def test_date_filter_prunes_dataset_partitions(spark, zone, plan_of):
    dates = ["2023-11-30", "2023-12-14", "2023-12-15", "2024-01-31", "2024-02-01"]
    zone["prices"].write(
        make_dataframe(spark, [make_delivery("A", date, 1.0) for date in dates])
    )
    filtered_df = filter_dates(
        zone["prices"].read(), day("2023-12-15"), day("2024-02-01")
    )
    assert collect_sorted_rows(filtered_df, "date") == [
        (day("2023-12-15"),),
        (day("2024-01-31"),),
    ]
    assert re.search(
        r"PartitionFilters: .*>= \[2023,12\].*<= \[2024,1\]", plan_of(filtered_df)
    )

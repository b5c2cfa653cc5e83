"""Tests that reporting a merge's changes does not shuffle unchanged month partitions."""

from marketpanel.plans.price_table import PriceTable
from tests.support import make_delivery, make_dataframe, collect_sorted_rows
from tests.usage import generate_synthetic_deliveries, measured


def test_merge_report_joins_only_changed_partitions(
    spark, tmp_path, no_automatic_broadcast
):
    table = PriceTable(spark, str(tmp_path))
    table.merge(generate_synthetic_deliveries(spark, 100, 60))
    correction = make_dataframe(
        spark, [make_delivery("T1", "2023-03-01", 7.0, fetch_id=2)]
    )
    with measured(spark) as usage:
        changes = collect_sorted_rows(table.merge_and_compare(correction), "change")
    assert changes == [("unchanged",)] * 5999 + [("updated",)]
    assert usage.shuffled_rows < 600

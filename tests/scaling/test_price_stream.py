"""A merge shuffles each bar at most once, and stored bars only in months with key conflicts."""

import math

import pytest
from pyspark.sql import functions as F

from marketpanel.operators.ordered_groups import MAX_GROUP_ROWS_SETTING
from marketpanel.session import configured
from marketpanel.streaming.prices import PriceStream
from marketpanel.tasks import ROWS_PER_TASK_SETTING
from tests.support import make_delivery, make_dataframe, collect_sorted_rows
from tests.usage import generate_synthetic_deliveries, measured


def test_merge_shuffles_only_conflicting_months_once(
    spark, tmp_path, no_automatic_broadcast
):
    job = PriceStream(spark, str(tmp_path))
    bars = generate_synthetic_deliveries(spark, 100, 90)
    changes = bars.filter("ticker = 'T0' OR date = '2023-01-31'").withColumn(
        "fetch_id", F.expr("2L")
    )
    with configured(spark, {ROWS_PER_TASK_SETTING: "1000"}):
        job.process(bars.filter("ticker != 'T0'"), 0)
        with measured(spark) as usage:
            job.process(changes, 1)
    assert usage.shuffled_rows < 1.3 * 100 * 31
    assert collect_sorted_rows(job.read().groupBy("fetch_id").count()) == [
        (1, 9000 - 189),
        (2, 189),
    ]


def test_skewed_key_is_deduplicated_before_shuffle(spark, tmp_path, tiny_tasks):
    overrides = {"ticker": F.lit("A"), "fetch_id": F.col("volume")}
    job = PriceStream(spark, str(tmp_path))
    with measured(spark) as usage:
        job.process(
            generate_synthetic_deliveries(spark, 5000, 1).withColumns(overrides), 0
        )
    assert usage.shuffled_rows < 100
    assert collect_sorted_rows(job.read(), "fetch_id") == [(4999,)]


def test_merge_planning_scans_batch_once(spark, tmp_path):
    job = PriceStream(spark, str(tmp_path))
    with measured(spark) as usage:
        job.process(generate_synthetic_deliveries(spark, 100, 90), 0)
    # One scan each to quarantine, summarize, select the latest versions and write them.
    assert usage.read_rows < 4.5 * 100 * 90
    assert job.read().count() == 100 * 90


@pytest.mark.parametrize("group_rows", ["1", "1000"])
def test_merge_handles_null_keys_duplicates_and_empty_deliveries(
    spark, tmp_path, group_rows
):
    null_key_rows = [
        make_delivery(None, "2024-01-31", 1.0),
        make_delivery("A", None, 1.0),
    ]
    initial_rows = [
        make_delivery(ticker, "2024-01-31", 1.0) for ticker in ("A", "B", "")
    ]
    initial_rows += [
        make_delivery("A", "2024-02-01", 2.0),
        make_delivery("A", "2024-03-01", fetch_id=3),
    ]
    changes = [
        make_delivery("A", "2024-01-31", math.nan, fetch_id=2),
        make_delivery("", "2024-01-31", 3.0, fetch_id=2),
        make_delivery("A", "2024-02-01", 9.0, fetch_id=0),
        make_delivery("A", "2024-02-02", 4.0),
        make_delivery("A", "2024-03-01", 9.0, fetch_id=2),
    ]
    job = PriceStream(spark, str(tmp_path))
    with configured(spark, {MAX_GROUP_ROWS_SETTING: group_rows}):
        for batch_id, batch in enumerate(
            [[], initial_rows * 2, null_key_rows * 2, changes * 2]
        ):
            job.process(make_dataframe(spark, batch), batch_id)
    assert collect_sorted_rows(job.read(), "ticker", "close") == [
        ("", 3),
        ("A", 2),
        ("A", 4),
        ("B", 1),
    ]
    assert job.quarantine.read().count() == 4

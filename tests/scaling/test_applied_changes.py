"""Tests that applying changes to a dataset shuffles the rewritten month partitions only once."""

from pyspark.sql import functions as F

from marketpanel.schemas import BAR_KEY
from tests.support import collect_sorted_rows
from tests.usage import generate_synthetic_deliveries, measured


def test_rewritten_partitions_are_shuffled_once(spark, zone, no_automatic_broadcast):
    bars = generate_synthetic_deliveries(spark, 100, 59)
    prices = zone["prices"]
    prices.write(bars)
    outdated = bars.filter("date IN ('2023-01-05', '2023-01-06')")
    replacements = outdated.filter("date = '2023-01-05'").withColumn(
        "close", F.lit(0.0)
    )
    with measured(spark) as usage:
        prices.apply_changes(outdated.select(*BAR_KEY), replacements)
    assert usage.shuffled_rows < 1.2 * 100 * 31
    counts = prices.read().groupBy(F.col("close") == 0).count()
    assert collect_sorted_rows(counts) == [(False, 5700), (True, 100)]

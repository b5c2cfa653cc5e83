"""The nearest-neighbor search does not replicate a vector for every cell it probes."""

from pyspark.sql import functions as F

from marketpanel.research.similarity import similar_tickers
from tests.usage import generate_synthetic_deliveries, measured


def test_shuffle_size_stays_bounded_with_many_cells(spark):
    noise = F.hash("ticker", "date") / 2.0**31 / 10
    returns = generate_synthetic_deliveries(spark, 360, 200).withColumn(
        "return_1", noise
    )
    with measured(spark) as usage:
        assert len(similar_tickers(returns, tile_size=20).collect()) == 360 * 5
    assert usage.shuffled_bytes < 35 * 360 * 200 * 8

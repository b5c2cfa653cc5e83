"""The quote board shuffles only the quotes that can appear on it."""

from marketpanel.streaming.prices import QuoteBoardStream
from tests.support import day, collect_sorted_rows
from tests.usage import generate_synthetic_deliveries, measured


def test_batch_is_shuffled_once_for_prices_and_quote_board(spark, tmp_path):
    job = QuoteBoardStream(spark, str(tmp_path))
    with measured(spark) as usage:
        job.process(generate_synthetic_deliveries(spark, 40, 120), 0)
    assert usage.shuffled_rows < 1.3 * 40 * 120
    quote_dates = collect_sorted_rows(job.read(), "date", "previous_date")
    assert quote_dates == [(day("2023-04-30"), day("2023-04-29"))] * 40

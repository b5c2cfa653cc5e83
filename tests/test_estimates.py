"""The approximate queries stay within their error bounds."""

import math

import numpy as np

from marketpanel.quality.queries import approx_distinct_bars
from marketpanel.research.queries import approx_return_quantiles
from marketpanel.schemas import HORIZONS
from tests.support import run_reference_sql


def test_distinct_estimates_are_within_five_percent(spark, market_dir):
    exact = run_reference_sql(market_dir, "exact_distinct_bars")
    estimates = approx_distinct_bars(spark, market_dir).toPandas()
    joined = estimates.merge(exact, on=["year", "month", "row_count"])
    assert len(joined) == len(estimates) == len(exact)
    for entity in ("ticker", "bar"):
        exact_counts = joined[f"{entity}_count"]
        assert (
            abs(joined[f"{entity}_estimate"] - exact_counts)
            <= np.maximum(0.05 * exact_counts, 2)
        ).all()


def test_quantile_estimates_are_within_rank_error_bound(spark, market_dir):
    returns = run_reference_sql(market_dir, "daily_returns")
    expected = {
        (year, horizon): values
        for year, rows in returns.groupby([date.year for date in returns.date])
        for horizon in HORIZONS
        if len(values := np.sort(rows[f"return_{horizon}"].dropna()))
    }
    actual = approx_return_quantiles(spark, market_dir).collect()
    assert len(actual) == len(expected)
    for year, horizon, count, *estimates in actual:
        values = expected[year, horizon]
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.01, 0.05, 0.5, 0.95, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.002) * count), 1)
            max_rank = min(math.ceil((quantile + 0.002) * count) + 1, count)
            assert (
                values[min_rank - 1] - 1e-12 <= estimate <= values[max_rank - 1] + 1e-12
            )

"""Test the operators with hand-computed examples and property-based tests."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from marketpanel.operators.deliveries import drop_empty_bars
from marketpanel.operators.histories import map_histories
from marketpanel.operators.joins import attach_factors, join_members
from marketpanel.operators.ordered_groups import (
    RangePartitionedGroups,
    SinglePartitionGroups,
    choose_group_strategy,
    percentile_from_ranks,
)
from marketpanel.operators.periods import MonthRange
from marketpanel.operators.reshape import bars_to_columns, columns_to_bars
from marketpanel.operators.returns import with_returns
from marketpanel.schemas import BARS, DAILY_FACTORS, MEASURES
from marketpanel.session import configured
from tests.support import (
    day,
    make_delivery,
    make_dataframe,
    collect_sorted_rows,
    business_days,
)

CLOSES_SCHEMA = "ticker string, date date, close double"
few_examples = settings(max_examples=6, deadline=None, database=None, derandomize=True)
prices = st.none() | st.floats(0.01, 1000)


def test_returns_match_hand_computed_values(spark):
    expected = [
        ("AAA", day("2023-12-27"), 100.0, None, None),
        ("AAA", day("2023-12-28"), 110.0, 0.1, None),
        ("AAA", day("2023-12-29"), None, 0.0, None),
        ("AAA", day("2024-01-02"), 121.0, 0.1, None),
        ("AAA", day("2024-01-03"), 121.0, 0.0, None),
        ("AAA", day("2024-01-04"), 161.051, 0.331, 0.1),
        ("BBB", day("2024-01-02"), None, None, None),
        ("BBB", day("2024-01-03"), 50.0, None, None),
        ("BBB", day("2024-01-04"), 0.0, -1.0, None),
        ("BBB", day("2024-01-05"), 5.0, None, None),
        ("BBB", day("2024-01-08"), math.nan, 0.0, None),
        ("BBB", day("2024-01-09"), -5.0, -2.0, None),
        ("BBB", day("2024-01-10"), -10.0, 1.0, None),
    ]
    bars = make_dataframe(
        spark, [row[:3] for row in reversed(expected)], CLOSES_SCHEMA
    ).repartition(3)
    for actual_row, expected_row in zip(
        collect_sorted_rows(with_returns(bars, [1, 5])), expected, strict=True
    ):
        assert actual_row[:2] == expected_row[:2]
        assert actual_row[2:] == pytest.approx(expected_row[2:], abs=1e-12, nan_ok=True)


def test_returns_reject_lags_below_one(spark):
    with pytest.raises(ValueError, match="at least 1"):
        with_returns(make_dataframe(spark, [], CLOSES_SCHEMA), [5, 0])


@few_examples
@given(closes=st.lists(prices, min_size=8, max_size=30), scale=st.floats(0.001, 1000))
def test_mean_returns_are_geometric_and_scale_invariant(spark, closes, scale):
    rows = [
        (ticker, date, close and close * multiplier)
        for ticker, multiplier in (("plain", 1), ("scaled", scale))
        for date, close in zip(business_days("2023-12-20", len(closes)), closes)
    ]
    returns = (
        with_returns(make_dataframe(spark, rows, CLOSES_SCHEMA), [1, 5])
        .toPandas()
        .sort_values("date")
    )
    unscaled, scaled = (rows for _, rows in returns.groupby("ticker"))
    assert_allclose(scaled.return_5, unscaled.return_5, atol=1e-12)
    assert_allclose(
        (1 + unscaled.return_5) ** 5,
        (1 + unscaled.return_1).rolling(5).apply(math.prod),
    )


@few_examples
@given(
    st.dictionaries(
        st.tuples(
            st.sampled_from(["A", "BRK.B", "X`__Y"]),
            st.sampled_from(business_days("2024", 3)),
        ),
        st.tuples(*[prices] * 5, st.none() | st.integers(-(2**63), 2**63 - 1)),
        min_size=2,
    )
)
def test_pivot_round_trip_preserves_non_empty_bars(spark, measures):
    bars = make_dataframe(
        spark, [(*key, *values) for key, values in measures.items()], BARS
    )
    wide_df = bars_to_columns(bars, ["A", "BRK.B", "X`__Y", "NONE"], MEASURES)
    assert len(wide_df.columns) == 25
    assert collect_sorted_rows(
        columns_to_bars(wide_df), *BARS.names
    ) == collect_sorted_rows(drop_empty_bars(bars))


def test_factors_join_on_exact_date(spark):
    bars = make_dataframe(
        spark,
        [make_delivery("A", "2024-01-02", 1.0), make_delivery("A", "2024-01-03", 1.0)],
    )
    factors = make_dataframe(
        spark, [(day(f"2024-01-0{n}"), *[n / 100] * 5) for n in (1, 2)], DAILY_FACTORS
    )
    assert collect_sorted_rows(attach_factors(bars, factors), "date", "smb") == [
        (day("2024-01-02"), 0.02),
        (day("2024-01-03"), None),
    ]


def test_salted_join_on_skewed_ticker_does_not_drop_or_duplicate_rows(spark):
    members = [
        *((list_id, "HOT") for list_id in range(40)),
        (0, "COLD"),
        (1, "UNPRICED"),
    ]
    rows = [
        (ticker, value) for ticker in ("HOT", "COLD", "UNLISTED") for value in (1, 2)
    ]
    joined_df = join_members(
        make_dataframe(spark, rows, "ticker string, value int"),
        make_dataframe(spark, members, "list_id long, ticker string"),
        lists_per_task=4,
    )
    assert collect_sorted_rows(joined_df, "list_id", "ticker", "value") == sorted(
        (list_id, ticker, value)
        for list_id, member_ticker in members
        for ticker, value in rows
        if ticker == member_ticker
    )


def test_histories_are_complete_and_sorted_across_arrow_batches(spark):
    lengths = {"A": 7, "B": 1, "C": 3, "D": 2, "": 6}
    rows = [
        (ticker, date, float(i))
        for ticker, length in lengths.items()
        for i, date in enumerate(business_days("2024-01-01", length))
    ]

    def format_closes_unless_three_rows(history):
        return (
            None
            if len(history["close"]) == 3
            else {"closes": [str(history["close"].tolist())]}
        )

    spark_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        "spark.sql.shuffle.partitions": "1",
    }
    bars = make_dataframe(spark, rows[::-1], CLOSES_SCHEMA)
    with configured(spark, spark_conf):
        actual = map_histories(
            bars, format_closes_unless_three_rows, "closes string", min_rows=2
        )
        assert dict(collect_sorted_rows(actual)) == {
            ticker: str(list(map(float, range(lengths[ticker]))))
            for ticker in ("A", "D", "")
        }


def test_month_range_spans_year_boundary():
    months = MonthRange((2023, 11), (2024, 1))
    assert list(months) == [(2023, 11), (2023, 12), (2024, 1)]
    assert (months.start, months.end) == (day("2023-11-01"), day("2024-02-01"))
    assert MonthRange((2023, 12), (2023, 12)).end == day("2024-01-01")
    with pytest.raises(ValueError, match="later than"):
        MonthRange((2024, 2), (2024, 1))


@pytest.mark.parametrize(
    "groups",
    [SinglePartitionGroups(), RangePartitionedGroups()],
    ids=["whole", "split"],
)
def test_ordered_groups_match_pandas(spark, groups):
    # Skewed input: most rows share one key, and most rows with that key share one value.
    df = spark.range(300).select(
        "id",
        F.when(F.col("id") < 280, 0).otherwise(F.col("id") % 7).alias("key"),
        F.when(F.col("id") % 3 > 0, 0.0).otherwise(F.hash("id") % 20).alias("value"),
    )
    expected = df.toPandas().sort_values(["value", "id"]).set_index("id")
    by_key = expected.groupby("key").value
    sort_keys = ["value", "id"]

    numbered_df = groups.numbered(df, ["key"], sort_keys)
    ranked_df = groups.ranked(df, ["key"], "value")
    actual = groups.shifted(ranked_df, ["key"], sort_keys, "value", -1, "last")
    actual = (
        actual.join(numbered_df.drop("key", "value"), "id").toPandas().set_index("id")
    )
    actual = actual.loc[expected.index]
    assert_allclose(actual.position, by_key.cumcount() + 1)
    assert_allclose(actual.group_size, by_key.transform("size"))
    assert_allclose(actual.value_below, by_key.rank(method="min") - 1)
    assert_allclose(actual.value_above, by_key.rank(method="min", ascending=False) - 1)
    assert_allclose(actual["last"], by_key.shift())

    percentiles = numbered_df.groupBy("key").agg(percentile_from_ranks("value", 0.9))
    assert_allclose(
        [value for _, value in collect_sorted_rows(percentiles)], by_key.quantile(0.9)
    )


def test_range_partitioning_is_used_only_when_a_group_is_too_large(spark, tiny_tasks):
    df = spark.range(4).withColumn("pair", F.col("id") % 2)
    assert isinstance(choose_group_strategy(df, ["id"]), SinglePartitionGroups)
    assert isinstance(choose_group_strategy(df, ["pair"]), RangePartitionedGroups)

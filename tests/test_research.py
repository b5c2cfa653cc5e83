"""Test monthly data, risk, cross-sections, signals and indexes against hand-computed results."""

import math

import numpy as np
import pytest

from marketpanel.market import Market
from marketpanel.research import cross_section, indexes, monthly, risk, signals
from marketpanel.research.risk_model import RiskModel
from marketpanel.schemas import CONSTITUENT_PAGES, DAILY_FACTORS, FACTOR_PANEL, FACTORS
from marketpanel.sources.index_pages import parse_pages
from tests.support import (
    approx_rows,
    day,
    make_dataframe,
    make_constituent_page,
    parse_timestamp,
    run_reference_sql,
    collect_sorted_rows,
    business_days,
)

DAYS = business_days("2024-01-01", 260)
MON, TUE, WED, THU, FRI = DAYS[:5]
FEB, APR = day("2024-02-01"), day("2024-04-01")


@pytest.fixture
def panel(spark):
    """Return a panel factory that fills ticker, date and `columns`, leaving other columns null."""

    def make_panel(columns: str, rows: list[tuple]):
        column_names = ["ticker", "date", *columns.split()]
        return make_dataframe(
            spark, [dict(zip(column_names, row)) for row in rows], FACTOR_PANEL
        )

    return make_panel


def make_series_rows(ticker: str, values: list) -> list[tuple]:
    return [(ticker, date, value) for date, value in zip(DAYS, values)]


def test_monthly_bars_ignore_nulls_per_column(panel):
    rows = [("A", MON, None, 9, 0, 5, 1), ("A", TUE, 2, 7, -1, 6, None)]
    rows.append(("A", WED, 3, None, None, None, 4))
    actual = collect_sorted_rows(
        monthly.monthly_bars(panel("open high low close volume", rows))
    )
    assert actual == [("A", 2024, 1, 2, 9, -1, 6, None, 5, 3, MON, WED)]


def test_monthly_returns_require_previous_month_and_factors_are_compounded(
    spark, panel
):
    bars = panel("close", [("A", MON, 1), ("A", TUE, 2), ("A", FEB, 3), ("A", APR, 6)])
    factors = make_dataframe(
        spark, [(THU, *[0.1] * 5), (FRI, *[0.2] * 5)], DAILY_FACTORS
    )
    monthly_df = monthly.monthly_panel(bars, factors)
    actual = collect_sorted_rows(
        monthly_df, "month", "month_return", "hml", "factor_days"
    )
    assert actual == approx_rows(
        [(1, None, 0.32, 2), (2, 0.5, None, 0), (4, None, None, 0)]
    )


def test_rolling_volatility_requires_full_window(panel):
    actual = risk.rolling_volatility(
        panel("return_1", make_series_rows("A", [0.1] * 21 + [0.31, None]))
    )
    # One value is 0.21 above twenty identical values, so the variance is 0.21 ** 2 / 21.
    expected = [None] * 20 + [0, math.sqrt(252 * 0.0021), None]
    assert collect_sorted_rows(actual, "date", "volatility_21") == approx_rows(
        zip(DAYS, expected)
    )


def test_ewma_volatility_does_not_decay_over_missing_returns(panel):
    actual = risk.ewma_volatility(
        panel("return_1", make_series_rows("A", [None, 0.1, None, -0.2]))
    )
    expected = [(TUE, math.sqrt(252 * 0.01)), (THU, math.sqrt(252 * 0.0118))]
    assert collect_sorted_rows(actual, "date", "volatility") == approx_rows(expected)


def test_value_at_risk_uses_prior_returns_and_strict_breach_threshold(panel):
    returns = [-0.5, -0.4, -0.3, -0.2, -0.1] + [0] * 95 + [-0.1, -0.11]
    assert collect_sorted_rows(
        risk.value_at_risk(panel("return_1", make_series_rows("A", returns)))
    ) == approx_rows(
        [
            ("A", DAYS[100], -0.1, 0.1, 0.3, False),
            ("A", DAYS[101], -0.11, 0.1, 1.6 / 6, True),
        ]
    )


def test_max_drawdown_breaks_ties_by_earliest_date(panel):
    rows = (
        make_series_rows("A", [4, 4, 2, -1, 4, 8, 4])
        + make_series_rows("B", [2, 1])
        + make_series_rows("C", [1, 2])
    )
    assert collect_sorted_rows(risk.max_drawdown(panel("adj_close", rows))) == [
        ("A", 0.5, MON, WED, FRI),
        ("B", 0.5, MON, TUE, None),
        ("C", 0, None, None, None),
    ]


def test_top_movers_ignore_floating_point_noise_and_break_ties_by_ticker(panel):
    returns = {
        "a": 0.1 + 1e-13,
        "B": 0.1,
        "C": 0.05,
        "D": 0,
        "E": None,
        "F": -0.1,
        "G": -0.2,
    }
    actual = cross_section.top_movers(
        panel("return_1", [(t, MON, r) for t, r in returns.items()]), 2
    )
    expected = [("down", 1, "G"), ("down", 2, "F"), ("up", 1, "B"), ("up", 2, "a")]
    assert collect_sorted_rows(actual, "side", "place", "ticker") == expected


def test_equal_traded_values_have_same_liquidity_rank(panel):
    rows = [("A", MON, 2, 10), ("A", TUE, 1, 20), ("B", MON, 4, 10), ("C", MON, 1, 20)]
    rows += [("C", TUE, 1, -5), ("D", MON, 0, 9), ("A", FEB, 1, 0)]
    assert collect_sorted_rows(
        cross_section.liquidity_rank(panel("close volume", rows)).drop("year")
    ) == [
        (1, "A", 2, 40, 1, 0.4),
        (1, "B", 1, 40, 1, 0.4),
        (1, "C", 1, 20, 3, 0.2),
        (2, "A", 1, 0, 1, None),
    ]


def test_standard_scores_winsorize_at_interpolated_percentiles(panel):
    rows = [
        ("A", MON, 0),
        ("B", MON, 1),
        ("C", MON, 2),
        ("A", TUE, 0.1),
        ("B", TUE, 0.1),
    ]
    actual = collect_sorted_rows(
        cross_section.standard_scores(panel("return_21", rows)), "clipped", "z_score"
    )
    assert actual == approx_rows(
        [(0.02, -1), (0.1, None), (0.1, None), (1, 0), (1.98, 1)]
    )


def test_sector_median_is_interpolated_for_even_counts(spark, panel):
    rows = [
        (ticker, MON, daily_return)
        for ticker, daily_return in zip("ABCDEF", [1, 2, 4, 9, None, 7])
    ]
    sectors = make_dataframe(
        spark, [(ticker, "Tech") for ticker in "ABCDE"], "ticker string, sector string"
    )
    actual = collect_sorted_rows(
        cross_section.sector_returns(panel("return_1", rows), sectors)
    )
    assert actual == [("Tech", MON, 4, 4, 3), ("unknown", MON, 1, 7, 7)]


def test_quintiles_break_ties_by_ticker_and_hold_for_a_month(panel):
    rows = [
        (ticker, TUE, signal, 10)
        for ticker, signal in zip("ABCDEF", [1, 2, 2, 3, 4, 5])
    ]
    rows += [
        ("A", MON, 9, 1),
        ("B", FEB, None, 12),
        ("C", FEB, None, 5),
        ("F", APR, None, 20),
    ]
    actual = signals.momentum_quintiles(panel("return_63 adj_close", rows)).drop(
        "year", "month"
    )
    quintiles_without_returns = [
        (quintile, 1, quintile, 0, None) for quintile in (3, 4, 5)
    ]
    assert collect_sorted_rows(actual) == approx_rows(
        [(1, 2, 1.5, 1, 0.2), (2, 1, 2, 1, -0.5), *quintiles_without_returns]
    )


def test_rank_correlation_uses_average_rank_for_ties(panel):
    rows = [
        (ticker, MON, signal, 7) for ticker, signal in zip("ABCDE", [1, 1, 3, 4, 50])
    ]
    rows += [
        (ticker, TUE, outcome) for ticker, outcome in zip("ABCDE", [5, 4, 3, 2, 1])
    ]
    # The signal ranks are 1.5, 1.5, 3, 4 and 5, so the correlation is -9.5 / sqrt(9.5 * 10).
    actual = collect_sorted_rows(
        signals.signal_rank_correlation(panel("return_1 return_5", rows))
    )
    assert actual == approx_rows([(MON, 1, 5, -math.sqrt(0.95)), (MON, 5, 5, None)])


def test_equal_weight_index_excludes_outliers_and_compounds_returns(spark, panel):
    rows = (
        make_series_rows("A", [0.3, 0.4, 0])
        + make_series_rows("B", [-0.1, -0.2])
        + make_series_rows("UNLISTED", [0.1])
    )
    members = make_dataframe(spark, [(1, "A"), (1, "B")], "list_id long, ticker string")
    assert collect_sorted_rows(
        indexes.equal_weight_index(panel("return_1", rows), members)
    ) == approx_rows(
        [
            (1, MON, 2, 1, 1, 0.1, 110),
            (1, TUE, 1, 0, 1, -0.2, 88),
            (1, WED, 1, 0, 0, 0, 88),
        ]
    )


def test_survivorship_bias_reflects_loss_of_removed_constituent(spark, panel):
    pages = [(1, 1, parse_timestamp("2024-01-01"), make_constituent_page("A", "B"))]
    pages.append((2, 1, parse_timestamp("2024-06-01"), make_constituent_page("A")))
    snapshots = parse_pages(make_dataframe(spark, pages, CONSTITUENT_PAGES))
    returns = panel("return_1", [("A", MON, 0.1), ("B", MON, -0.3)])
    actual = collect_sorted_rows(indexes.survivorship_bias(returns, snapshots))
    assert actual == approx_rows([(1, 2024, 1, 0.1, -0.1, 0.2)])


def test_event_day_is_first_trading_day_within_a_week_of_addition(spark, panel):
    rows = [
        ("A", MON, 0.3, 0.1),
        ("A", WED, 0.2, 0.1),
        ("A", THU, 0.2, None),
        ("B", FEB, 1, 0),
    ]
    joined_at = parse_timestamp("2024-01-02 15:00")
    memberships = [
        (1, "A", joined_at, False),
        (2, "A", joined_at, False),
        (3, "A", joined_at, True),
    ]
    schema = "list_id long, ticker string, joined_at timestamp_ntz, founding boolean"
    memberships = make_dataframe(
        spark, [*memberships, (1, "B", joined_at, False)], schema
    )
    actual = collect_sorted_rows(
        indexes.addition_event_study(panel("return_1 mkt_rf", rows), memberships)
    )
    assert actual == approx_rows([(-1, 2, 0.2, 0.2), (0, 2, 0.1, 0.3)])


def test_list_risk_matches_reference_regressions(spark, sample_dir, tmp_path):
    market = Market(spark, sample_dir)
    start_date = day("2023-06-01")
    end_date = day("2024-05-31")
    RiskModel.fit(market.panel(), market.factors(), str(tmp_path))
    actual = RiskModel.load(spark, str(tmp_path)).of_lists(market.snapshots())

    reference_panel = run_reference_sql(sample_dir, "factor_panel").dropna(
        subset=["return_1", *FACTORS]
    )
    fits = {}
    for ticker, history in reference_panel[
        reference_panel.date.between(start_date, end_date)
    ].groupby("ticker"):
        if len(history) >= 60 and history.date.max() >= day("2024-05-01"):
            design = np.column_stack([np.ones(len(history)), history[list(FACTORS)]])
            coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(
                design, history.return_1
            )
            fits[ticker] = [
                *coefficients[1:],
                residual_sum_squares / (len(history) - 6),
            ]
    factors = run_reference_sql(sample_dir, "daily_factors")
    covariance = (
        factors[factors.date.between(start_date, end_date)][list(FACTORS)]
        .cov()
        .to_numpy()
    )
    snapshots = collect_sorted_rows(
        market.snapshots(), "fetched_at", "page_id", "list_id", "tickers"
    )
    members_by_list = {
        list_id: set(members)
        for fetched_at, _, list_id, members in snapshots
        if members and fetched_at.date() <= end_date
    }

    expected = []
    for list_id, tickers in sorted(members_by_list.items()):
        if member_fits := [fits[ticker] for ticker in tickers & fits.keys()]:
            *betas, residual_variance = np.mean(member_fits, axis=0)
            variance_components = 252 * np.append(
                betas * (covariance @ betas), residual_variance / len(member_fits)
            )
            expected.append(
                (
                    list_id,
                    2024,
                    5,
                    len(member_fits),
                    *variance_components,
                    math.sqrt(sum(variance_components)),
                )
            )
    assert expected and collect_sorted_rows(
        actual.filter("year = 2024 AND month = 5")
    ) == approx_rows(expected)

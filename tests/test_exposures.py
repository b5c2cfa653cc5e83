"""Check the factor regressions against reference fits computed with NumPy."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from marketpanel.research import exposures, queries
from marketpanel.schemas import FACTORS
from tests.support import run_reference_sql, business_days

COEFFICIENTS = ["alpha", *exposures.BETAS]


def build_design_matrix(rows: pd.DataFrame, columns=FACTORS) -> np.ndarray:
    return np.column_stack([np.ones(len(rows)), rows[list(columns)]])


def fit_least_squares(
    rows: pd.DataFrame, columns=FACTORS, target="return_1"
) -> np.ndarray:
    return np.linalg.lstsq(
        build_design_matrix(rows, columns), rows[target], rcond=None
    )[0]


def load_valid_days(data_dir: str) -> pd.DataFrame:
    panel = run_reference_sql(data_dir, "factor_panel").dropna(
        subset=["return_1", *FACTORS]
    )
    return panel.assign(period=[date.year * 12 + date.month for date in panel.date])


@pytest.fixture(scope="module")
def histories(awkward_dir) -> dict[str, pd.DataFrame]:
    by_ticker = load_valid_days(awkward_dir).groupby("ticker")
    return {ticker: rows for ticker, rows in by_ticker if len(rows) >= 60}


def test_betas_match_least_squares_fit(spark, awkward_dir, histories):
    fits = queries.factor_betas(spark, awkward_dir).toPandas().set_index("ticker")
    assert set(fits.index) == set(histories)
    for ticker, rows in histories.items():
        expected = fit_least_squares(rows)
        assert fits.day_count[ticker] == len(rows)
        assert_allclose(fits.loc[ticker, COEFFICIENTS], expected, atol=1e-9)
        if rows.return_1.nunique() == 1:
            assert np.isnan(fits.r_squared[ticker])
        elif rows.return_1.std() > 1e-9:
            residuals = rows.return_1 - build_design_matrix(rows) @ expected
            unexplained_share = residuals.var() / rows.return_1.var()
            assert fits.r_squared[ticker] == pytest.approx(1 - unexplained_share)


def test_betas_are_null_for_rank_deficient_design_matrix(spark):
    values = np.random.default_rng(1).normal(0, 0.01, (80, 6))
    full_rank = pd.DataFrame(values, columns=["return_1", *FACTORS]).assign(
        date=business_days("2024-01-01", 80)
    )
    panel = pd.concat(
        [
            full_rank.assign(ticker="sound"),
            full_rank.assign(ticker="constant", smb=0.0037),
            full_rank.assign(ticker="zero", smb=0.0),
            full_rank.assign(ticker="collinear", smb=full_rank.hml - 3 * full_rank.cma),
            full_rank.assign(ticker="short")[:59],
        ]
    )
    fits = exposures.factor_betas(spark.createDataFrame(panel)).collect()
    assert {fit.ticker: set(fit[2:]) == {None} for fit in fits} == {
        "sound": False,
        "constant": True,
        "zero": True,
        "collinear": True,
    }
    robust_fits = exposures.robust_factor_betas(spark.createDataFrame(panel)).toPandas()
    assert len(robust_fits) == 4 and np.isfinite(robust_fits[COEFFICIENTS]).all(
        axis=None
    )


def test_rolling_betas_use_twelve_calendar_month_window(spark, awkward_dir, histories):
    fits = queries.rolling_factor_betas(spark, awkward_dir).collect()
    actual = {(fit.ticker, fit.year * 12 + fit.month): fit for fit in fits}
    windows = {
        (ticker, period): rows[rows.period.between(period - 11, period)]
        for ticker, rows in histories.items()
        for period in rows.period.unique()
    }
    windows = {key: rows for key, rows in windows.items() if len(rows) >= 60}
    assert len(fits) == len(windows)
    for key, rows in windows.items():
        assert actual[key].day_count == len(rows)
        assert_allclose(actual[key][4:], fit_least_squares(rows), atol=1e-9)


def test_attribution_sums_to_return(spark, awkward_dir, histories):
    attribution = queries.return_attribution(spark, awkward_dir).toPandas()
    assert len(attribution) == sum(map(len, histories.values()))
    assert_allclose(
        attribution.iloc[:, 3:].sum(axis=1), attribution.return_1, atol=1e-12
    )
    assert_allclose(attribution.groupby("ticker").residual.sum(), 0, atol=1e-9)

    rows = histories["CCC"].sort_values("date")
    actual = attribution[attribution.ticker == "CCC"].sort_values("date").iloc[:, 3:-1]
    assert_allclose(
        actual, build_design_matrix(rows) * fit_least_squares(rows), atol=1e-12
    )


def test_premia_regress_returns_on_previous_month_betas(spark, market_dir):
    betas = queries.rolling_factor_betas(spark, market_dir).toPandas().dropna()
    betas[COEFFICIENTS] = betas[COEFFICIENTS].clip(-3, 3)
    betas["period"] = betas.year * 12 + betas.month + 1
    returns = run_reference_sql(market_dir, "monthly_factor_panel").dropna(
        subset="month_return"
    )
    returns = returns.assign(
        period=returns.year * 12 + returns.month,
        outcome=returns.month_return.clip(-0.5, 0.5),
    )
    by_month = returns.merge(betas, on=["ticker", "period"]).groupby("period")
    expected = {period: rows for period, rows in by_month if len(rows) >= 8}

    premia = queries.factor_premia(spark, market_dir).collect()
    assert len(premia) == len(expected) > 0
    for fit in premia:
        rows = expected[fit.year * 12 + fit.month]
        assert fit.ticker_count == len(rows)
        assert_allclose(
            fit[3:], fit_least_squares(rows, exposures.BETAS, "outcome"), atol=1e-9
        )


def test_robust_betas_minimize_huber_loss(spark, awkward_dir, histories):
    fits = (
        queries.robust_factor_betas(spark, awkward_dir).toPandas().set_index("ticker")
    )
    assert set(fits.index) == set(histories)
    for ticker, rows in histories.items():
        residuals = (
            rows.return_1 - build_design_matrix(rows) @ fits.loc[ticker, COEFFICIENTS]
        )
        losses = np.where(
            residuals.abs() <= 0.02, residuals**2 / 2, 0.02 * (residuals.abs() - 0.01)
        )
        assert fits.loss[ticker] == pytest.approx(losses.mean())
        assert_allclose(
            build_design_matrix(rows).T @ residuals.clip(-0.02, 0.02) / len(rows),
            0,
            atol=1e-8,
        )

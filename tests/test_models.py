"""Test the models against reference fits, held-out data and synthetic market data."""

import datetime as dt
from itertools import product

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from marketpanel.market import Market
from marketpanel.models import (
    direction,
    next_return,
    queries,
    regimes,
    styles,
    volatility,
)
from marketpanel.models.backtest import WalkForward, yearly_performance
from marketpanel.models.linear import LinearModel
from marketpanel.models.next_return import FEATURES
from marketpanel.research.exposures import BETAS
from marketpanel.schemas import FACTORS
from marketpanel.storage.dataset import read_table
from tests.support import (
    approx_rows,
    day,
    make_dataframe,
    run_reference_sql,
    collect_sorted_rows,
    business_days,
)

CUTOFF = dt.date(2024, 1, 1)
SIGNALS_SCHEMA = (
    "list_id long, ticker string, date date, "
    "prediction double, outcome double, target_date date, market double"
)


def build_design_matrix(features: pd.DataFrame) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features[list(FEATURES)]])


def test_next_returns_match_ridge_regression_trained_on_prior_years(
    spark, sample_dir, tmp_path
):
    labelled = run_reference_sql(sample_dir, "labelled_days")
    predictions = next_return.predict_next_returns(
        Market(spark, sample_dir).panel(), str(tmp_path)
    )
    predictions = predictions.toPandas().set_index(["ticker", "date"])

    predicted_years, predicted_row_count = [], 0
    for year, rows in labelled.groupby([date.year for date in labelled.date]):
        training = labelled.dropna()[lambda pdf: pdf.target_date < dt.date(year, 1, 1)]
        if len(training) >= 100:
            design = build_design_matrix(training)
            ridge = np.diag([0] + [1e-5] * 11) * len(training)
            coefficients = np.linalg.solve(
                design.T @ design + ridge, design.T @ training.target
            )
            actual = predictions.loc[list(zip(rows.ticker, rows.date))]
            assert_allclose(
                actual.prediction, build_design_matrix(rows) @ coefficients, atol=1e-12
            )
            assert_allclose(actual.target, rows.target)
            assert set(actual.training_rows) == {len(training)}
            predicted_years.append((year,))
            predicted_row_count += len(rows)
    assert len(predictions) == predicted_row_count > 0
    assert (
        collect_sorted_rows(read_table(spark, str(tmp_path), "coefficients"), "year")
        == predicted_years
    )


def test_direction_matches_logistic_regression_on_held_out_data(
    spark, market_dir, tmp_path
):
    labelled = run_reference_sql(market_dir, "labelled_days")
    training = labelled.dropna()[lambda pdf: pdf.target_date < CUTOFF]
    design = build_design_matrix(training)
    coefficients = np.zeros(12)
    for _ in range(10):
        probability = 1 / (1 + np.exp(-design @ coefficients))
        hessian = (design.T * probability * (1 - probability)) @ design
        coefficients += np.linalg.solve(
            hessian, design.T @ ((training.target > 0) - probability)
        )

    actual = direction.predict_direction(
        Market(spark, market_dir).panel(), str(tmp_path), CUTOFF
    )
    actual = actual.toPandas().merge(labelled, on=["ticker", "date"])
    assert len(actual) == (labelled.date >= CUTOFF).sum()
    assert actual.went_up.isna().equals(actual.target.isna())
    expected = 1 / (1 + np.exp(-build_design_matrix(actual) @ coefficients))
    assert_allclose(actual.probability, expected, atol=1e-3)

    holdout = actual.dropna()
    log_loss = -np.log(
        np.where(holdout.target > 0, holdout.probability, 1 - holdout.probability)
    ).mean()
    assert read_table(
        spark, str(tmp_path), "metrics"
    ).first().log_loss == pytest.approx(log_loss)

    loaded_model = LinearModel.load(spark, str(tmp_path))
    rescored = (
        spark.createDataFrame(holdout[:5])
        .select(direction.probability_up(loaded_model))
        .toPandas()
    )
    assert_allclose(rescored.iloc[:, 0], holdout.probability[:5])


def test_direction_probability_is_half_for_single_class_training_data(spark):
    features_df = spark.range(5).select(*(F.rand(1).alias(name) for name in FEATURES))
    model = direction.fit_direction(features_df.withColumn("went_up", F.lit(True)))
    assert set(
        collect_sorted_rows(features_df.select(direction.probability_up(model)))
    ) == {(0.5,)}


def test_volatility_forecast_beats_naive_baseline(spark, market_dir, tmp_path):
    returns = Market(spark, market_dir).returns()
    actual = volatility.forecast_volatility(returns, str(tmp_path), CUTOFF).toPandas()
    sort_keys = ["ticker", "year", "month"]
    actual = actual.sort_values(sort_keys, ignore_index=True)
    expected = run_reference_sql(market_dir, "monthly_volatility").query("year >= 2024")
    pd.testing.assert_frame_equal(
        actual.iloc[:, :5], expected.sort_values(sort_keys, ignore_index=True)
    )

    metrics = read_table(spark, str(tmp_path), "metrics").first()
    assert metrics.model_error == pytest.approx(
        (actual.forecast - actual.next_month).abs().mean()
    )
    assert metrics.model_error <= 0.95 * metrics.naive_error
    assert np.isfinite(actual.forecast).all() and actual.forecast.min() >= 0

    returns_before_march = returns.where(F.col("date") < day("2024-03-01"))
    earlier_forecasts = volatility.forecast_volatility(
        returns_before_march, str(tmp_path), CUTOFF
    ).toPandas()
    assert_allclose(
        earlier_forecasts.sort_values(sort_keys).forecast,
        actual[actual.month < 3].forecast,
    )


def test_volatility_fits_small_training_set_and_warns_when_empty(
    spark, sample_dir, caplog
):
    monthly_df = volatility.monthly_volatility(Market(spark, sample_dir).returns())
    assert (
        len(
            volatility.fit_volatility(
                monthly_df.where("year = 2023 AND month = 6")
            ).slopes
        )
        > 1
    )
    assert not caplog.text
    assert volatility.fit_volatility(monthly_df.limit(0)).slopes == {"log_month": 1.0}
    assert "No month to learn from" in caplog.text


def test_garch_loss_is_no_worse_than_exhaustive_grid_search(spark, awkward_dir):
    def evaluate_garch(squared_returns: np.ndarray, a: np.ndarray, b: np.ndarray):
        variance, total_loss = squared_returns.mean(), 0
        for squared_return in squared_returns:
            total_loss += np.log(variance) + squared_return / variance
            variance = (
                squared_returns.mean() * (1 - a - b) + a * squared_return + b * variance
            )
        return total_loss / len(squared_returns), variance

    returns = (
        run_reference_sql(awkward_dir, "limited_returns")
        .sort_values("date")
        .groupby("ticker")
    )
    series = {
        t: r.to_numpy() ** 2 for t, r in returns.return_1 if len(r) >= 250 and r.any()
    }
    grid = (
        np.array([pair for pair in product(range(50), repeat=2) if sum(pair) < 50]).T
        * 0.02
    )

    fits = queries.garch_fit(spark, awkward_dir).collect()
    assert sorted(fit.ticker for fit in fits) == sorted(series)
    for fit in fits:
        squared_returns = series[fit.ticker]
        assert min(fit.a, fit.b) >= 0 and fit.a + fit.b <= 0.999
        assert fit.day_count == len(squared_returns)
        assert fit.long_run_variance == pytest.approx(squared_returns.mean())
        assert (fit.loss, fit.next_variance) == pytest.approx(
            evaluate_garch(squared_returns, fit.a, fit.b)
        )
        assert fit.loss <= evaluate_garch(squared_returns, *grid)[0].min() + 1e-5


def cluster(
    spark, output_dir, points: np.ndarray, num_partitions: int = 1, **options
) -> pd.DataFrame:
    betas = pd.DataFrame(points, columns=BETAS)
    betas["ticker"] = [f"{i:05}" for i in range(len(points))]
    betas = spark.createDataFrame(betas).repartition(num_partitions)
    assignments = styles.exposure_clusters(betas, str(output_dir), **options).toPandas()
    return assignments.sort_values("ticker", ignore_index=True)


def test_style_clustering_recovers_imbalanced_clusters(spark, tmp_path):
    true_labels = np.repeat(range(5), [2000, 600, 300, 90, 10])
    points = 1.9 * np.eye(5)[true_labels] + np.random.default_rng(2).normal(
        0, 0.03, (3000, 5)
    )
    actual = cluster(spark, tmp_path, points)
    assert len(set(zip(true_labels, actual.cluster))) == len(set(actual.cluster)) == 5

    clipped = pd.DataFrame(points.clip(-2, 2))
    centers = clipped.groupby(actual.cluster).mean().to_numpy()
    assert_allclose(
        actual.distance, np.linalg.norm(clipped - centers[actual.cluster], axis=1)
    )
    stored_centers = (
        read_table(spark, str(tmp_path), "centers").toPandas().sort_values("cluster")
    )
    assert_allclose(stored_centers[list(BETAS)], centers)


def test_style_clustering_converges_and_is_independent_of_partitioning(spark, tmp_path):
    points = np.random.default_rng(4).normal(0, 0.5, (400, 5)).clip(-2, 2)
    actual = cluster(spark, tmp_path, points)
    centers = pd.DataFrame(points).groupby(actual.cluster).mean().to_numpy()
    nearest_cluster = np.linalg.norm(points[:, None] - centers, axis=2).argmin(axis=1)
    assert (nearest_cluster == actual.cluster).mean() >= 0.99
    assert actual.cluster.equals(cluster(spark, tmp_path, points, 3).cluster)


def test_style_clustering_raises_if_not_converged(spark, tmp_path):
    with pytest.raises(ArithmeticError):
        cluster(
            spark,
            tmp_path,
            np.random.default_rng(4).normal(0, 0.5, (400, 5)),
            max_steps=2,
        )


def test_cluster_count_does_not_exceed_distinct_exposures(spark, tmp_path):
    actual = cluster(
        spark, tmp_path, np.array([[2.0] * 5, [9.0] * 5, [0.0] * 5, [np.nan] * 5])
    )
    assert actual.cluster.tolist() in ([0, 0, 1], [1, 1, 0])
    assert not actual.distance.any()


def test_regimes_detect_simulated_stress_despite_missing_factors(spark):
    rng = np.random.default_rng(6)
    dates = business_days("2022-01-03", 400)
    is_stressed = np.isin(np.arange(400) // 40, [2, 6, 9])
    scale = np.where(is_stressed, 0.025, 0.01)[:, None]
    factors = pd.DataFrame(rng.normal(0, scale, (400, 5)), columns=FACTORS).assign(
        date=dates
    )
    returns = pd.DataFrame(rng.normal(0, scale, (400, 20))).assign(date=dates)
    returns = returns.rename(columns=str).melt(
        "date", var_name="ticker", value_name="return_1"
    )

    actual = regimes.market_regimes(
        *map(spark.createDataFrame, (returns, factors[:340]))
    )
    actual = actual.toPandas().sort_values("date")
    assert actual.stress_probability.between(0, 1).all()
    assert ((actual.regime == "stressed") == is_stressed).mean() > 0.98


def test_backtest_charges_for_opening_changing_and_closing_positions(spark):
    monday, tuesday, wednesday = business_days("2024-01-01", 3)
    signals = make_dataframe(
        spark,
        [
            (1, "A", monday, 0.3, 0.10, tuesday),
            (1, "B", monday, 0.1, 0.02, tuesday),
            (1, "A", tuesday, 0.2, -0.10, wednesday),
            (1, "C", tuesday, 0.1, None, None),
            (2, "A", monday, 0.3, 0.10, tuesday),
        ],
        SIGNALS_SCHEMA,
    )
    daily_df = WalkForward(cost_rate=0.01).trade(signals)
    # Monday: open A and B, then close B. Tuesday: hold A, open C, then close both.
    results = [
        row[2:]
        for row in collect_sorted_rows(
            daily_df, "list_id", "date", "turnover", "gross", "net"
        )
    ]
    assert_allclose(
        results, [(1.5, 0.04, 0.025), (1.5, -0.05, -0.065), (0, 0, 0)], atol=1e-12
    )

    performance = yearly_performance(daily_df).where("list_id = 1").first()
    assert (performance.net_return, performance.max_drawdown) == pytest.approx(
        (1.025 * 0.935 - 1, 0.065)
    )


@pytest.mark.parametrize("move, result", [(0.5, -0.25), (9.0, -1.0)])
def test_backtest_records_full_loss_on_short_position(spark, move, result):
    monday, tuesday = business_days("2024-01-01", 2)
    rows = [
        (1, "LONG", monday, 0.1, 0.0, tuesday),
        (1, "SHORT", monday, -0.1, move, tuesday),
    ]
    performance = yearly_performance(
        WalkForward(cost_rate=0).trade(make_dataframe(spark, rows, SIGNALS_SCHEMA))
    ).first()
    assert (
        performance.net_return,
        performance.suspect_moves,
        performance.suspect_profit,
    ) == (result, 1, -move / 2)


def test_backtest_signals_have_unclipped_outcomes_and_ignore_factors(
    spark, sample_dir, tmp_path
):
    panel = Market(spark, sample_dir).panel()
    null_factor_panel = panel.withColumns(
        dict.fromkeys(FACTORS, F.lit(None).cast("double"))
    )
    signals = (
        WalkForward().signals(df, str(tmp_path)) for df in (panel, null_factor_panel)
    )
    with_factors, without_factors = (
        collect_sorted_rows(df, "ticker", "date", "prediction", "outcome")
        for df in signals
    )
    assert with_factors == approx_rows(without_factors)
    assert max(abs(outcome or 0) for *_, outcome in with_factors) > 0.2


def test_backtest_models_learn_signal_without_lookahead_bias(spark):
    rng = np.random.default_rng(8)
    dates = business_days("2023-01-02", 261)
    labelled = pd.DataFrame(rng.normal(0, 0.02, (2600, 11)), columns=FEATURES)
    labelled = labelled.assign(date=dates[:-1] * 10, target_date=dates[1:] * 10)
    # The signal reverses in October, which must not leak into October's model or earlier ones.
    labelled["target"] = labelled.return_5 * np.where(
        labelled.target_date < day("2023-10-01"), 0.5, -5
    )

    models = (
        WalkForward(validation_months=2).fit(spark.createDataFrame(labelled)).toPandas()
    )
    slopes = models.set_index(models.period - 2023 * 12 + 1).slope_return_5
    assert slopes.index.min() == 4
    assert_allclose(slopes.loc[4:10], 0.5, atol=0.01)
    assert slopes[11] < 0.1


def test_backtest_reports_only_years_with_point_in_time_membership(spark, sample_dir):
    report = queries.walk_forward_backtest(spark, sample_dir).toPandas()
    members = run_reference_sql(sample_dir, "point_in_time_panel")
    assert set(zip(report.list_id, report.year)) <= {
        (list_id, date.year) for list_id, date in zip(members.list_id, members.date)
    }
    traded = report[report.mean_turnover > 0]
    assert len(traded) and (traded.net_return < traded.gross_return).all()

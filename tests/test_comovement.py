"""Check correlations, clusters, factors, portfolios and neighbors against brute-force results."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from marketpanel.catalog import build_reference_sql
from marketpanel.market import Market
from marketpanel.operators.components import connected_components
from marketpanel.research import correlations, portfolios, queries, similarity
from tests.support import (
    assert_same_rows,
    make_dataframe,
    run_sql,
    run_reference_sql,
    collect_sorted_rows,
    business_days,
)


def build_yearly_matrices(returns: pd.DataFrame) -> dict[int, pd.DataFrame]:
    """Pivot returns into one ticker-by-date matrix per year, with NaN for missing returns."""
    by_year = returns.groupby([date.year for date in returns.date])
    return {
        y: rows.pivot(index="ticker", columns="date", values="return_1")
        for y, rows in by_year
    }


def filter_eligible_tickers(matrix: pd.DataFrame) -> pd.DataFrame:
    eligible = matrix[(matrix.count(axis=1) >= 100) & matrix.fillna(0).any(axis=1)]
    return eligible.dropna(axis=1, how="all").fillna(0)


def test_correlations_do_not_depend_on_block_size(spark, awkward_dir):
    market = Market(spark, awkward_dir)
    actual = correlations.member_correlations(
        market.returns(), market.rosters(), block_size=3
    )
    assert_same_rows(
        actual.toArrow(),
        run_sql(awkward_dir, build_reference_sql("member_correlations")),
    )


def test_connected_components_handle_long_chains_and_hubs(spark):
    chain = np.random.default_rng(3).permutation(40).tolist()
    hub_edges = [(200, spoke) for spoke in range(100, 130)]
    edges = [*zip(chain, chain[1:]), *hub_edges, *hub_edges, (301, 300), (400, 400)]
    components = connected_components(make_dataframe(spark, edges, "a int, b int"))
    assert collect_sorted_rows(components) == [
        *((node, 0) for node in range(40)),
        *((node, 100) for node in [*range(100, 130), 200]),
        (300, 300),
        (301, 300),
    ]


def test_statistical_factors_match_leading_singular_vectors(spark, awkward_dir):
    actual = queries.statistical_factors(spark, awkward_dir).toPandas()
    for year, matrix in build_yearly_matrices(
        run_reference_sql(awkward_dir, "limited_returns")
    ).items():
        _, singular_values, vectors = np.linalg.svd(
            matrix.fillna(0), full_matrices=False
        )
        variance_shares = (singular_values**2 / (singular_values**2).sum())[:3]
        rows = actual[actual.year == year]
        weights = rows.pivot(index="component", columns="date", values="weight")
        assert list(weights.columns) == list(matrix.columns)
        assert_allclose(
            rows.groupby("component").variance_share.first(),
            variance_shares[variance_shares >= 1e-9],
        )
        abs_cosines = np.abs(weights @ vectors[: len(weights)].T)
        assert_allclose(abs_cosines, np.eye(len(weights)), atol=1e-8)


@pytest.mark.parametrize("max_members_per_task", [1000, 8])
def test_portfolio_weights_minimize_variance(spark, awkward_dir, max_members_per_task):
    market = Market(spark, awkward_dir)
    returns = market.returns()
    members = market.members()
    actual = portfolios.min_variance_weights(returns, members, max_members_per_task)
    actual = dict(
        list(actual.toPandas().set_index("ticker").groupby(["list_id", "year"]))
    )

    tickers_by_list = (
        run_reference_sql(awkward_dir, "current_members").groupby("list_id").ticker
    )
    expected = {
        (list_id, year): member_returns
        for year, matrix in build_yearly_matrices(
            run_reference_sql(awkward_dir, "limited_returns")
        ).items()
        for list_id, tickers in tickers_by_list
        if len(
            member_returns := filter_eligible_tickers(
                matrix[matrix.index.isin(tickers)]
            )
        )
    }
    assert actual.keys() == expected.keys()
    assert min(map(len, expected.values())) <= 8 < max(map(len, expected.values()))
    for key, member_returns in expected.items():
        second_moments = (
            member_returns.to_numpy()
            @ member_returns.to_numpy().T
            / member_returns.shape[1]
        )
        risk_matrix = (second_moments + np.diag(np.diag(second_moments))) / 2
        weights = actual[key].weight[member_returns.index].to_numpy()
        assert len(actual[key]) == len(member_returns)
        assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
        assert_allclose(actual[key].variance, weights @ risk_matrix @ weights)
        assert (
            risk_matrix @ weights >= (weights @ risk_matrix @ weights) * (1 - 1e-8)
        ).all()


def test_perfect_hedge_gets_equal_weights(spark):
    base_returns = np.random.default_rng(9).normal(0, 0.02, 100)
    signs = {f"T{i}": (-1) ** i for i in range(10)}
    rows = [
        (ticker, date, sign * base_return)
        for ticker, sign in signs.items()
        for date, base_return in zip(business_days("2024-01-01", 100), base_returns)
    ]
    actual = portfolios.min_variance_weights(
        make_dataframe(spark, rows, "ticker string, date date, return_1 double"),
        make_dataframe(
            spark, [(1, ticker) for ticker in signs], "list_id long, ticker string"
        ),
    )
    assert_allclose(
        collect_sorted_rows(actual, "weight", "variance"),
        [(0.1, (base_returns**2).mean() / 20)] * 10,
    )


def check_similarity_gap(neighbors: pd.DataFrame, matrix: pd.DataFrame) -> float:
    """Validate one year's neighbors and return their mean similarity gap to an exact search."""
    unit_vectors = matrix.div(np.linalg.norm(matrix, axis=1), axis=0)
    cosines = (unit_vectors @ unit_vectors.T).mask(
        np.eye(len(unit_vectors), dtype=bool), -np.inf
    )
    k = min(5, len(unit_vectors) - 1)
    neighbors = neighbors.sort_values(["ticker", "place"])
    assert list(neighbors.place) == list(range(1, k + 1)) * len(unit_vectors)
    assert not neighbors.duplicated(["ticker", "neighbor"]).any()
    assert (neighbors.groupby("ticker").similarity.diff().dropna() <= 0).all()
    expected_similarities = [
        cosines.at[pair] for pair in zip(neighbors.ticker, neighbors.neighbor)
    ]
    assert_allclose(neighbors.similarity, expected_similarities, atol=1e-12)
    return np.sort(cosines)[:, -k:].mean() - neighbors.similarity.mean()


def test_neighbors_are_exact_with_zero_tolerance(spark, awkward_dir):
    returns = Market(spark, awkward_dir).returns()
    neighbors = similarity.similar_tickers(returns, tolerance=0, tile_size=4).toPandas()
    matrices = build_yearly_matrices(run_reference_sql(awkward_dir, "limited_returns"))
    assert set(neighbors.year) == {2023, 2024}
    for year, rows in neighbors.groupby("year"):
        assert (
            check_similarity_gap(rows, filter_eligible_tickers(matrices[year])) < 1e-12
        )


@pytest.mark.parametrize("sector_strength", [0.0, 2.0, 20.0])
def test_cell_pruning_stays_within_tolerance(spark, sector_strength):
    rng = np.random.default_rng(5)
    sector_returns = np.repeat(rng.normal(0, 0.01, (12, 100)), 25, axis=0)
    values = (sector_strength * sector_returns + rng.normal(0, 0.01, (300, 100))).clip(
        -0.2, 0.2
    )
    values[200:] = values[200]
    tickers = pd.Index([f"T{i:03}" for i in range(300)], name="ticker")
    matrix = pd.DataFrame(
        values, tickers, pd.Index(business_days("2024-01-01", 100), name="date")
    )
    returns = spark.createDataFrame(matrix.stack().rename("return_1").reset_index())
    prior_year_subset = returns.where("ticker < 'T003'").withColumn(
        "date", F.date_sub("date", 364)
    )

    neighbors = similarity.similar_tickers(
        returns.union(prior_year_subset), tile_size=30
    )
    neighbors = neighbors.toPandas()
    assert check_similarity_gap(neighbors[neighbors.year == 2024], matrix) <= 0.01
    assert check_similarity_gap(neighbors[neighbors.year == 2023], matrix[:3]) < 1e-12

"""Predefined analytics queries over the input tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from marketpanel.market import Market
from marketpanel.operators.membership import membership_spells
from marketpanel.research import (
    common_patterns,
    correlations,
    cross_section,
    exposures,
    indexes,
    monthly,
    portfolios,
    risk,
    signals,
    similarity,
)
from marketpanel.research.risk_model import RiskModel
from marketpanel.sources.index_pages import ticker_sectors
from marketpanel.storage.scratch import scratch_folder


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to one bar per ticker and month."""
    return monthly.monthly_bars(Market(spark, data_dir).bars())


def monthly_factor_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join calendar-month returns with each month's compounded factor returns."""
    market = Market(spark, data_dir)
    return monthly.monthly_panel(market.bars(), market.factors())


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's annualized volatility over the trailing month and quarter."""
    return risk.rolling_volatility(Market(spark, data_dir).returns())


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's exponentially weighted volatility."""
    return risk.ewma_volatility(Market(spark, data_dir).returns())


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily historical value at risk (VaR) and expected shortfall, and flag VaR breaches."""
    return risk.value_at_risk(Market(spark, data_dir).returns())


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown and its recovery date."""
    return risk.max_drawdown(Market(spark, data_dir).bars())


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate return quantiles per year and horizon."""
    return risk.return_quantiles(Market(spark, data_dir).returns())


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and losers."""
    return cross_section.top_movers(Market(spark, data_dir).returns())


def liquidity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tickers by traded value within each month."""
    return cross_section.liquidity_rank(Market(spark, data_dir).bars())


def cross_section_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winsorize and standardize the one-month return across each day's tickers."""
    return cross_section.standard_scores(Market(spark, data_dir).returns())


def sector_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median daily return of each sector listed in the index pages."""
    market = Market(spark, data_dir)
    sectors = ticker_sectors(market.inputs.constituent_pages())
    return cross_section.sector_returns(market.returns(), sectors)


def momentum_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form monthly quintile portfolios by quarterly return and compute their next-month returns."""
    return signals.momentum_quintiles(Market(spark, data_dir).returns())


def signal_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily rank correlation between each trailing return and the next daily return."""
    return signals.signal_rank_correlation(Market(spark, data_dir).returns())


def equal_weight_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each index list's equal-weighted daily return, breadth and chain-linked level."""
    market = Market(spark, data_dir)
    return indexes.equal_weight_index(market.returns(), market.members())


def survivorship_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each index list's yearly return under current and point-in-time membership."""
    market = Market(spark, data_dir)
    return indexes.survivorship_bias(market.returns(), market.snapshots())


def addition_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean market-adjusted return in the event window around index additions."""
    market = Market(spark, data_dir)
    return indexes.addition_event_study(
        market.panel(), membership_spells(market.snapshots())
    )


def factor_betas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ticker's exposure to the five factors over its full history."""
    return exposures.factor_betas(Market(spark, data_dir).panel())


def rolling_factor_betas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ticker's factor exposures monthly over a rolling twelve-month window."""
    return exposures.rolling_factor_betas(Market(spark, data_dir).panel())


def robust_factor_betas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate factor exposures robust to outliers from bad prices and unadjusted splits."""
    return exposures.robust_factor_betas(Market(spark, data_dir).panel())


def return_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each daily return into factor contributions and a residual."""
    return exposures.return_attribution(Market(spark, data_dir).panel())


def factor_premia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly risk premium of each factor."""
    market = Market(spark, data_dir)
    betas = exposures.rolling_factor_betas(market.panel())
    return exposures.factor_premia(monthly.monthly_returns(market.bars()), betas)


def index_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each index list's predicted variance into factor and specific risk, by month."""
    market = Market(spark, data_dir)
    model = RiskModel.fit(
        market.panel(), market.factors(), scratch_folder(spark, "model")
    )
    return model.of_lists(market.snapshots())


def member_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the covariance and correlation matrices of each index list's members."""
    market = Market(spark, data_dir)
    return correlations.member_correlations(market.returns(), market.rosters())


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of highly correlated tickers across all index lists."""
    market = Market(spark, data_dir)
    return correlations.correlation_clusters(market.returns(), market.rosters())


def statistical_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top three statistical factors from each year's returns."""
    return common_patterns.statistical_factors(Market(spark, data_dir).returns())


def min_variance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the long-only minimum-variance portfolio for each index list and year."""
    market = Market(spark, data_dir)
    return portfolios.min_variance_weights(market.returns(), market.members())


def similar_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's five nearest neighbors per year by cosine similarity of returns."""
    return similarity.similar_tickers(Market(spark, data_dir).returns())

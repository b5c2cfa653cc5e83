"""A monthly five-factor risk model and its risk forecasts for equal-weighted index lists."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.functions.dates import year_and_month
from marketpanel.operators.membership import join_point_in_time_membership
from marketpanel.research.exposures import BETAS, rolling_factor_fits
from marketpanel.schemas import FACTORS, TRADING_DAYS_PER_YEAR
from marketpanel.storage.dataset import read_table, save_table

_MONTH_KEY = ["year", "month"]


@dataclass(frozen=True)
class RiskModel:
    """Monthly estimates of daily factor `covariances` and per-ticker `exposures`.

    Each factor column of `covariances` holds that factor's row of the covariance matrix.
    `exposures` holds the betas and the `specific_variance` not explained by the factors.
    """

    covariances: DataFrame
    exposures: DataFrame

    @classmethod
    def fit(
        cls, panel: DataFrame, factors: DataFrame, model_dir: str, months: int = 12
    ) -> Self:
        """Fit each month on the window of `months` ending with it, and save to `model_dir`."""
        exploded = factors.withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
        )
        cov_rows = [
            F.array([F.covar_samp(f, g) for g in FACTORS]).alias(f) for f in FACTORS
        ]
        covariances = exploded.groupBy(
            year_and_month(F.add_months("date", "offset"))
        ).agg(*cov_rows)

        variance = F.col("squared_residuals") / (F.col("day_count") - len(FACTORS) - 1)
        fits = rolling_factor_fits(panel, months).dropna(subset=list(BETAS))
        exposures = fits.select(
            "ticker", *_MONTH_KEY, *BETAS, variance.alias("specific_variance")
        )
        return cls(
            save_table(covariances, model_dir, "covariances"),
            save_table(exposures, model_dir, "exposures"),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load the model that `fit` saved to `model_dir`."""
        return cls(
            read_table(spark, model_dir, "covariances"),
            read_table(spark, model_dir, "exposures"),
        )

    def of_lists(self, snapshots: DataFrame) -> DataFrame:
        """Compute `risk` for an equal-weighted portfolio of each list's month-end members."""
        month_end = F.last_day(F.make_date("year", "month", F.lit(1)))
        members = join_point_in_time_membership(
            self.exposures.withColumn("date", month_end), snapshots
        )
        return self.risk(members.withColumn("weight", F.lit(1.0)), "list_id")

    def risk(self, holdings: DataFrame, portfolio_col: str) -> DataFrame:
        """Decompose each portfolio's annualized variance into `from_<factor>` and `specific`.

        `holdings` contains rows of `exposures` plus a `weight` column. Weights are normalized to
        sum to 1 within each portfolio and month.
        """
        weight = F.col("weight")
        total_weight = F.sum("weight")
        specific_variance = (
            F.sum(weight**2 * F.col("specific_variance")) / total_weight**2
        )
        portfolios = holdings.groupBy(portfolio_col, *_MONTH_KEY).agg(
            F.count("*").alias("member_count"),
            (TRADING_DAYS_PER_YEAR * specific_variance).alias("specific"),
            *(
                (F.sum(weight * F.col(beta)) / total_weight).alias(beta)
                for beta in BETAS
            ),
        )
        contributions = {
            f"from_{factor}": TRADING_DAYS_PER_YEAR
            * F.col(factor_beta)
            * sum(F.col(factor)[i] * F.col(beta) for i, beta in enumerate(BETAS))
            for factor, factor_beta in zip(FACTORS, BETAS)
        }
        volatility = F.sqrt(sum(map(F.col, contributions), F.col("specific"))).alias(
            "volatility"
        )
        # The covariances have only one row per month, so they are safe to broadcast.
        decomposed = portfolios.join(
            F.broadcast(self.covariances), _MONTH_KEY
        ).withColumns(contributions)
        return decomposed.select(
            portfolio_col,
            *_MONTH_KEY,
            "member_count",
            *contributions,
            "specific",
            volatility,
        )

"""A fitted linear model that is stored as a table and scored with built-in Spark expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from marketpanel.storage.dataset import read_table, save_table


def linear_score(coefficients: Sequence[Column], features: Sequence[str]) -> Column:
    """Return the intercept (the first coefficient) plus the weighted sum of `features`."""
    intercept, *slopes = coefficients
    terms = (slope * F.col(name) for slope, name in zip(slopes, features, strict=True))
    return sum(terms, intercept)


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one slope per feature column."""

    intercept: float
    slopes: dict[str, float]

    @classmethod
    def of(
        cls, coefficients: Sequence[float], features: Sequence[str]
    ) -> "LinearModel":
        """Build a model from `coefficients`: the intercept followed by one slope per feature."""
        intercept, *slopes = map(float, coefficients)
        return cls(intercept, dict(zip(features, slopes, strict=True)))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LinearModel":
        """Load the model that `save` wrote to `folder`."""
        coefficients = read_table(spark, folder, "coefficients").first().asDict()
        return cls(coefficients.pop("intercept"), coefficients)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as the single-row `coefficients` table."""
        coefficients = {"intercept": self.intercept, **self.slopes}
        columns = [F.lit(value).alias(name) for name, value in coefficients.items()]
        save_table(
            spark.range(1, numPartitions=1).select(*columns), folder, "coefficients"
        )

    def score(self) -> Column:
        """Return a column expression that evaluates the model on its feature columns."""
        coefficients = [
            F.lit(value) for value in (self.intercept, *self.slopes.values())
        ]
        return linear_score(coefficients, list(self.slopes))

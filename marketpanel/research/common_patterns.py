"""Extract statistical factors from ticker returns, independently of the published factors."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.research.vectors import (
    DAYS_IN_YEAR,
    sum_arrays,
    to_coo_arrays,
    year_matrix,
    yearly_vectors,
)

_MIN_VARIANCE_SHARE = 1e-9


def statistical_factors(returns: DataFrame, num_components: int = 3) -> DataFrame:
    """Compute the leading right singular vectors of each year's ticker-by-date return matrix.

    These are the eigenvectors of the date-by-date Gram matrix, which is summed across tasks and
    whose size does not depend on the number of tickers. Each vector's sign is chosen so that its
    largest-magnitude `weight` is positive.
    """

    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for year, values in zip(batch["year"], batch["values"]):
                yield from _leading_components(
                    year, values.values.to_numpy(), num_components
                )

    partials = yearly_vectors(returns).mapInArrow(
        _partial_gram_matrices, "year int, values array<double>"
    )
    components = sum_arrays(partials, ["year"]).mapInArrow(
        decompose,
        "year int, component int, day int, weight double, variance_share double",
    )
    date = F.date_add(F.make_date("year", F.lit(1), F.lit(1)), "day")
    return components.withColumn("day", date).withColumnRenamed("day", "date")


def _partial_gram_matrices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's Gram matrix per year, with a final row of return counts per day."""
    sums = defaultdict(lambda: np.zeros((DAYS_IN_YEAR + 1, DAYS_IN_YEAR)))
    for batch in batches:
        years = batch["year"].to_numpy()
        for year in np.unique(years):
            year_batch = batch.filter(pa.array(years == year))
            matrix, (_, days, _) = year_matrix(year_batch), to_coo_arrays(year_batch)
            sums[year][:-1] += matrix.T @ matrix
            sums[year][-1] += np.bincount(days, minlength=DAYS_IN_YEAR)
    for year, values in sums.items():
        yield pa.record_batch({"year": [year], "values": [values.ravel()]})


def _leading_components(
    year: pa.Scalar, sums: np.ndarray, num_components: int
) -> Iterator[pa.RecordBatch]:
    sums = sums.reshape(-1, DAYS_IN_YEAR)
    days = np.flatnonzero(sums[-1])
    gram = sums[np.ix_(days, days)]
    if not gram.any():
        return
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    top_components = zip(
        eigenvalues[::-1][:num_components] / np.trace(gram), eigenvectors.T[::-1]
    )
    for component, (variance_share, weights) in enumerate(top_components, start=1):
        if variance_share >= _MIN_VARIANCE_SHARE:
            yield pa.record_batch(
                {
                    "year": pa.repeat(year, len(days)),
                    "component": np.full(len(days), component, np.int32),
                    "day": days.astype(np.int32),
                    "weight": weights * np.sign(weights[np.abs(weights).argmax()]),
                    "variance_share": np.full(len(days), variance_share),
                }
            )

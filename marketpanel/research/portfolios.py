"""Long-only minimum-variance portfolios of index members.

Let X be the members' returns over D dates and d its squared row norms. The risk matrix is
(XX' + diag(d)) / 2D: the second-moment matrix with 50% shrinkage toward its diagonal. The optimal
weights are proportional to the holdings max(0, 1 - Xz) / d, where z (one entry per day) minimizes

    z'z + sum(max(0, 1 - Xz)^2 / d).

Newton's method on z needs only sums over the members, so the members-by-members matrix is never
materialized and the solver scales to index lists of any size.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.operators.joins import join_members
from marketpanel.research.vectors import (
    DAYS_IN_YEAR,
    filter_informative_vectors,
    sum_arrays,
    to_coo_arrays,
    year_matrix,
    yearly_vectors,
)
from marketpanel.storage.scratch import materialize

_WEIGHTS_SCHEMA = (
    "list_id bigint, year int, ticker string, weight double, variance double"
)
_PORTFOLIO_KEY = ["list_id", "year"]
_MAX_ITERATIONS = 500
# Each iteration collects 1 MB of sums to the driver per large portfolio.
_PORTFOLIOS_PER_PASS = 64
# Stop when a step's predicted decrease falls below this fraction of the objective.
_CONVERGENCE_TOLERANCE = 1e-22


def min_variance_weights(
    returns: DataFrame, members: DataFrame, max_members_per_task: int = 20_000
) -> DataFrame:
    """Compute each member's `weight` and the portfolio's daily `variance` per list and year.

    A portfolio with at most `max_members_per_task` members is solved in a single task. Larger ones
    are solved in batches with the same algorithm, aggregating their sums across the cluster.
    """
    candidates = materialize(
        join_members(filter_informative_vectors(yearly_vectors(returns)), members)
    )
    member_counts = candidates.groupBy(_PORTFOLIO_KEY).count()
    oversized = member_counts.filter(F.col("count") > max_members_per_task).select(
        _PORTFOLIO_KEY
    )
    keys = list(map(tuple, oversized.collect()))
    large_portfolios = [
        _solve_distributed(candidates, keys[start : start + _PORTFOLIOS_PER_PASS])
        for start in range(0, len(keys), _PORTFOLIOS_PER_PASS)
    ]
    if large_portfolios:
        candidates = candidates.join(oversized, _PORTFOLIO_KEY, "left_anti")
    portfolios = candidates.groupBy(_PORTFOLIO_KEY).applyInArrow(
        _solve_in_task, _WEIGHTS_SCHEMA
    )
    return reduce(DataFrame.unionByName, large_portfolios, portfolios)


def _solve_in_task(members: pa.Table) -> pa.Table:
    members = members.sort_by("ticker")
    _, days, _ = to_coo_arrays(members)
    # Only the rows' inner products matter. QR preserves them with at most as many columns as rows.
    matrix = np.linalg.qr(year_matrix(members).T, mode="r").T
    (z,) = _minimize(
        lambda trials: _newton_sums(matrix, trials[0])[None], 1, matrix.shape[1]
    )
    holdings = np.maximum(1 - matrix @ z, 0) / (matrix**2).sum(axis=1)
    variance = 1 / (2 * len(np.unique(days)) * holdings.sum())
    return (
        members.select(["list_id", "year", "ticker"])
        .append_column("weight", pa.array(holdings / holdings.sum()))
        .append_column("variance", pa.repeat(variance, len(holdings)))
    )


def _solve_distributed(candidates: DataFrame, keys: list[tuple[int, int]]) -> DataFrame:
    key_index = (
        F.array_position(
            F.lit([list(key) for key in keys]), F.array(*_PORTFOLIO_KEY)
        ).cast("int")
        - 1
    )
    members = materialize(
        candidates.withColumn("number", key_index).filter(key_index >= 0)
    )

    def compute_sums(trials: np.ndarray) -> np.ndarray:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = defaultdict(float)
            for batch in batches:
                key_indices = batch["number"].to_numpy()
                matrix = year_matrix(batch)
                for i in np.unique(key_indices):
                    totals[i] += _newton_sums(matrix[key_indices == i], trials[i])
            for i, sums in totals.items():
                yield pa.record_batch({"number": [i], "values": [sums.ravel()]})

        partials = members.mapInArrow(sum_partition, "number int, values array<double>")
        sums = sum_arrays(partials, ["number"]).toArrow().sort_by("number")["values"]
        return np.stack(sums.to_numpy()).reshape(len(keys), DAYS_IN_YEAR + 1, -1)

    z = F.array(*map(F.lit, _minimize(compute_sums, len(keys), DAYS_IN_YEAR)))[
        F.col("number")
    ]
    exposure = F.aggregate(
        "points", F.lit(0.0), lambda acc, p: acc + p["value"] * z[p["day"]]
    )
    squared_norm = F.aggregate(
        "points", F.lit(0.0), lambda acc, p: acc + p["value"] * p["value"]
    )
    holdings = members.withColumn(
        "holding", F.greatest(1 - exposure, F.lit(0.0)) / squared_norm
    )
    day_counts = (
        members.select("number", F.explode("points.day"))
        .distinct()
        .groupBy("number")
        .count()
    )
    totals = (
        holdings.groupBy("number")
        .agg(F.sum("holding").alias("total"))
        .join(day_counts, "number")
    )
    return holdings.join(F.broadcast(totals), "number").select(
        *_PORTFOLIO_KEY,
        "ticker",
        (F.col("holding") / F.col("total")).alias("weight"),
        (1 / (2 * F.col("count") * F.col("total"))).alias("variance"),
    )


def _newton_sums(matrix: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Return A'A, where A has a row (x, 1 - xz) / |x| per member x with positive weight at `z`."""
    slack = 1 - matrix @ z
    is_active = slack > 0
    rows = np.column_stack([matrix[is_active], slack[is_active]])
    rows /= np.linalg.norm(matrix[is_active], axis=1, keepdims=True)
    return rows.T @ rows


def _minimize(
    compute_sums: Callable[[np.ndarray], np.ndarray], count: int, dim: int
) -> np.ndarray:
    """Minimize `count` convex piecewise quadratics using Newton's method with step halving."""
    (z, steps, neg_gradients), best_objectives = np.zeros((3, count, dim)), np.full(
        count, np.inf
    )
    for _ in range(_MAX_ITERATIONS):
        trials = z + steps
        for i, (trial, sums) in enumerate(zip(trials, compute_sums(trials))):
            objective = trial @ trial + sums[-1, -1]
            if objective <= best_objectives[i] * (1 + 1e-14):
                z[i], best_objectives[i], neg_gradients[i] = (
                    trial,
                    objective,
                    sums[:-1, -1] - trial,
                )
                steps[i] = np.linalg.solve(
                    np.eye(dim) + sums[:-1, :-1], neg_gradients[i]
                )
            else:
                steps[i] /= 2
        if (
            (steps * neg_gradients).sum(axis=1)
            <= _CONVERGENCE_TOLERANCE * best_objectives
        ).all():
            return z
    raise ArithmeticError(
        f"The portfolio weights did not settle in {_MAX_ITERATIONS} steps"
    )

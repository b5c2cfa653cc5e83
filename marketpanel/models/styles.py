"""Identify investment styles by k-means clustering of the tickers' factor exposures.

MLlib's k-means runs once, from an initial sample that depends on the partitioning. This version
initializes multiple runs from all tickers with k-means++, using hashes as deterministic random
numbers. Each pass over the data advances every run by one iteration, and tasks emit only partial
sums and centers.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.numeric import clipped
from marketpanel.research.exposures import BETAS
from marketpanel.storage.dataset import save_table
from marketpanel.storage.scratch import materialize

_BETA_LIMIT = 2
# Minimum iterations before selecting the lowest-cost run, unless all runs converge sooner.
_MIN_ITERATIONS = 5
# A run has converged once at most this fraction of the tickers would still change cluster.
_CONVERGENCE_TOLERANCE = 0.005
# Values are summed as integer multiples of this step, so the sums do not depend on row order.
_QUANTIZATION_STEP = 2.0**-24


def exposure_clusters(
    betas: DataFrame,
    folder: str,
    num_clusters: int = 5,
    num_runs: int = 50,
    max_steps: int = 100,
) -> DataFrame:
    """Return each ticker's `cluster` and `distance` from its center, and save the `centers` table.

    Returns fewer than `num_clusters` clusters only if there are fewer distinct exposures. Raises
    `ArithmeticError` if the lowest-cost run has not converged after `max_steps` iterations.
    """
    clipped_betas = [
        clipped(F.col(name), -_BETA_LIMIT, _BETA_LIMIT).alias(name) for name in BETAS
    ]
    points = betas.dropna(subset=list(BETAS)).select("ticker", *clipped_betas)
    points = materialize(points.hint("rebalance"))
    initial_centers = _init_kmeans_plus_plus(points, num_runs, num_clusters)
    fitted_centers = (
        _fit_kmeans(points, initial_centers, max_steps)
        if initial_centers.size
        else np.zeros((1, len(BETAS)))
    )

    labelled = points.withColumn("cluster", _nearest_center(fitted_centers))
    averages = [F.avg(name).alias(name) for name in BETAS]
    centers = labelled.groupBy("cluster").agg(
        F.count("*").alias("ticker_count"), *averages
    )
    centers = save_table(centers, folder, "centers").select(
        "cluster", F.struct(*BETAS).alias("at")
    )
    distance = F.sqrt(sum((F.col(name) - F.col("at")[name]) ** 2 for name in BETAS))
    with_centers = labelled.join(F.broadcast(centers), "cluster")
    return with_centers.select("ticker", "cluster", distance.alias("distance"))


def _nearest_center(centers: np.ndarray) -> Column:
    distances = F.array(
        [
            sum((F.col(name) - value) ** 2 for name, value in zip(BETAS, center))
            for center in centers.tolist()
        ]
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _coordinates(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch[name] for name in BETAS])


def _squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centers) ** 2).sum(axis=2)


def _init_kmeans_plus_plus(
    points: DataFrame, num_runs: int, num_clusters: int
) -> np.ndarray:
    """Sample each run's centers, weighted by squared distance to the nearest center so far."""
    initial_centers = np.zeros((num_runs, 0, len(BETAS)))

    def sample_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coordinates, candidates = _coordinates(batch), []
            for run, centers in enumerate(initial_centers):
                weights = (
                    _squared_distances(coordinates, centers).min(axis=1)
                    if len(centers)
                    else 1
                )
                # Each point has the highest score with probability proportional to its weight.
                random_bits = pd.util.hash_array(batch["dice"].to_numpy() + run) >> 12
                scores = weights / -np.log((random_bits + 0.5) / 2**52)
                candidates.append((run, [scores.max(), *coordinates[scores.argmax()]]))
            yield pa.record_batch(list(zip(*candidates)), ["start", "winner"])

    for cluster in range(num_clusters):
        hashed = points.withColumn("dice", F.xxhash64("ticker", F.lit(cluster)))
        samples = hashed.mapInArrow(
            sample_candidates, "start long, winner array<double>"
        ).groupBy("start")
        samples = np.array(
            [sample for _, sample in sorted(samples.agg(F.max("winner")).collect())]
        )
        if not (len(samples) and samples[:, 0].all()):
            break
        initial_centers = np.concatenate(
            [initial_centers, samples[:, None, 1:]], axis=1
        )
    return initial_centers


@dataclass(frozen=True)
class _ClusterAssignment:
    """Per-run cluster `means`, total `cost`, and fraction of points reassigned (`moved`)."""

    means: np.ndarray
    cost: np.ndarray
    moved: np.ndarray


def _fit_kmeans(
    points: DataFrame, initial_centers: np.ndarray, max_steps: int
) -> np.ndarray:
    """Apply Lloyd's algorithm to all runs and return the centers of the lowest-cost run."""
    previous_centers = centers = initial_centers
    for step in range(max_steps):
        assignment = _assign_clusters(points, centers, previous_centers)
        best_run = assignment.cost.argmin()
        converged = assignment.moved <= _CONVERGENCE_TOLERANCE
        can_stop = step >= _MIN_ITERATIONS or (step > 0 and converged.all())
        if can_stop and converged[best_run] and np.isfinite(assignment.cost[best_run]):
            return previous_centers[best_run]
        previous_centers = centers
        centers = assignment.means
    raise ArithmeticError(f"The clusters did not settle in {max_steps} steps")


def _assign_clusters(
    points: DataFrame, centers: np.ndarray, previous_centers: np.ndarray
) -> _ClusterAssignment:
    """Assign each point to its nearest center. A run with an empty cluster has infinite cost."""
    num_runs, num_clusters, _ = centers.shape

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((num_runs, num_clusters, len(BETAS) + 3), np.int64)
        for coordinates in map(_coordinates, batches):
            for run in range(num_runs):
                distances = _squared_distances(coordinates, centers[run])
                nearest = distances.argmin(axis=1)
                moved = nearest != _squared_distances(
                    coordinates, previous_centers[run]
                ).argmin(axis=1)
                terms = [np.ones(len(moved)), moved, distances.min(axis=1), coordinates]
                np.add.at(
                    totals[run],
                    nearest,
                    (np.column_stack(terms) / _QUANTIZATION_STEP).astype(np.int64),
                )
        yield pa.record_batch(
            {"place": np.arange(totals.size), "total": totals.ravel()}
        )

    sums = (
        points.mapInArrow(aggregate_partition, "place long, total long")
        .groupBy("place")
        .sum("total")
    )
    totals = (
        np.array(sorted(sums.collect()))[:, 1].reshape(num_runs, num_clusters, -1)
        * _QUANTIZATION_STEP
    )
    sizes, moved, cost = (totals[:, :, term] for term in range(3))
    return _ClusterAssignment(
        means=totals[:, :, 3:] / np.maximum(sizes, 1)[:, :, None],
        cost=np.where(sizes.all(axis=1), cost.sum(axis=1), np.inf),
        moved=moved.sum(axis=1) / sizes.sum(axis=1),
    )

"""Ordinary least squares with an intercept for any number of groups of any size.

A regression needs only the sums of products of its variables, its *moments*. Spark computes these
with partial aggregation, and a vectorized solver then processes one short array per group.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

# With every variable scaled to unit norm, eigenvalues below this are only rounding error.
_SINGULARITY_TOLERANCE = 1e-12


def moments(features: Sequence[str], target: str, weight: str | None = None) -> Column:
    """Aggregate the upper triangle of Z'Z, where Z has the columns 1, `features`, `target`.

    The columns must not be null. The first element is the row count, or the total `weight`.
    """
    variables = ["1d", *(f"`{name}`" for name in (*features, target))]
    weight_sql = f" * `{weight}`" if weight else ""
    pairs = combinations_with_replacement(variables, 2)
    sums = ", ".join(f"sum({left} * {right}{weight_sql})" for left, right in pairs)
    return F.expr(f"array({sums})").alias("moments")


def pooled_moments(feature_count: int, window: WindowSpec) -> Column:
    """Sum the `moments` arrays element-wise over `window`."""
    size = math.comb(feature_count + 3, 2)
    return F.array(
        *(F.sum(F.col("moments")[index]).over(window) for index in range(size))
    )


def row_count() -> Column:
    """Extract the row count from the `moments` column."""
    return F.col("moments")[0].cast("bigint")


def unpack_moment_matrices(packed_moments: np.ndarray) -> np.ndarray:
    """Unpack the upper triangles from `moments`, along the last axis, into symmetric matrices."""
    size = math.isqrt(2 * packed_moments.shape[-1])
    rows, columns = np.triu_indices(size)
    matrices = np.empty((*packed_moments.shape[:-1], size, size))
    matrices[..., rows, columns] = matrices[..., columns, rows] = packed_moments
    return matrices


def solve(matrices: np.ndarray, penalty: float = 0.0) -> np.ndarray:
    """Return the intercept and slopes for each moment matrix, or NaN if they are not unique.

    Minimizes the mean squared error plus `penalty` times the sum of the squared slopes.
    """
    size = matrices.shape[-1] - 1
    ridge = np.diag([0.0] + [penalty] * (size - 1))
    gram = matrices[:, :-1, :-1] + matrices[:, :1, :1] * ridge
    norms = np.sqrt(np.diagonal(gram, axis1=1, axis2=2))
    with np.errstate(divide="ignore", invalid="ignore"):
        scaled_gram = gram / norms[:, :, None] / norms[:, None, :]
        rhs = matrices[:, :-1, -1] / norms

    solvable = np.isfinite(scaled_gram).all(axis=(1, 2))
    solvable[solvable] = (
        np.linalg.eigvalsh(scaled_gram[solvable])[:, 0] > _SINGULARITY_TOLERANCE
    )
    coefficients = np.full(norms.shape, np.nan)
    solutions = np.linalg.solve(scaled_gram[solvable], rhs[solvable][:, :, None])[
        :, :, 0
    ]
    coefficients[solvable] = solutions / norms[solvable]
    return coefficients


def _r_squared(matrices: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    target_mean = matrices[:, 0, -1:] / matrices[:, 0, :1]
    centered = matrices[:, 1:, -1] - matrices[:, 1:, 0] * target_mean
    explained = (coefficients[:, 1:] * centered[:, :-1]).sum(axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.clip(explained / centered[:, -1], 0.0, 1.0)


def with_coefficients(df: DataFrame, coefficient_names: Sequence[str]) -> DataFrame:
    """Replace the `moments` column with the fitted intercept and slopes, as `coefficient_names`.

    Also adds `r_squared` and the sum of `squared_residuals`. All are null unless the fit is unique.
    """
    columns = [*coefficient_names, "r_squared", "squared_residuals"]

    @F.pandas_udf(", ".join(f"{name} double" for name in columns))
    def fit(packed_moments: pd.Series) -> pd.DataFrame:
        matrices = unpack_moment_matrices(np.stack(packed_moments))
        coefficients = solve(matrices)
        squared_residuals = matrices[:, -1, -1] - (
            coefficients * matrices[:, :-1, -1]
        ).sum(axis=1)
        metrics = [_r_squared(matrices, coefficients), np.maximum(squared_residuals, 0)]
        fitted = np.column_stack([coefficients, *metrics])
        return pd.DataFrame(fitted, columns=columns)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    fitted = df.withColumn("moments", fit.asNondeterministic()("moments"))
    return fitted.select("*", "moments.*").drop("moments")

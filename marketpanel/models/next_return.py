"""Predict a ticker's next daily return from its trailing returns and same-day factors."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketpanel.functions.numeric import clipped
from marketpanel.models.linear import linear_score
from marketpanel.operators.least_squares import unpack_moment_matrices, moments, solve
from marketpanel.operators.returns import RETURN_LIMIT, ticker_window
from marketpanel.schemas import BAR_KEY, FACTORS, RETURNS
from marketpanel.storage.dataset import save_table
from marketpanel.storage.scratch import materialize

FEATURES = (*RETURNS, *FACTORS)


def labelled_days(
    panel: DataFrame, features: Sequence[str] = FEATURES, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the panel rows with no missing `features`, adding the next daily return as `target`.

    Features and target are clipped. The target is observed on `target_date`, so training cutoffs
    must use that column to avoid look-ahead bias. Both are null on a ticker's last row.
    """
    window = ticker_window()

    def clip_return(value: Column) -> Column:
        return clipped(value, -RETURN_LIMIT, RETURN_LIMIT)

    labelled = panel.withColumns(
        {
            "target": F.lead("return_1").over(window),
            "target_date": F.lead("date").over(window),
        }
    )
    clipped_columns = [
        clip_return(F.col(name)).alias(name) for name in (*features, "target")
    ]
    return labelled.dropna(subset=list(features)).select(
        *BAR_KEY, *clipped_columns, "target_date", *keep
    )


def moments_by_period(
    df: DataFrame, period: Column, features: Sequence[str] = FEATURES
) -> dict[int, np.ndarray]:
    """Compute the moment matrix of labelled rows per calendar `period`. Matrices are additive."""
    period_moments = (
        df.where(F.isnotnull("target")).groupBy(period).agg(moments(features, "target"))
    )
    return {
        key: unpack_moment_matrices(np.array(sums))
        for key, sums in sorted(period_moments.collect())
    }


def build_model_table(
    spark: SparkSession,
    metadata_ddl: str,
    fits: list[tuple],
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Build one row per fit: the `metadata_ddl` columns, an intercept and a slope per feature."""
    columns = [
        metadata_ddl,
        *(f"{name} double" for name in _coefficient_columns(features)),
    ]
    schema = StructType.fromDDL(", ".join(columns))
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, f)) for f in fits], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def with_predictions(
    df: DataFrame, models: DataFrame, period: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add a `prediction` from the model for each row's `period`, dropping rows with no model."""
    prediction = linear_score(
        [F.col(name) for name in _coefficient_columns(features)], features
    )
    # The model table has one row per period, so it is small enough to broadcast.
    predictions = df.join(F.broadcast(models), period).withColumn(
        "prediction", prediction
    )
    return predictions.drop(*_coefficient_columns(features))


def _coefficient_columns(features: Sequence[str]) -> list[str]:
    return ["intercept", *(f"slope_{name}" for name in features)]


def predict_next_returns(
    panel: DataFrame, folder: str, penalty: float = 1e-5, min_training_rows: int = 100
) -> DataFrame:
    """Predict each year's returns with a ridge regression fitted on all data known before it.

    All yearly models are fitted from a single pass over the data and saved to the `coefficients`
    table in `folder`.
    """
    labelled = materialize(labelled_days(panel)).withColumn("year", F.year("date"))
    moments_by_year = moments_by_period(labelled, F.year("target_date"))
    fits = []
    for (year,) in labelled.select("year").distinct().collect():
        prior_moments = [
            matrix
            for target_year, matrix in moments_by_year.items()
            if target_year < year
        ]
        training_rows = int(sum(matrix[0, 0] for matrix in prior_moments))
        if training_rows >= min_training_rows:
            fits.append(
                (
                    year,
                    training_rows,
                    *solve(sum(prior_moments)[None], penalty)[0].tolist(),
                )
            )
    models = build_model_table(
        panel.sparkSession, "year int, training_rows bigint", fits
    )
    predictions = with_predictions(
        labelled, save_table(models, folder, "coefficients"), "year"
    )
    return predictions.select(*BAR_KEY, "prediction", "target", "training_rows")

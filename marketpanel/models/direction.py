"""Logistic regression for the probability that a ticker's next daily return is positive."""

import datetime as dt
import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.numeric import clipped
from marketpanel.models.linear import LinearModel
from marketpanel.models.next_return import FEATURES, labelled_days
from marketpanel.schemas import BAR_KEY
from marketpanel.storage.dataset import save_table
from marketpanel.storage.scratch import materialize

log = logging.getLogger(__name__)

# Keeps probabilities strictly between 0 and 1 even if the training rows are separable.
_MAX_LOG_ODDS = 30


def fit_direction(labelled: DataFrame) -> LinearModel:
    """Fit a logistic regression for `went_up`. Log odds are zero unless both classes occur."""
    training = labelled.filter(F.isnotnull("went_up"))
    if training.select("went_up").distinct().count() < 2:
        return LinearModel(0.0, {})
    assembled = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(training)
    examples = assembled.select(
        "features", F.col("went_up").cast("double").alias("label")
    )
    model = LogisticRegression().fit(examples)
    return LinearModel.of([model.intercept, *model.coefficients.toArray()], FEATURES)


def probability_up(model: LinearModel) -> Column:
    """Return the predicted probability of a positive next return for a `labelled_days` row."""
    return 1 / (1 + F.exp(-clipped(model.score(), -_MAX_LOG_ODDS, _MAX_LOG_ODDS)))


def predict_direction(panel: DataFrame, folder: str, cutoff: dt.date) -> DataFrame:
    """Train on labels known before `cutoff`, and score rows dated on or after it.

    Saves the model to `folder`, and its out-of-sample log loss to the `metrics` table.
    """
    labelled = materialize(labelled_days(panel)).withColumn(
        "went_up", F.col("target") > 0
    )
    model = fit_direction(labelled.filter(F.col("target_date") < cutoff))
    model.save(panel.sparkSession, folder)

    scored = labelled.filter(F.col("date") >= cutoff).select(
        *BAR_KEY, probability_up(model).alias("probability"), "went_up"
    )
    went_up = F.col("went_up")
    probability = F.col("probability")
    loss = -F.log(F.when(went_up, probability).when(~went_up, 1 - probability))
    metrics = scored.agg(F.count(loss).alias("days"), F.avg(loss).alias("log_loss"))
    log.info(
        "Direction on unseen days: %s", save_table(metrics, folder, "metrics").first()
    )
    return scored

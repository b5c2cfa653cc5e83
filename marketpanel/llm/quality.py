"""A quality classifier trained on graded ratings, using ordinal regression on hashed features."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.batches import Batches, split_batches_by_size, lengths_to_offsets
from marketpanel.llm.corpus import deterministic_sample, select_texts
from marketpanel.llm.ordinal import OrdinalModel, fit_ordinal
from marketpanel.llm.text_features import SparseRows, compute_hashed_features
from marketpanel.storage.scratch import materialize_as_table

JUNK, TOXIC, CLEAN = 0, 1, 2


def ratings_from_flags(labels: DataFrame) -> DataFrame:
    """Map the 0/1 flags `quality` and `toxic` to a grade: junk, well written but toxic, or clean.

    `grade` is null when a flag needed to determine it is missing.
    """
    quality, toxic = F.col("quality"), F.col("toxic")
    toxicity_grade = F.when(toxic == 1, TOXIC).when(toxic == 0, CLEAN)
    grade = F.when(quality == 0, JUNK).when(quality == 1, toxicity_grade)
    return labels.select("doc_id", grade.alias("grade"))


def fit_quality_model(
    docs: DataFrame, ratings: DataFrame, max_rows: int = 10_000, penalty: float = 0.003
) -> OrdinalModel:
    """Fit a model to the integer `grade` in `ratings`, using at most `max_rows` rated documents.

    Full texts are featurized on the executors, and only the features are collected. Ratings with
    no grade or no matching document are ignored, and a document with several ratings uses the
    lowest. With no ratings at all, the model predicts `CLEAN` for every text.
    """
    texts = select_texts(docs)
    labels = (
        ratings.groupBy("doc_id")
        .agg(F.min("grade").cast("long").alias("grade"))
        .dropna()
    )
    sample = deterministic_sample(
        labels.join(texts, "doc_id", "left_semi"), "doc_id", max_rows
    )
    examples = texts.join(F.broadcast(materialize_as_table(sample)), "doc_id")
    examples = examples.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))
    schema = "doc_id long, grade long, columns array<int>, values array<float>"
    table = examples.mapInArrow(_featurize, schema).toArrow().sort_by("doc_id")
    pa.default_memory_pool().release_unused()

    rows = np.arange(len(table), dtype=np.int32).repeat(
        pc.list_value_length(table["columns"])
    )
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    features = SparseRows(len(table), rows, columns, values)
    return fit_ordinal(
        features, table["grade"].to_numpy() if table else np.array([CLEAN]), penalty
    )


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int = CLEAN,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return each row's `expected_grade`, `tail_probability` (grade >= `min_grade`) and `kept`.

    A document is kept if that probability is at least `min_probability`. Null or empty text has no
    features, so its prediction depends only on the thresholds. Rows with a null id are dropped,
    duplicate rows are preserved, and empty input gives an empty result.
    """
    graded = select_texts(docs).mapInArrow(
        partial(_grade_batches, model, min_grade),
        "doc_id long, expected_grade double, tail_probability double",
    )
    return graded.withColumn("kept", F.col("tail_probability") >= min_probability)


def _featurize(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text"):
        features = compute_hashed_features(batch["text"])
        offsets = lengths_to_offsets(np.bincount(features.rows, minlength=len(batch)))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "grade": batch["grade"],
                "columns": pa.ListArray.from_arrays(
                    offsets, features.columns.astype(np.int32)
                ),
                "values": pa.ListArray.from_arrays(
                    offsets, features.values.astype(np.float32)
                ),
            }
        )


def _grade_batches(
    model: OrdinalModel, min_grade: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text", 4 << 20):
        probabilities = model.probabilities(compute_hashed_features(batch["text"]))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "expected_grade": probabilities @ model.grades,
                "tail_probability": probabilities @ (model.grades >= min_grade),
            }
        )

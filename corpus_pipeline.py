"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes the session, the previous stage's output, and the directory of the input tables.
All but the last filter `docs` and preserve its schema. Every stage treats null text as empty, drops
rows with a null `doc_id`, and accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.llm.corpus import filter_documents_by_id, read_table
from marketpanel.llm.decontamination import Decontaminator
from marketpanel.llm.exact_dedup import find_exact_duplicates
from marketpanel.llm.near_dedup import find_near_duplicates
from marketpanel.llm.piece_encoding import PieceCodec
from marketpanel.llm.quality import (
    fit_quality_model,
    grade_documents,
    ratings_from_flags,
)
from marketpanel.storage.scratch import materialize_as_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model trained on the `labels` table classifies as junk or toxic."""
    model = fit_quality_model(
        docs, ratings_from_flags(read_table(spark, sf_dir, "labels"))
    )
    return filter_documents_by_id(docs, grade_documents(docs, model).filter("kept"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the lowest `doc_id`. Also removes duplicate rows."""
    return filter_documents_by_id(
        docs, find_exact_duplicates(docs).filter("kept")
    ).dropDuplicates(["doc_id"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest `doc_id` in each near-duplicate cluster."""
    return filter_documents_by_id(docs, find_near_duplicates(docs).filter("kept"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    flags = Decontaminator().flag(docs, read_table(spark, sf_dir, "benchmark"))
    return filter_documents_by_id(docs, flags.filter(~F.col("contaminated")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids`, token count, and a digest of the decoded text."""
    return PieceCodec().round_trip(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the `documents` table, materializing each result in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs

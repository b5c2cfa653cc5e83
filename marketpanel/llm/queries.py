"""Queries that run each operator with production settings on its full table in `data_dir`."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.llm.corpus import create_literal_df, read_table
from marketpanel.llm.decontamination import Decontaminator
from marketpanel.llm.exact_dedup import find_exact_duplicates
from marketpanel.llm.license_texts import PHRASES, TEMPLATES
from marketpanel.llm.licenses import scan_licenses
from marketpanel.llm.main_text import extract_main_text, fit_weights, build_weak_labels
from marketpanel.llm.near_dedup import find_near_duplicates
from marketpanel.llm.piece_encoding import PieceCodec
from marketpanel.llm.quality import (
    fit_quality_model,
    grade_documents,
    ratings_from_flags,
)
from marketpanel.llm.secret_scan import find_secrets, build_word_ranks
from marketpanel.llm.substring_dedup import remove_duplicate_substrings
from marketpanel.llm.url_filter import apply_url_rules
from marketpanel.llm.url_rules import build_default_rules


def read_reference_sql(name: str) -> str:
    """Read `sql/<name>.sql`, the DuckDB statement defining the expected result of query `name`."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first one with the same whitespace-normalized text."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first one in its connected component at 75% similarity."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by a matching site `rule`, falling back to a blocklist `pattern`."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), build_default_rules(spark)
    ).select(
        "page_id",
        "host",
        "path",
        F.when(F.col("kind") == "site", F.col("rule")).alias("rule"),
        "verdict",
        F.when(F.col("kind") == "pattern", F.col("rule")).alias("pattern"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of 100+ bytes, returning counts and a hash of each remaining text."""
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return Decontaminator().flag(docs, benchmark)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade from junk (0) to clean (2), and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    ratings = ratings_from_flags(read_table(spark, data_dir, "labels"))
    return grade_documents(docs, fit_quality_model(docs, ratings))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document mentions (`base_labels`) or quotes, and the top score."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    templates = create_literal_df(spark, TEMPLATES, "label", "text")
    max_containment = F.coalesce(F.array_max("matches.containment"), F.lit(0.0))
    return scan_licenses(
        read_table(spark, data_dir, "documents"), templates, PHRASES
    ).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.word").cast("long").alias("first_word"),
        F.array_max("mentions.word").cast("long").alias("last_word"),
        format_labels(F.col("mentions.label")).alias("base_labels"),
        format_labels(F.concat("mentions.label", "matches.label")).alias("labels"),
        F.when(F.size("mentions") > 0, 1.0).otherwise(max_containment).alias("score"),
    )


def piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and a hash of the decoded text."""
    return PieceCodec().round_trip(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = read_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, fit_weights(build_weak_labels(pages)))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secret spans in each document. The base kinds are detected by regex alone."""

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
        return F.array_join(spans, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    docs = read_table(spark, data_dir, "documents")
    base_kinds = ("assign", "access", "hex")
    return find_secrets(docs, build_word_ranks(docs)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )

"""Table access and shared helpers for the corpus operators.

`doc_id` identifies a document, and null text is treated as empty. Operators select only the columns
they need and return only their own, so extra input columns cannot cause name collisions.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.sources.inputs import Inputs


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the table `<name>.parquet` in `data_dir`."""
    return spark.read.parquet(Inputs(spark, data_dir).location(name))


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[str]], *columns: str
) -> DataFrame:
    """Embed a few `rows` as literals in the query plan, so reading them starts no Python worker."""
    structs = [F.struct(*map(F.lit, row)) for row in rows]
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.array(structs)))
        .toDF(*columns)
    )


def null_to_empty(column: str) -> Column:
    """Cast `column` to string and replace nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, treating null text as empty and dropping rows with a null id."""
    texts = docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    return texts.filter(F.col("doc_id").isNotNull())


def filter_documents_by_id(docs: DataFrame, selected_docs: DataFrame) -> DataFrame:
    """Semi-join `docs` to `selected_docs` on `doc_id`, keeping all columns of `docs`."""
    ids = selected_docs.select(F.col("doc_id").alias("chosen_id"))
    return docs.join(ids, docs["doc_id"] == ids["chosen_id"], "left_semi")


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in `text`, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def deterministic_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows by a hash of `key`, so every run returns the same sample."""
    # Pre-filter, oversampling by a safe margin, to limit the data sent to a single task.
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    candidates = df.filter(F.xxhash64(key) / 2.0**64 + 0.5 <= fraction)
    return candidates.orderBy(F.xxhash64(key), *df.columns).limit(max_rows)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

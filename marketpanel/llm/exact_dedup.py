"""Exact deduplication using Grace hash partitioning.

Records are hashed into buckets and spilled to shared storage. A bucket that is too large for an
in-memory hash table is repartitioned with a new seed and spilled again, until every bucket fits. An
open-addressing table then compares the full content, so a hash collision never merges two texts.

Each input batch is deduplicated before spilling to shrink large duplicate groups. A group that
still overflows a bucket is split into sub-buckets, each with a copy of its canonical record.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.batches import Batches, split_batches_by_size, array_to_list
from marketpanel.llm.corpus import get_shuffle_partitions, select_texts
from marketpanel.storage.scratch import materialize_as_table, scratch_tables

# Matches any whitespace run except a single space, which is already normalized.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_RECORD_OVERHEAD_BYTES = 256
_BUCKETS_PER_PARTITION = 16
_MIN_FAN_OUT = 64
_RECORD_COLUMNS = ["bucket", "doc_id", "digest", "content", "copies"]


def find_exact_duplicates(docs: DataFrame, table_bytes: int = 32 << 20) -> DataFrame:
    """Group documents whose texts are identical after collapsing whitespace runs to one space.

    Returns one row per document: `doc_id`, `keep_id` (the minimum id in its group), `group_size`,
    `kept` and `text_sha256` of the normalized text. `table_bytes` limits the size of each hash
    table, although a table can always hold at least two texts regardless of their length.

    Null text is treated as empty. Rows with a null id are dropped. Duplicate rows are reported
    once, but each counts toward `group_size`. Empty input returns an empty result.
    """
    content = F.regexp_replace("text", _IRREGULAR_SPACE, " ").cast("binary")
    records = select_texts(docs).select("doc_id", content.alias("content"))
    batch_deduped = records.withColumn("digest", F.sha2("content", 256)).mapInArrow(
        lambda batches: _deduplicate_within_batches(batches, table_bytes),
        "doc_id long, digest string, leader_id long, content binary, copies long",
    )
    num_initial_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(docs)
    bucketed = batch_deduped.withColumns(
        {
            "bytes": F.octet_length("content").cast("long") + _RECORD_OVERHEAD_BYTES,
            "bucket": F.pmod(F.xxhash64("digest"), num_initial_buckets),
        }
    )
    with scratch_tables(docs.sparkSession) as spill:
        spilled = spill(bucketed)
        pending, ready_dfs = spilled.filter(F.col("copies") > 0), []
        for level in count(1):
            oversized = spill(_find_oversized_buckets(pending, table_bytes))
            if oversized.isEmpty():
                ready_dfs.append(pending.select(_RECORD_COLUMNS))
                break
            ready_dfs.append(
                pending.join(oversized, "bucket", "left_anti").select(_RECORD_COLUMNS)
            )
            overflow = pending.join(oversized, "bucket")
            ready_dfs.append(_split_skewed_buckets(overflow.filter("is_one_text")))
            fan_out = F.greatest("parts", F.lit(_MIN_FAN_OUT))
            part = F.pmod(F.xxhash64(F.lit(level), "digest"), fan_out)
            rehashed = overflow.filter(~F.col("is_one_text")).withColumn(
                "bucket", _sub_bucket(part)
            )
            pending = spill(rehashed.select(*_RECORD_COLUMNS, "bytes"))

        representatives = reduce(DataFrame.union, ready_dfs).groupBy("bucket")
        representatives = representatives.applyInArrow(
            _deduplicate_bucket,
            "leader_id long, digest string, keep_id long, group_size long",
        )
        join_keys = ["leader_id", "digest"]
        result = spilled.join(
            representatives.dropDuplicates(join_keys), join_keys
        ).select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id") == F.col("keep_id")).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
        return materialize_as_table(result.distinct())


def find_canonical_indices(
    contents: Sequence[bytes], hashes: Sequence[int], ids: np.ndarray
) -> np.ndarray:
    """Return, for each record, the index of the lowest-id record with identical content.

    Uses linear probing with a load factor of at most 0.5. `hashes` only select the initial slot.
    """
    slots = [-1] * (2 * len(contents) + 1)
    canonical_indices = np.empty(len(contents), np.int64)
    for index in np.argsort(ids, kind="stable").tolist():
        slot = hashes[index] % len(slots)
        while slots[slot] >= 0 and contents[slots[slot]] != contents[index]:
            slot = (slot + 1) % len(slots)
        if slots[slot] < 0:
            slots[slot] = index
        canonical_indices[index] = slots[slot]
    return canonical_indices


def _get_batch_canonical_indices(records: pa.RecordBatch | pa.Table) -> np.ndarray:
    hashes = [int(digest[:15], 16) for digest in array_to_list(records["digest"])]
    return find_canonical_indices(
        array_to_list(records["content"]), hashes, records["doc_id"].to_numpy()
    )


def _deduplicate_within_batches(
    batches: Batches, table_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Store the content and `copies` count only on the canonical records of each batch."""
    for batch in split_batches_by_size(batches, "content", table_bytes):
        canonical_indices = _get_batch_canonical_indices(batch)
        copy_counts = np.bincount(canonical_indices, minlength=len(batch))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": batch["digest"],
                "leader_id": batch["doc_id"].take(canonical_indices),
                "content": pc.if_else(copy_counts > 0, batch["content"], b""),
                "copies": copy_counts,
            }
        )


def _find_oversized_buckets(records: DataFrame, table_bytes: int) -> DataFrame:
    """Return oversized buckets and the number of half-full hash tables (`parts`) each needs."""
    bucket_stats = records.groupBy("bucket").agg(
        F.least(F.ceil(2 * F.sum("bytes") / table_bytes), F.count("*")).alias("parts"),
        (F.min("digest") == F.max("digest")).alias("is_one_text"),
        F.min("doc_id").alias("first_id"),
        F.sum("copies").alias("all_copies"),
    )
    return bucket_stats.filter(F.col("parts") > 2)


def _split_skewed_buckets(records: DataFrame) -> DataFrame:
    """Salt single-text buckets by id, replicating the canonical record with the total count."""
    salted_bucket = _sub_bucket(F.pmod(F.xxhash64("doc_id"), F.col("parts")))
    salted = records.withColumns(
        {"bucket": salted_bucket, "copies": F.lit(0).cast("long")}
    )
    canonical_replicas = (
        records.filter(F.col("doc_id") == F.col("first_id"))
        .dropDuplicates(["bucket"])
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumns(
            {"bucket": _sub_bucket(F.col("part")), "copies": F.col("all_copies")}
        )
    )
    return salted.select(_RECORD_COLUMNS).union(
        canonical_replicas.select(_RECORD_COLUMNS)
    )


def _sub_bucket(part: Column) -> Column:
    return F.xxhash64("bucket", part)


def _deduplicate_bucket(bucket: pa.Table) -> pa.Table:
    canonical_indices = _get_batch_canonical_indices(bucket)
    group_sizes = np.bincount(canonical_indices, bucket["copies"].to_numpy()).astype(
        np.int64
    )
    return pa.table(
        {
            "leader_id": bucket["doc_id"],
            "digest": bucket["digest"],
            "keep_id": bucket["doc_id"].take(canonical_indices),
            "group_size": group_sizes[canonical_indices],
        }
    )

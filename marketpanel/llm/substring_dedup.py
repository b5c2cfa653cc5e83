"""Exact substring deduplication with a distributed suffix array.

A global suffix sort would shuffle dozens of bytes per byte of text at every recursion level. Only
suffixes with the same leading window need to be co-located, so the array is built in shards
partitioned by anchor:

1. Skip runs of windows with a unique anchor, since they cannot contain duplicates.
2. Extract the remaining runs as fragments and deduplicate them, keeping the earliest. Fragments of
   anchors that are still skewed get longer anchors, which keeps shard sizes bounded.
3. Suffix-sort each shard with the difference-cover algorithm. Group equal windows by comparing the
   prefixes of adjacent suffixes, and record the first occurrence in each group.
4. Remove every window from step 2 that is not a first occurrence from its document.

Hashes are used only for partitioning. Window equality is always checked on the actual bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.anchors import RUN_DTYPE, compute_anchor_runs
from marketpanel.llm.batches import (
    Batches,
    split_batches_by_size,
    lengths_to_offsets,
    run_bounds,
    array_to_list,
    rebatch_by_key,
)
from marketpanel.llm.corpus import get_shuffle_partitions, select_texts
from marketpanel.llm.suffix_array import build_suffix_array
from marketpanel.storage.scratch import materialize_as_table, scratch_tables

_FRAGMENT_SCHEMA = "anchor long, data binary, doc_id long, start int"
_TEXT_BYTES_PER_BUCKET = 16 << 20


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 100, shard_bytes: int = 128 << 10
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that also occurs earlier in the corpus.

    Occurrences are ordered by `doc_id`, then start offset. Substrings never cross documents, may
    overlap, and are matched against the original input. Returns one row per document: `doc_id`,
    `n_bytes`, `removed` (maximal spans, as `start` and exclusive `end`) and `kept`, which is binary
    because a span boundary can split a UTF-8 character. `shard_bytes` only affects shard size.

    Null text is treated as empty, and text shorter than `min_bytes` is unchanged. Rows with a null
    ID are dropped. Rows that share an ID are deduplicated, keeping the lexicographically greatest
    text. Empty input returns an empty result.
    """
    texts = select_texts(docs).select(
        "doc_id", F.col("text").cast("binary").alias("data")
    )
    row_count, distinct_id_count, total_bytes = texts.agg(
        F.count("*"), F.count_distinct("doc_id"), F.sum(F.octet_length("data"))
    ).first()
    if row_count > distinct_id_count:
        texts = texts.groupBy("doc_id").agg(F.max("data").alias("data"))
    buckets = max(
        get_shuffle_partitions(docs), (total_bytes or 0) // _TEXT_BYTES_PER_BUCKET
    )
    # Each step halves the gap between anchor and window length, roughly halving the run length.
    slack = 2 * min_bytes // 3
    initial_length, *longer_lengths = [
        min_bytes - (slack >> step) for step in range(slack.bit_length() + 1)
    ]

    bucketed_runs = texts.mapInArrow(
        partial(_partition_runs_by_anchor, min_bytes, initial_length, buckets),
        "bucket long, runs binary",
    )
    recurring_runs = bucketed_runs.groupBy("bucket").applyInArrow(
        _find_recurring_runs, "anchor long, doc_id long, start int, windows short"
    )
    candidates = materialize_as_table(
        _group_runs_by_document(recurring_runs, "suspects")
    )

    with scratch_tables(docs.sparkSession) as materialize:
        runs = texts.join(candidates, "doc_id").select(
            "doc_id", "data", F.inline("suspects")
        )
        data = F.substring(
            "data", F.col("start") + 1, F.col("windows") + (min_bytes - 1)
        )
        fragments, shards = (
            materialize(_deduplicate_fragments(runs.withColumn("data", data))),
            [],
        )
        for anchor_bytes in longer_lengths:
            sizes = fragments.groupBy("anchor").agg(F.sum("bytes").alias("bytes"))
            skewed_anchors = materialize(
                sizes.filter(F.col("bytes") > shard_bytes).select("anchor")
            )
            if skewed_anchors.isEmpty():
                break
            shards.append(fragments.join(skewed_anchors, "anchor", "left_anti"))
            skewed_fragments = fragments.join(skewed_anchors, "anchor", "left_semi")
            reanchored = skewed_fragments.mapInArrow(
                partial(_reanchor_fragments, min_bytes, anchor_bytes), _FRAGMENT_SCHEMA
            )
            fragments = materialize(_deduplicate_fragments(reanchored))
        first_occurrences = (
            reduce(DataFrame.unionByName, shards, fragments)
            .repartition("anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(
                partial(_find_first_occurrence_runs, min_bytes, shard_bytes),
                "doc_id long, start int, windows int",
            )
        )
        first_occurrences = materialize_as_table(
            _group_runs_by_document(first_occurrences, "originals")
        )

    texts_with_runs = texts.join(candidates, "doc_id", "left").join(
        first_occurrences, "doc_id", "left"
    )
    return texts_with_runs.mapInArrow(
        partial(_remove_duplicate_spans, min_bytes),
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )


def _group_runs_by_document(runs: DataFrame, output_col: str) -> DataFrame:
    """Collect runs into one list per document. The list size is bounded by document length."""
    run = F.struct(*(column for column in runs.columns if column != "doc_id"))
    return (
        runs.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list(run).alias(output_col))
    )


def _deduplicate_fragments(fragments: DataFrame) -> DataFrame:
    first_position = F.min(F.struct("doc_id", "start")).alias("place")
    deduplicated = fragments.groupBy("anchor", "data").agg(first_position)
    return deduplicated.select(
        "anchor", "data", "place.*", F.octet_length("data").alias("bytes")
    )


def _partition_runs_by_anchor(
    window: int, anchor_bytes: int, buckets: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Compute each batch's runs and serialize them into buckets by anchor hash.

    An anchor's bucket needs only one run per batch to detect recurrence. The remaining runs are
    spread across all buckets to avoid skew.
    """
    for batch in split_batches_by_size(batches, "data", _TEXT_BYTES_PER_BUCKET):
        texts = zip(array_to_list(batch["doc_id"]), array_to_list(batch["data"]))
        serialized = [
            compute_anchor_runs(*text, window, anchor_bytes).tobytes() for text in texts
        ]
        runs = np.frombuffer(b"".join(serialized), RUN_DTYPE)
        runs, is_repeat = _mark_recurring(runs)
        bucket_ids = (
            np.where(is_repeat, np.arange(len(runs)), runs["anchor"] >> 16) % buckets
        )
        order = bucket_ids.argsort(kind="stable")
        runs, bucket_ids = runs.take(order), bucket_ids[order]
        bounds = run_bounds(bucket_ids)
        payloads = [runs[start:end].tobytes() for start, end in pairwise(bounds)]
        yield pa.record_batch(
            {"bucket": bucket_ids[bounds[:-1]], "runs": pa.array(payloads, pa.binary())}
        )


def _find_recurring_runs(bucket: pa.Table) -> pa.Table:
    runs, _ = _mark_recurring(
        np.frombuffer(b"".join(array_to_list(bucket["runs"])), RUN_DTYPE)
    )
    runs = runs[runs["recurs"]]
    return pa.table(
        {name: runs[name].copy() for name in ("anchor", "doc_id", "start", "windows")}
    )


def _mark_recurring(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort `runs` by anchor and set `recurs` on those that share an anchor.

    Returns the sorted runs and a mask that is true for all but the first run of each anchor.
    """
    runs = runs.take(runs["anchor"].argsort())
    is_repeat = np.zeros(len(runs), bool)
    is_repeat[1:] = runs["anchor"][1:] == runs["anchor"][:-1]
    runs["recurs"] |= is_repeat | np.roll(is_repeat, -1)
    return runs, is_repeat


def _reanchor_fragments(
    window: int, anchor_bytes: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "data", 256 << 10):
        fragments = zip(
            *(array_to_list(batch[name]) for name in ("doc_id", "start", "data"))
        )
        anchors, subfragments, doc_ids, starts = zip(
            *(
                (
                    anchor,
                    data[start : start + num_windows + window - 1],
                    doc_id,
                    offset + start,
                )
                for doc_id, offset, data in fragments
                for anchor, _, start, num_windows, _ in compute_anchor_runs(
                    doc_id, data, window, anchor_bytes
                ).tolist()
            )
        )
        yield pa.record_batch(
            {
                "anchor": anchors,
                "data": subfragments,
                "doc_id": doc_ids,
                "start": np.int32(starts),
            }
        )


def _find_first_occurrence_runs(
    window: int, shard_bytes: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows that are the first occurrence of their byte sequence."""
    for shard in rebatch_by_key(
        split_batches_by_size(batches, "data", shard_bytes), "anchor"
    ):
        # Sort in corpus order so that a window's first occurrence has the lowest offset.
        shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        text = np.frombuffer(b"".join(array_to_list(shard["data"])), np.uint8)
        lengths = shard["bytes"].to_numpy()
        offsets = lengths_to_offsets(lengths)
        byte_to_fragment = np.arange(len(shard)).repeat(lengths)

        suffixes = build_suffix_array(text.astype(np.int64) + 1)
        suffixes = suffixes[
            suffixes + window <= offsets[byte_to_fragment[suffixes] + 1]
        ]
        prefixes = sliding_window_view(text, window)[suffixes]
        is_group_start = np.append(True, (prefixes[1:] != prefixes[:-1]).any(axis=1))
        first_positions = np.sort(
            np.minimum.reduceat(suffixes, is_group_start.nonzero()[0])
        )

        bounds = run_bounds(
            first_positions
            + byte_to_fragment[first_positions]
            - np.arange(len(first_positions))
        )
        run_starts = first_positions[bounds[:-1]]
        fragment_ids = byte_to_fragment[run_starts]
        doc_offsets = (
            shard["start"].to_numpy()[fragment_ids] + run_starts - offsets[fragment_ids]
        )
        yield pa.record_batch(
            {
                "doc_id": shard["doc_id"].take(fragment_ids),
                "start": doc_offsets.astype(np.int32),
                "windows": np.diff(bounds).astype(np.int32),
            }
        )


def _remove_duplicate_spans(window: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    span_list_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for batch in split_batches_by_size(batches, "data"):
        texts, removed_spans, deduped_texts = array_to_list(batch["data"]), [], []
        for data, *ranges in zip(
            texts,
            _runs_to_ranges(batch["suspects"]),
            _runs_to_ranges(batch["originals"]),
        ):
            spans = _find_duplicate_spans(window, *ranges)
            bounds = [0, *(bound for span in spans for bound in span), len(data)]
            removed_spans.append(spans)
            deduped_texts.append(
                b"".join(
                    data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": [len(data) for data in texts],
                "removed": pa.array(removed_spans, span_list_type),
                "kept": deduped_texts,
            }
        )


def _runs_to_ranges(run_lists: pa.ListArray) -> list[np.ndarray]:
    """Return a (2, n) array per document, with run starts in row 0 and exclusive ends in row 1."""
    runs = run_lists.flatten()
    starts = runs.field("start").to_numpy()
    ranges = np.stack((starts, starts + runs.field("windows").to_numpy()))
    bounds = lengths_to_offsets(run_lists.value_lengths().fill_null(0).to_numpy())
    return [ranges[:, start:end] for start, end in pairwise(bounds.tolist())]


def _find_duplicate_spans(
    window: int, candidates: np.ndarray, first_occurrences: np.ndarray
) -> list[tuple[int, int]]:
    """Return the maximal byte spans covered by candidate windows that are not first occurrences."""
    if not candidates.size:
        return []
    # First occurrences lie within candidates, so each ends one duplicate range and starts the next.
    starts = np.sort(np.concatenate((candidates[0], first_occurrences[1])))
    ends = np.sort(np.concatenate((candidates[1], first_occurrences[0])))
    starts, ends = starts[starts < ends], ends[starts < ends] + (window - 1)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return list(zip(starts[is_gap[:-1]].tolist(), ends[is_gap[1:]].tolist()))

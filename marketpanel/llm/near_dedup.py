"""Near-duplicate detection using a Chosen Path set similarity join.

1. Compute one MinHash sketch per document and collapse documents with identical shingle sets.
2. Build the upper tree levels by shuffling ids. A node that fits in one task is processed there
   using only sketches, and yields candidate groups rather than pairs.
3. Join only the candidates back to their texts. Each task verifies edges against the full shingle
   sets and returns one edge per document, which is enough to compute connected components.

Branching never shrinks a dense cluster of near-duplicates. Such a cluster is split into slices that
each include its pivot (lowest-id document). Only members left unconnected to the pivot are then
compared with the whole cluster.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.batches import (
    Batches,
    split_batches_by_size,
    run_bounds,
    rebatch_by_key,
)
from marketpanel.llm.chosen_path import ChosenPathForest
from marketpanel.llm.corpus import select_texts
from marketpanel.llm.shingles import (
    cluster_by_jaccard,
    compute_shingle_sets,
    sketch_matrix,
    compute_minhash_sketch,
)
from marketpanel.operators.components import connected_components
from marketpanel.storage.scratch import materialize_as_table

_MEMBER_SCHEMA = "node long, doc_id long, weight long"
# Minimum document weight in shingles, which caps the number of documents per task.
_MIN_WEIGHT = 512


def find_near_duplicates(
    docs: DataFrame,
    forest: ChosenPathForest = ChosenPathForest(),
    width: int = 5,
    task_shingles: int = 2_000_000,
) -> DataFrame:
    """Cluster documents whose `width`-word shingles have Jaccard similarity >= `forest.threshold`.

    Returns one row per document: `doc_id`, `n_shingles`, `component_id` (the minimum id in its
    connected component) and `kept`. Every edge is verified against the full shingle sets; `forest`
    determines recall. `task_shingles` only controls task size.

    Null or blank text has no shingles and no edges. Rows with a null id are dropped. Rows sharing
    an id are treated as one document, with the edges of all their texts and the largest shingle
    count. Empty input returns an empty result.
    """
    texts = select_texts(docs)
    sketches = materialize_as_table(
        texts.mapInArrow(
            partial(_compute_sketches, width),
            "doc_id long, n_shingles long, digest binary, sketch binary",
        )
    )
    non_empty = sketches.filter(F.col("n_shingles") > 0)
    distinct_sets = materialize_as_table(
        non_empty.groupBy("digest", "sketch").agg(
            F.min("doc_id").alias("doc_id"),
            F.greatest(F.max("n_shingles"), F.lit(_MIN_WEIGHT)).alias("weight"),
        )
    )
    exact_edges = non_empty.join(
        distinct_sets.select("digest", F.col("doc_id").alias("root")), "digest"
    )
    near_edges = _SimilarityJoin(
        texts, distinct_sets.drop("digest"), forest, width, task_shingles
    ).links()
    edge_dfs = [
        materialize_as_table(df.select("doc_id", "root"))
        for df in (exact_edges, near_edges)
    ]
    components = connected_components(reduce(DataFrame.union, edge_dfs))

    shingle_counts = sketches.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles")
    )
    component_id = F.coalesce("component", "doc_id")
    return shingle_counts.join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


@dataclass(frozen=True)
class _SimilarityJoin:
    """Similarity self-join over distinct shingle `sets` (`doc_id`, `sketch`, `weight`)."""

    texts: DataFrame
    sets: DataFrame
    forest: ChosenPathForest
    width: int
    capacity: int

    def links(self) -> DataFrame:
        """Return enough (`doc_id`, `root`) pairs to span each component of verified matches."""
        members = self.sets.mapInArrow(
            partial(_assign_initial_nodes, self.forest), _MEMBER_SCHEMA
        )
        ready_dfs, cluster_dfs, edge_dfs = [], [], []
        for depth in count(self.forest.min_depth):
            sized_members = materialize_as_table(self._sized(members))
            within_capacity = sized_members.filter(F.col("slices") == 1)
            ready_dfs.append(
                within_capacity.select("node", "doc_id", F.lit(depth).alias("depth"))
            )
            oversized = sized_members.filter(F.col("slices") > 1)
            if oversized.isEmpty():
                break
            if depth >= self.forest.max_depth:
                cluster_dfs.append(oversized)
                break
            dense_nodes = materialize_as_table(self._dense_nodes(oversized))
            cluster_dfs.append(oversized.join(dense_nodes, "node", "left_semi"))
            sparse = self._with_sketches(
                oversized.join(dense_nodes, "node", "left_anti")
            )
            members = sparse.mapInArrow(
                partial(_assign_child_nodes, self.forest), _MEMBER_SCHEMA
            )
        if cluster_dfs:
            cluster_edges, tiles = self._break_up(
                reduce(DataFrame.unionByName, cluster_dfs)
            )
            edge_dfs.append(cluster_edges)
            ready_dfs.append(tiles.withColumn("depth", F.lit(self.forest.max_depth)))

        nodes = _partition_by_node(
            self._with_sketches(reduce(DataFrame.union, ready_dfs))
        )
        candidates = nodes.mapInArrow(
            partial(_find_candidate_groups, self.forest), "node long, doc_id long"
        )
        return reduce(DataFrame.union, edge_dfs, self._confirmed(candidates))

    def _sized(self, members: DataFrame) -> DataFrame:
        """Drop singleton nodes and add each node's minimum id (`pivot`) and task count (`slices`)."""
        node_stats = members.groupBy("node").agg(
            F.min("doc_id").alias("pivot"), F.count("*").alias("size"), self._slices()
        )
        # Spark only splits a skewed node across tasks if both sides of the join are shuffled.
        return members.join(
            node_stats.filter(F.col("size") > 1).drop("size").hint("rebalance"), "node"
        )

    def _dense_nodes(self, members: DataFrame) -> DataFrame:
        """Return the nodes in which most sketches are similar to the pivot's sketch."""
        min_agreement = self.forest.least_agreement()

        @F.arrow_udf("boolean")
        def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
            return pa.array(
                (sketch_matrix(left) == sketch_matrix(right)).sum(axis=1)
                >= min_agreement
            )

        pivots = self.sets.select(
            F.col("doc_id").alias("pivot"), F.col("sketch").alias("first")
        )
        pairs = self._with_sketches(members).join(pivots, "pivot")
        match_rate = F.avg(is_similar("sketch", "first").cast("int"))
        return (
            pairs.groupBy("node")
            .agg(match_rate.alias("share"))
            .filter("share > 0.5")
            .select("node")
        )

    def _break_up(self, members: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split oversized nodes, returning within-slice edges and tiles covering unresolved pairs.

        Multiple trees find the same cluster, so nodes that share a pivot are merged.
        """
        merged = members.select(
            F.col("pivot").alias("node"), "doc_id", "weight"
        ).distinct()
        clusters = materialize_as_table(
            self._sized(merged).withColumn("slice", _hash_partition_id("slices"))
        )
        slices = clusters.select(
            F.xxhash64("node", "slice").alias("node"),
            F.explode(F.array("doc_id", "pivot")).alias("doc_id"),
        )
        edges = materialize_as_table(self._confirmed(slices))

        unmatched = clusters.filter(F.col("doc_id") != F.col("pivot"))
        unmatched = unmatched.join(
            edges.toDF("doc_id", "pivot"), ["doc_id", "pivot"], "left_anti"
        )
        partition_counts = materialize_as_table(
            unmatched.groupBy("node").agg(self._slices().alias("parts"))
        )
        left = unmatched.join(partition_counts, "node").withColumn(
            "part", _hash_partition_id("parts")
        )
        left = left.withColumn("slice", _explode_partition_ids("slices"))
        right = clusters.join(partition_counts, "node").withColumn(
            "part", _explode_partition_ids("parts")
        )
        tile_id = F.xxhash64("node", "slice", "part").alias("node")
        return edges, left.unionByName(right).select(tile_id, "doc_id").distinct()

    def _confirmed(self, candidates: DataFrame) -> DataFrame:
        threshold = Fraction(self.forest.threshold).limit_denominator(10_000)
        return _partition_by_node(
            candidates.distinct().join(self.texts, "doc_id")
        ).mapInArrow(
            partial(_verify_candidates, self.width, threshold), "doc_id long, root long"
        )

    def _with_sketches(self, members: DataFrame) -> DataFrame:
        return members.join(self.sets.select("doc_id", "sketch"), "doc_id")

    def _slices(self) -> Column:
        return F.ceil(F.sum("weight") / self.capacity).alias("slices")


def _hash_partition_id(num_partitions_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(num_partitions_col))


def _explode_partition_ids(num_partitions_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(num_partitions_col) - 1))


def _partition_by_node(members: DataFrame) -> DataFrame:
    return members.repartition("node").sortWithinPartitions("node", "doc_id")


def _compute_sketches(width: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text"):
        shingle_sets = compute_shingle_sets(batch["text"], width)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    hashlib.sha256(shingles).digest() for shingles in shingle_sets
                ],
                "sketch": [
                    compute_minhash_sketch(shingles) for shingles in shingle_sets
                ],
            }
        )


def _assign_initial_nodes(
    forest: ChosenPathForest, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Route each document from the root of every tree to its nodes at `forest.min_depth`."""
    roots = np.arange(forest.tree_count(), dtype=np.uint64)
    for batch in batches:
        sketches = sketch_matrix(batch["sketch"])
        rows = np.arange(len(batch)).repeat(len(roots))
        nodes = np.tile(roots, len(batch))
        for _ in range(forest.min_depth):
            rows, nodes = forest.branch(sketches, rows, nodes)
        yield _build_member_batch(batch, rows, nodes)


def _assign_child_nodes(
    forest: ChosenPathForest, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.arange(len(batch))
        nodes = batch["node"].to_numpy().view(np.uint64)
        yield _build_member_batch(
            batch, *forest.branch(sketch_matrix(batch["sketch"]), rows, nodes)
        )


def _build_member_batch(
    batch: pa.RecordBatch, rows: np.ndarray, nodes: np.ndarray
) -> pa.RecordBatch:
    documents = batch.select(["doc_id", "weight"]).take(rows)
    return documents.add_column(0, "node", pa.array(nodes.view(np.int64)))


def _find_candidate_groups(
    forest: ChosenPathForest, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield candidate groups keyed by minimum id, so groups found by different trees merge.

    Groups from tiles get separate keys: they may share a minimum id, and merging them would
    recreate the oversized cluster.
    """
    for batch in rebatch_by_key(batches, "node"):
        sketches, depths = sketch_matrix(batch["sketch"]), batch["depth"].to_numpy()
        ids, nodes = batch["doc_id"].to_numpy(), batch["node"].to_numpy().view(
            np.uint64
        )
        group_keys = np.where(
            depths < forest.max_depth, ids, ids ^ nodes.view(np.int64)
        )
        groups = [
            start + rows
            for start, end in pairwise(run_bounds(nodes).tolist())
            for rows in forest.look_alikes(
                sketches[start:end], nodes[start], depths[start]
            )
        ]
        if groups:
            first_indices = np.repeat(
                [group[0] for group in groups], [len(group) for group in groups]
            )
            yield pa.record_batch(
                {
                    "node": group_keys[first_indices],
                    "doc_id": ids[np.concatenate(groups)],
                }
            )


def _verify_candidates(
    width: int, threshold: Fraction, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(split_batches_by_size(batches, "text"), "node"):
        chunks = split_batches_by_size([batch], "text")
        shingle_sets = [
            shingles
            for chunk in chunks
            for shingles in compute_shingle_sets(chunk["text"], width)
        ]
        group_bounds = pairwise(run_bounds(batch["node"].to_numpy()).tolist())
        root_indices = [
            start + cluster_by_jaccard(shingle_sets[start:end], threshold)
            for start, end in group_bounds
        ]
        ids = batch["doc_id"].to_numpy()
        root_ids = ids[np.concatenate(root_indices)]
        yield pa.record_batch({"doc_id": ids, "root": root_ids}).filter(ids != root_ids)

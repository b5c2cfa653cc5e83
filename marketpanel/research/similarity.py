"""Market-wide nearest-neighbor search by cosine similarity of each year's daily returns.

Spherical k-means partitions each year's tickers into clusters (*cells*), whose number scales with
the ticker count. Each ticker first searches its own cell. Another cell is pruned only if its
centroid and radius prove that no member beats the current k-th neighbor by more than the tolerance.
Similarities to centroids and other tickers are computed by matrix multiplication in bounded-size
tiles that emit only the required rows. Cells are grouped into coarse clusters (the `district`
column), so a query vector is shuffled once per coarse cluster it probes rather than once per cell.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from marketpanel.operators.joins import broadcast_if_small
from marketpanel.research.vectors import (
    DAYS_IN_YEAR,
    filter_informative_vectors,
    sum_arrays,
    year_matrix,
    yearly_vectors,
)
from marketpanel.storage.scratch import materialize_as_table

_TICKER_KEY = ["year", "ticker"]
_CELL_KEY = ["year", "cell"]
_MATCH_SCHEMA = "neighbor string, similarity double"
# With 2,000-ticker tiles, a task holds 70 MB of a coarse cluster's vectors and 70 MB of queries.
_CELLS_PER_COARSE_CLUSTER = 12


def similar_tickers(
    returns: DataFrame,
    neighbors: int = 5,
    tolerance: float = 0.01,
    tile_size: int = 2000,
    training_steps: int = 1,
) -> DataFrame:
    """Find the `neighbors` most similar tickers per year and ticker, ranked in `place`.

    Each `similarity` is an exact cosine, at most `tolerance` below the optimum for its rank.
    `tile_size` and `training_steps` only tune performance. If the returns have no cluster
    structure, no cells can be pruned.
    """
    search = _NeighborSearch(neighbors, tolerance, tile_size)
    vectors = filter_informative_vectors(yearly_vectors(returns))
    vectors = materialize_as_table(
        vectors.mapInArrow(
            _to_dense_unit_vectors, "year int, ticker string, values array<double>"
        )
    )
    centroids = materialize_as_table(search.seeds(vectors))
    clustered = search.settle(vectors, centroids)
    for _ in range(training_steps):
        centroids = materialize_as_table(sum_arrays(clustered, _CELL_KEY))
        clustered = search.settle(vectors, centroids)

    in_cell_matches = materialize_as_table(
        search.best(search.matches(clustered, clustered))
    )
    thresholds = in_cell_matches.filter(F.col("place") == neighbors).select(
        *_TICKER_KEY, "similarity"
    )
    cells = centroids.join(
        clustered.groupBy(_CELL_KEY).agg(F.max("angle").alias("radius")), _CELL_KEY
    )
    probes = materialize_as_table(
        search.promising(clustered.join(thresholds, _TICKER_KEY, "left"), cells)
    )
    cross_cell_matches = search.matches_abroad(probes, vectors, clustered)
    top_matches = search.best(
        in_cell_matches.drop("place").unionByName(cross_cell_matches)
    )
    return top_matches.select(*_TICKER_KEY, "place", "neighbor", "similarity")


@dataclass(frozen=True)
class _NeighborSearch:
    neighbors: int
    tolerance: float
    tile_size: int

    def seeds(self, vectors: DataFrame) -> DataFrame:
        """Select initial cell centroids by hash, one for every `tile_size` tickers."""
        cell_counts = vectors.groupBy("year").agg(
            F.ceil(F.count("*") / self.tile_size).alias("cells")
        )
        cell = F.pmod(F.xxhash64("ticker"), F.col("cells")).alias("cell")
        seed = F.min_by("values", F.xxhash64("ticker")).alias("values")
        return (
            vectors.join(F.broadcast(cell_counts), "year")
            .groupBy("year", cell)
            .agg(seed)
        )

    def settle(self, vectors: DataFrame, centroids: DataFrame) -> DataFrame:
        """Assign each vector to its nearest `cell` and add the `angle` to that cell's centroid."""

        def find_nearest_cell(
            queries: pa.Table, cells: pa.Table, cosines: np.ndarray
        ) -> pa.Table:
            assignments = queries.select(_TICKER_KEY).append_column(
                "angle", [np.arccos(cosines.max(axis=1))]
            )
            return assignments.append_column(
                "cell", cells["cell"].take(cosines.argmax(axis=1))
            )

        candidates = self._in_tiles(
            vectors, centroids, ["year"], find_nearest_cell, "angle double, cell long"
        )
        assignments = candidates.groupBy(_TICKER_KEY).agg(
            F.min(F.struct("angle", "cell")).alias("home")
        )
        return materialize_as_table(
            vectors.join(assignments.select(*_TICKER_KEY, "home.*"), _TICKER_KEY)
        )

    def promising(self, queries: DataFrame, cells: DataFrame) -> DataFrame:
        """Select the other cells that could beat each query's `similarity` plus the tolerance.

        A query with a null `similarity` probes all other cells.
        """

        def select_probes(
            queries: pa.Table, cells: pa.Table, cosines: np.ndarray
        ) -> pa.Table:
            upper_bounds = np.cos(
                np.maximum(np.arccos(cosines) - cells["radius"].to_numpy(), 0)
            )
            thresholds = (
                queries["similarity"].fill_null(-np.inf).to_numpy() + self.tolerance
            )
            is_other_cell = (
                queries["cell"].to_numpy()[:, None] != cells["cell"].to_numpy()
            )
            query_indices, cell_indices = np.nonzero(
                is_other_cell & (upper_bounds > thresholds[:, None])
            )
            probes = queries.select(_TICKER_KEY).take(query_indices)
            return probes.append_column("cell", cells["cell"].take(cell_indices))

        return self._in_tiles(queries, cells, ["year"], select_probes, "cell long")

    def matches(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Find each query's top matches in every tile of its `cell`."""
        return self._in_tiles(
            queries, candidates, _CELL_KEY, self._closest, _MATCH_SCHEMA
        )

    def matches_abroad(
        self, probes: DataFrame, vectors: DataFrame, clustered: DataFrame
    ) -> DataFrame:
        """Find each ticker's top matches per coarse cluster, among its cells in `probes`."""

        def search_cells(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            query_vectors = _normalize_rows(queries)
            candidate_cells = candidates["cell"].to_numpy()
            probe_counts = pc.list_value_length(queries["cells"]).to_numpy()
            query_indices = np.repeat(np.arange(len(queries)), probe_counts)
            probed_cells = pc.list_flatten(queries["cells"]).to_numpy()
            results = []
            for cell in np.intersect1d(candidate_cells, probed_cells):
                for tile_indices in self._slices(
                    np.flatnonzero(candidate_cells == cell)
                ):
                    tile = candidates.take(tile_indices)
                    tile_vectors = _normalize_rows(tile)
                    for batch_indices in self._slices(
                        query_indices[probed_cells == cell]
                    ):
                        cosines = np.clip(
                            query_vectors[batch_indices] @ tile_vectors.T, -1, 1
                        )
                        query_keys = queries.select(_TICKER_KEY).take(batch_indices)
                        results.append(self._closest(query_keys, tile, cosines))
            return self._leading(pa.concat_tables(results)) if results else pa.table({})

        coarse_cluster = F.floor(F.col("cell") / _CELLS_PER_COARSE_CLUSTER).alias(
            "district"
        )
        probe_lists = probes.groupBy(*_TICKER_KEY, coarse_cluster).agg(
            F.collect_list("cell").alias("cells")
        )
        probe_lists = probe_lists.withColumn("cells", F.sort_array("cells"))
        sides = probe_lists.join(vectors, _TICKER_KEY), clustered.select(
            "*", coarse_cluster
        )
        block_size = self.tile_size * _CELLS_PER_COARSE_CLUSTER
        return _apply_to_block_pairs(
            *sides, ["year", "district"], block_size, search_cells, _MATCH_SCHEMA
        )

    def best(self, matches: DataFrame) -> DataFrame:
        rank_window = Window.partitionBy(_TICKER_KEY).orderBy(
            F.desc("similarity"), "neighbor"
        )
        return (
            matches.filter(F.col("ticker") != F.col("neighbor"))
            .withColumn("place", F.row_number().over(rank_window))
            .filter(F.col("place") <= self.neighbors)
        )

    def _closest(
        self, queries: pa.Table, candidates: pa.Table, cosines: np.ndarray
    ) -> pa.Table:
        # Keep one extra neighbor, since a ticker also matches itself.
        k = min(self.neighbors + 1, len(candidates))
        neighbor_indices = np.argpartition(-cosines, k - 1, axis=1)[:, :k].ravel()
        query_indices = np.repeat(np.arange(len(queries)), k)
        return (
            queries.select(_TICKER_KEY)
            .take(query_indices)
            .append_column("neighbor", candidates["ticker"].take(neighbor_indices))
            .append_column("similarity", [cosines[query_indices, neighbor_indices]])
        )

    def _leading(self, matches: pa.Table) -> pa.Table:
        """Keep the top k of one year's `matches` per ticker, using the same ordering as `best`."""
        sort_keys = [
            ("ticker", "ascending"),
            ("similarity", "descending"),
            ("neighbor", "ascending"),
        ]
        matches = matches.sort_by(sort_keys)
        ticker_codes = (
            matches["ticker"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        ranks = np.arange(len(ticker_codes)) - np.searchsorted(
            ticker_codes, ticker_codes
        )
        return matches.filter(ranks < self.neighbors)

    def _slices(self, indices: np.ndarray) -> list[np.ndarray]:
        return np.split(indices, range(self.tile_size, len(indices), self.tile_size))

    def _in_tiles(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        keys: Sequence[str],
        selector: Callable,
        extra_schema: str,
    ) -> DataFrame:
        """Apply `selector` to each tile of cosines of `queries` and `candidates` sharing `keys`."""

        def compare(left: pa.Table, right: pa.Table) -> pa.Table:
            return selector(
                left,
                right,
                np.clip(_normalize_rows(left) @ _normalize_rows(right).T, -1, 1),
            )

        return _apply_to_block_pairs(
            queries, candidates, keys, self.tile_size, compare, extra_schema
        )


def _apply_to_block_pairs(
    queries: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    block_size: int,
    func: Callable,
    extra_schema: str,
) -> DataFrame:
    """Apply `func` to every pair of `queries` and `candidates` blocks that share `keys`.

    Each block holds about `block_size` rows.
    """

    def count_blocks(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy(keys).agg(F.ceil(F.count("*") / block_size).alias(count_col))

    def group_into_blocks(
        df: DataFrame, hash_axis: str, replica_axis: str
    ) -> GroupedData:
        replicated = (
            df.join(grid, keys)
            .withColumn(hash_axis, F.pmod(F.xxhash64(*df.columns), F.col(hash_axis)))
            .withColumn(
                replica_axis, F.explode(F.sequence(F.lit(0), F.col(replica_axis) - 1))
            )
        )
        # Re-alias the columns to avoid ambiguous references when both sides are the same table.
        return replicated.toDF(*replicated.columns).groupBy(*keys, "row", "column")

    def apply_if_nonempty(left: pa.Table, right: pa.Table) -> pa.Table:
        return func(left, right) if left and right else pa.table({})

    grid = count_blocks(queries, "row").join(count_blocks(candidates, "column"), keys)
    grid = broadcast_if_small(materialize_as_table(grid))
    cogrouped = group_into_blocks(queries, "row", "column").cogroup(
        group_into_blocks(candidates, "column", "row")
    )
    return cogrouped.applyInArrow(
        apply_if_nonempty, f"year int, ticker string, {extra_schema}"
    )


def _to_dense_unit_vectors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matrix = year_matrix(batch)
        unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        yield batch.select(_TICKER_KEY).append_column(
            "values", pa.array(list(unit_vectors))
        )


def _normalize_rows(table: pa.Table) -> np.ndarray:
    matrix = pc.list_flatten(table["values"]).to_numpy().reshape(-1, DAYS_IN_YEAR)
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny
    )

"""Correlation matrices for index lists, and clusters of highly correlated tickers."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from marketpanel.operators.components import connected_components
from marketpanel.operators.joins import join_members
from marketpanel.operators.returns import clipped_daily_returns
from marketpanel.research.vectors import points, to_coo_arrays
from marketpanel.storage.scratch import materialize

_PAIRS_SCHEMA = (
    "list_id bigint, ticker_a string, ticker_b string, "
    "day_count bigint, covariance double, correlation double"
)
# A variance below this fraction of the mean square has lost too much precision to cancellation.
_CANCELLATION_THRESHOLD = 1e-6


def member_correlations(
    returns: DataFrame, rosters: DataFrame, min_days: int = 60, block_size: int = 256
) -> DataFrame:
    """Compute pairwise covariance and correlation of each list's members over their common dates.

    The matrix is split into tiles, one per pair of member blocks, and each tile is computed with
    matrix products. This avoids a self-join of daily rows and distributes large lists across tasks.
    """

    def correlate(tile: pa.Table) -> pa.Table:
        return _tile_correlations(tile, min_days)

    return _group_into_tiles(returns, rosters, min_days, block_size).applyInArrow(
        correlate, _PAIRS_SCHEMA
    )


def _group_into_tiles(
    returns: DataFrame, rosters: DataFrame, min_days: int, block_size: int
) -> GroupedData:
    series = (
        clipped_daily_returns(returns)
        .groupBy("ticker")
        .agg(points(F.unix_date("date")))
        .filter(F.size("points") >= min_days)
    )
    members = rosters.select(
        "list_id",
        F.floor((F.size("tickers") - 1) / block_size).alias("last_block"),
        F.posexplode("tickers").alias("slot", "ticker"),
    ).withColumn("block", F.floor(F.col("slot") / block_size))
    return (
        join_members(series, members)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), "last_block")))
        .withColumn("row_block", F.least("block", "partner"))
        .withColumn("column_block", F.greatest("block", "partner"))
        .groupBy("list_id", "row_block", "column_block")
    )


def _tile_correlations(tile: pa.Table, min_days: int) -> pa.Table:
    row_indices, days, returns = to_coo_arrays(tile)
    unique_days, day_indices = np.unique(days, return_inverse=True)
    values, observed = np.zeros((2, tile.num_rows, len(unique_days)))
    values[row_indices, day_indices], observed[row_indices, day_indices] = returns, 1

    blocks = tile["block"].to_numpy()
    positions = tile["slot"].to_numpy()
    rows = np.flatnonzero(blocks == tile["row_block"][0].as_py())
    columns = np.flatnonzero(blocks == tile["column_block"][0].as_py())
    common_days = observed[rows] @ observed[columns].T
    pairs = np.nonzero(
        (common_days >= min_days) & (positions[rows, None] < positions[columns])
    )
    indices_a = rows[pairs[0]]
    indices_b = columns[pairs[1]]
    count = common_days[pairs]

    def sum_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left[rows] @ right[columns].T)[pairs]

    sum_x = sum_products(values, observed)
    sum_y = sum_products(observed, values)
    sum_sq_x = sum_products(values**2, observed)
    sum_sq_y = sum_products(observed, values**2)
    xx = sum_sq_x - sum_x**2 / count
    yy = sum_sq_y - sum_y**2 / count
    xy = sum_products(values, values) - sum_x * sum_y / count
    for pair in np.flatnonzero(
        (xx < _CANCELLATION_THRESHOLD * sum_sq_x)
        | (yy < _CANCELLATION_THRESHOLD * sum_sq_y)
    ):
        pair_rows = [indices_a[pair], indices_b[pair]]
        xx[pair], yy[pair], xy[pair] = _centered_sums(
            values[pair_rows][:, observed[pair_rows].all(axis=0)]
        )

    is_constant = (xx == 0) | (yy == 0)
    correlation = np.clip(xy / np.sqrt(np.where(is_constant, 1, xx * yy)), -1, 1)
    return pa.table(
        {
            "list_id": tile["list_id"].take(indices_a),
            "ticker_a": tile["ticker"].take(indices_a),
            "ticker_b": tile["ticker"].take(indices_b),
            "day_count": count.astype(np.int64),
            "covariance": xy / (count - 1),
            "correlation": pa.array(correlation, mask=is_constant),
        }
    )


def _centered_sums(pair: np.ndarray) -> tuple[float, float, float]:
    """Compute centered sums of squares and cross products for nearly constant series.

    This is slower but numerically stable. A constant series gives exactly 0.
    """
    shifted = pair - pair[:, :1]
    x, y = shifted - shifted.mean(axis=1, keepdims=True)
    return x @ x, y @ y, x @ y


def correlation_clusters(
    returns: DataFrame,
    rosters: DataFrame,
    min_correlation: float = 0.45,
    min_days: int = 60,
    block_size: int = 256,
) -> DataFrame:
    """Cluster the tickers in `member_correlations` into connected components.

    An edge connects two tickers whose correlation is at least `min_correlation`. Each `cluster` is
    labelled with its lexicographically smallest ticker. `link_count` is the ticker's degree.
    """

    def build_edges(tile: pa.Table) -> pa.Table:
        """Emit only the tile's edges, in both directions, and a self-loop for each ticker."""
        pairs = _tile_correlations(tile, min_days)
        correlated = pairs.filter(
            pc.greater_equal(pairs["correlation"], min_correlation)
        )
        nodes = pa.chunked_array(
            pairs["ticker_a"].chunks + pairs["ticker_b"].chunks, pa.string()
        )
        src = correlated["ticker_a"]
        dst = correlated["ticker_b"]
        self_loops = nodes.unique()
        edges = [[src, dst], [dst, src], [self_loops, self_loops]]
        return pa.concat_tables(
            [pa.table(endpoints, ["ticker", "other"]) for endpoints in edges]
        )

    tiles = _group_into_tiles(returns, rosters, min_days, block_size)
    graph = tiles.applyInArrow(build_edges, "ticker string, other string")
    graph = materialize(graph.distinct())

    ticker, other = F.col("ticker"), F.col("other")
    components = connected_components(graph.filter(ticker < other))
    nodes = graph.groupBy("ticker").agg(F.count_if(ticker != other).alias("link_count"))
    sizes = components.groupBy("component").count()
    clustered = components.join(sizes, "component").withColumnRenamed("node", "ticker")
    return nodes.join(clustered, "ticker", "left").select(
        "ticker",
        F.coalesce("component", "ticker").alias("cluster"),
        F.coalesce("count", F.lit(1)).alias("cluster_size"),
        "link_count",
    )

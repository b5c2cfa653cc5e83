"""Joins between bars, returns, factors and index members."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.text import quoted
from marketpanel.schemas import BAR_KEY, FACTORS

_LISTS_PER_TASK = 32
_MAX_BROADCAST_BYTES = 32 << 20
_MAX_PUSHDOWN_TICKERS = 500


def broadcast_if_small(
    df: DataFrame, max_bytes: int = _MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to `df` if its size serialized as JSON is at most `max_bytes`.

    Larger inputs use a shuffle join. The size check evaluates `df`, so materialize it first if it
    is expensive to compute.
    """
    (size_bytes,) = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    return F.broadcast(df) if (size_bytes or 0) <= max_bytes else df


def attach_factors(df: DataFrame, factors: DataFrame) -> DataFrame:
    """Left join the factors on date. Missing factors stay null and are not forward-filled.

    `factors` has one row per date (18 kB per year), so it is safe to broadcast.
    """
    daily_factors = F.broadcast(factors.select("date", *FACTORS))
    return df.join(daily_factors, "date", "left").select(
        *map(quoted, df.columns), *FACTORS
    )


def attach_returns(bars: DataFrame, returns: DataFrame) -> DataFrame:
    """Join the `return_<n>` columns on ticker and date, dropping unmatched bars."""
    return_columns = [name for name in returns.columns if name.startswith("return_")]
    return bars.join(returns.select(*BAR_KEY, *return_columns), list(BAR_KEY))


def restrict_to_universe(bars: DataFrame, members: DataFrame) -> DataFrame:
    """Filter `bars` to the tickers in `members`. Duplicate members do not duplicate bars."""
    # Spark would push a semi-join down to the raw deliveries and shuffle them by ticker alone.
    return bars.join(members.select("ticker").distinct(), "ticker")


def look_up_tickers(df: DataFrame, tickers: DataFrame) -> DataFrame:
    """Join `df` to `tickers`, a materialized table with one row per ticker.

    A short ticker list is also pushed down as a filter, which lets the scan skip most of a file
    sorted by ticker.
    """
    symbols = [
        ticker for (ticker,) in tickers.select("ticker").take(_MAX_PUSHDOWN_TICKERS + 1)
    ]
    if len(symbols) <= _MAX_PUSHDOWN_TICKERS:
        df = df.filter(F.col("ticker").isin(symbols))
    return df.join(tickers, "ticker")


def join_members(
    df: DataFrame,
    members: DataFrame,
    also_on: Sequence[str] = (),
    lists_per_task: int = _LISTS_PER_TASK,
) -> DataFrame:
    """Join `df` to `members` on ticker and the `also_on` columns, salting skewed tickers.

    A ticker that is on every list fans out from little input to a large share of the output, which
    adaptive skew handling cannot detect. Its lists are therefore salted across as many shards as
    needed, and its rows in `df` are replicated to each shard. Other tickers use a single shard.
    """
    skewed_tickers = (
        members.groupBy("ticker")
        .agg(F.ceil(F.count_distinct("list_id") / lists_per_task).alias("_shards"))
        .filter(F.col("_shards") > 1)
    )
    num_shards = F.coalesce("_shards", F.lit(1))
    replicated = df.join(skewed_tickers, "ticker", "left").withColumn(
        "_shard", F.explode(F.sequence(F.lit(0), num_shards - 1))
    )
    salted = members.join(skewed_tickers, "ticker", "left").withColumn(
        "_shard", F.pmod(F.xxhash64("list_id"), num_shards)
    )
    # Force a sort-merge join: a broadcast would leave all replicas in the task that created them.
    join_keys = ["ticker", "_shard", *also_on]
    return (
        replicated.drop("_shards")
        .join(salted.drop("_shards").hint("merge"), join_keys)
        .drop("_shard")
    )

"""Exact row numbers, ranks and lead/lag values within groups of any size.

A window sorts each group in one task. That is fastest for small groups, but a group such as
"all tickers on one day" grows with the data. `choose_group_strategy` checks the group sizes and
uses plain windows if every group fits in one task, or range partitioning across tasks otherwise.
Both strategies return the same rows. Keys and values must not be null, and `order_by` must
uniquely identify each row within its group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.storage.scratch import materialize

MAX_GROUP_ROWS_SETTING = "spark.marketpanel.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 500_000


class SinglePartitionGroups:
    """Sorts each group in a single task."""

    def numbered(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        """Add `position`, the 1-based row number within the group, and `group_size`."""
        window = Window.partitionBy(*keys).orderBy(*order_by)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumns(
            {
                "position": F.row_number().over(window).cast("bigint"),
                "group_size": F.count("*").over(full_window),
            }
        )

    def ranked(self, df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
        """Add the counts of rows in the group with a smaller and a greater `value_col`.

        The columns are named `<value_col>_below` and `<value_col>_above`.
        """
        window = Window.partitionBy(*keys).orderBy(value_col)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumns(
            {
                f"{value_col}_below": F.rank().over(window).cast("bigint") - 1,
                f"{value_col}_above": F.count("*").over(full_window)
                - F.count("*").over(window),
            }
        )

    def shifted(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        value_col: str,
        offset: int,
        output_col: str,
    ) -> DataFrame:
        """Add `output_col`: the lead of `value_col` by `offset` rows, or its lag if negative."""
        shift = F.lead(value_col, offset) if offset > 0 else F.lag(value_col, -offset)
        return df.withColumn(
            output_col, shift.over(Window.partitionBy(*keys).orderBy(*order_by))
        )


class RangePartitionedGroups:
    """Range-partitions the rows and offsets each partition by the totals of the preceding ones."""

    def numbered(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        """See `SinglePartitionGroups.numbered`."""
        return _running_totals(df, keys, order_by, weight=F.lit(1))

    def ranked(self, df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
        """See `SinglePartitionGroups.ranked`. Aggregates ties first to sort each value once."""
        value_counts = df.groupBy(*keys, value_col).count()
        ranks = _running_totals(
            value_counts, keys, [value_col], weight=F.col("count")
        ).select(
            *keys,
            value_col,
            (F.col("position") - F.col("count")).alias(f"{value_col}_below"),
            (F.col("group_size") - F.col("position")).alias(f"{value_col}_above"),
        )
        return df.join(ranks, [*keys, value_col])

    def shifted(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        value_col: str,
        offset: int,
        output_col: str,
    ) -> DataFrame:
        """See `SinglePartitionGroups.shifted`."""
        numbered = self.numbered(df, keys, order_by).drop("group_size")
        shifted_df = numbered.select(
            *keys,
            (F.col("position") - offset).alias("position"),
            F.col(value_col).alias(output_col),
        )
        return numbered.join(shifted_df, [*keys, "position"], "left").drop("position")


def _running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight: Column
) -> DataFrame:
    """Add the group's total `weight` as `group_size`, and its running total as `position`."""
    # Range bounds are resampled on every evaluation, so materialize the partitions before using
    # them twice.
    partitioned = df.repartitionByRange(*keys, *order_by)
    materialized = materialize(partitioned.withColumn("_slice", F.spark_partition_id()))
    offset_window = Window.partitionBy(*keys).orderBy("_slice")
    offsets = (
        materialized.groupBy(*keys, "_slice")
        .agg(F.sum(weight).alias("_size"))
        .select(
            *keys,
            "_slice",
            (F.sum("_size").over(offset_window) - F.col("_size")).alias("_offset"),
            F.sum("_size").over(Window.partitionBy(*keys)).alias("group_size"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        materialized.join(offsets, [*keys, "_slice"])
        .withColumn("position", F.col("_offset") + F.sum(weight).over(running_window))
        .drop("_slice", "_offset")
    )


def groups_fit_tasks(
    df: DataFrame, keys: Sequence[str], size: str | None = None
) -> bool:
    """Return whether every group in `df` is small enough for a single task.

    Runs one count, unless `df` already has one row per group and `size` names its count column.
    """
    max_rows = int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(_DEFAULT_MAX_GROUP_ROWS))
    )
    if size is None:
        df, size = df.groupBy(*keys).count(), "count"
    return df.filter(F.col(size) > max_rows).isEmpty()


def choose_group_strategy(
    df: DataFrame, keys: Sequence[str]
) -> SinglePartitionGroups | RangePartitionedGroups:
    """Choose a strategy based on the group sizes in `df`. It also works for any subgroups."""
    return (
        SinglePartitionGroups()
        if groups_fit_tasks(df, keys)
        else RangePartitionedGroups()
    )


def percentile_from_ranks(value_col: str, quantile: float) -> Column:
    """Aggregate rows `numbered` by `value_col` into its exact, linearly interpolated percentile."""
    index = (F.col("group_size") - 1) * quantile
    lower = F.max(F.when(F.col("position") == F.floor(index) + 1, F.col(value_col)))
    upper = F.max(F.when(F.col("position") == F.ceil(index) + 1, F.col(value_col)))
    return lower + (upper - lower) * F.max(index - F.floor(index))

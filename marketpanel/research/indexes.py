"""Index performance, survivorship bias and event studies of index additions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.functions.numeric import rounded
from marketpanel.operators.joins import join_members
from marketpanel.operators.membership import (
    current_members,
    join_point_in_time_membership,
)
from marketpanel.schemas import BAR_KEY

_BASE_LEVEL = 100
# An absolute daily return at or above this threshold is treated as a bad price or a split.
_MAX_ABS_RETURN = 0.4


def _drop_outlier_returns(returns: DataFrame) -> DataFrame:
    return returns.select(*BAR_KEY, "return_1").filter(
        rounded(F.abs("return_1"), 10) < _MAX_ABS_RETURN
    )


def equal_weight_index(returns: DataFrame, members: DataFrame) -> DataFrame:
    """Compute each list's mean daily return, breadth and base-100 `level`, excluding outliers."""
    daily_return = F.col("return_1")
    daily_stats = (
        join_members(_drop_outlier_returns(returns), members)
        .groupBy("list_id", "date")
        .agg(
            F.count("*").alias("member_count"),
            F.count_if(daily_return > 0).alias("advancers"),
            F.count_if(daily_return < 0).alias("decliners"),
            F.avg(daily_return).alias("index_return"),
        )
    )
    window = Window.partitionBy("list_id").orderBy("date")
    return daily_stats.withColumn(
        "level", _BASE_LEVEL * F.product(F.col("index_return") + 1).over(window)
    )


def survivorship_bias(returns: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compare returns under current and point-in-time membership, per list and year.

    Both equal-weighted returns are compounded over the same dates: those on which each set of
    members has at least one non-outlier return.
    """
    valid_returns = _drop_outlier_returns(returns)

    def compute_daily_mean(member_returns: DataFrame, alias: str) -> DataFrame:
        return member_returns.groupBy("list_id", "date").agg(
            F.avg("return_1").alias(alias)
        )

    hindsight = compute_daily_mean(
        join_members(valid_returns, current_members(snapshots)), "hindsight"
    )
    point_in_time = compute_daily_mean(
        join_point_in_time_membership(valid_returns, snapshots), "actual"
    )
    yearly_returns = (
        hindsight.join(point_in_time, ["list_id", "date"])
        .groupBy("list_id", F.year("date").alias("year"))
        .agg(
            F.count("*").alias("day_count"),
            (F.product(1 + F.col("hindsight")) - 1).alias("hindsight_return"),
            (F.product(1 + F.col("actual")) - 1).alias("actual_return"),
        )
    )
    return yearly_returns.withColumn(
        "bias", F.col("hindsight_return") - F.col("actual_return")
    )


def addition_event_study(
    panel: DataFrame,
    membership_periods: DataFrame,
    max_offset: int = 10,
    max_wait_days: int = 7,
) -> DataFrame:
    """Compute the mean market-adjusted return by trading day offset from an index addition.

    Every membership period except those of a list's initial members counts as an addition. Day 0
    is the ticker's first bar within `max_wait_days` of joining, and the event window extends
    `max_offset` trading days to either side.
    """
    # Pre-aggregate same-day additions across lists to bound the number of events per ticker.
    events = (
        membership_periods.filter(~F.col("founding"))
        .groupBy("ticker", F.col("joined_at").cast("date").alias("joined_on"))
        .agg(F.count("*").alias("additions"))
    )
    observation = F.struct(
        "date", (F.col("return_1") - F.col("mkt_rf")).alias("abnormal")
    )
    histories = panel.groupBy("ticker").agg(
        F.sort_array(F.collect_list(observation)).alias("days")
    )

    day_zero_index = F.size(
        F.filter("days", lambda day: day["date"] < F.col("joined_on"))
    )
    wait_days = F.datediff(F.get("days", F.col("day_zero"))["date"], "joined_on")
    event_returns = F.transform(
        F.sequence(F.lit(-max_offset), F.lit(max_offset)),
        lambda offset: F.struct(
            offset.alias("day_offset"),
            F.get("days", F.col("day_zero") + offset)["abnormal"].alias("abnormal"),
        ),
    )
    offset_stats = (
        events.join(histories, "ticker")
        .withColumn("day_zero", day_zero_index)
        .filter(wait_days <= max_wait_days)
        .select("additions", F.inline(event_returns))
        .filter(F.isnotnull("abnormal"))
        .groupBy("day_offset")
        .agg(
            F.sum("additions").alias("event_count"),
            (F.sum(F.col("abnormal") * F.col("additions")) / F.sum("additions")).alias(
                "mean_abnormal"
            ),
        )
    )
    # An unpartitioned window is safe here because there is only one row per offset.
    cumulative_abnormal = F.sum("mean_abnormal").over(Window.orderBy("day_offset"))
    return offset_stats.withColumn("cumulative_abnormal", cumulative_abnormal)

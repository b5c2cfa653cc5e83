"""Data quality checks for the raw feed, which can deliver the same bar multiple times."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.dates import year_and_month
from marketpanel.functions.numeric import finite
from marketpanel.operators.deliveries import has_null_key, get_valid_deliveries
from marketpanel.schemas import BAR_KEY, MEASURES, PRICE_MEASURES
from marketpanel.storage.dataset import save_table

# 2^14 registers per sketch give a standard error of 0.8%.
_SKETCH_BITS = 14


def _validation_rules() -> dict[str, Column]:
    """Map each rule name to a condition that is true when a bar violates the rule."""
    prices = [F.col(name) for name in PRICE_MEASURES]
    without_nan = [F.nanvl(price, F.lit(None)) for price in prices]
    return {
        "null_key": has_null_key(),
        "bad_ticker": ~F.col("ticker").rlike(r"^[A-Z0-9.-]+\z"),
        "weekend": F.weekday("date") >= 5,
        "infinite": F.greatest(*map(F.abs, without_nan)) == float("inf"),
        "empty": F.isnull(F.coalesce(*without_nan, "volume")),
        "non_positive": F.least(*map(finite, prices)) <= 0,
        "high_below_low": finite(F.col("high")) < finite(F.col("low")),
        "negative_volume": F.col("volume") < 0,
    }


def with_rejection_reasons(deliveries: DataFrame) -> DataFrame:
    """Add `reasons`, a comma-separated list of violated rules that is empty for valid bars."""
    violations = [
        F.when(condition, name) for name, condition in _validation_rules().items()
    ]
    return deliveries.withColumn("reasons", F.concat_ws(",", *violations))


def validate_bars(deliveries: DataFrame, output_dir: str) -> DataFrame:
    """Split the deliveries into the tables `accepted` and `quarantine`, and return the latter."""
    is_invalid = F.greatest(*_validation_rules().values())
    save_table(deliveries.filter(~is_invalid), output_dir, "accepted")
    return save_table(
        with_rejection_reasons(deliveries.filter(is_invalid)), output_dir, "quarantine"
    )


def find_duplicate_keys(deliveries: DataFrame) -> DataFrame:
    """Find duplicate (ticker, date) keys. A `variant_count` of 1 means no values conflict."""
    # Rows with the same download and key are exact duplicates, so each download has one variant.
    variants = (
        get_valid_deliveries(deliveries)
        .groupBy(*BAR_KEY, *MEASURES)
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("fetch_id").alias("downloads"),
            F.min("fetched_at").alias("first"),
            F.max("fetched_at").alias("last"),
        )
    )
    key_stats = variants.groupBy(*BAR_KEY).agg(
        F.sum("rows").alias("row_count"),
        F.sum("downloads").alias("download_count"),
        F.count("*").alias("variant_count"),
        F.min("first").alias("first_fetched_at"),
        F.max("last").alias("last_fetched_at"),
    )
    return key_stats.filter(F.col("row_count") > 1)


def estimate_distinct_counts(deliveries: DataFrame) -> DataFrame:
    """Count rows and estimate distinct tickers and bars per month, per year and overall.

    Yearly rows have month 0, and the overall row has year 0 and month 0. The feed is scanned once
    to build monthly HyperLogLog sketches, which are merged for the rollups.
    """
    # Hash the inputs because HLL sketches ignore empty strings.
    monthly_sketches = (
        deliveries.filter(~has_null_key())
        .groupBy(*year_and_month())
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(F.xxhash64("ticker"), _SKETCH_BITS).alias("tickers"),
            F.hll_sketch_agg(F.xxhash64(*BAR_KEY), _SKETCH_BITS).alias("bars"),
        )
    )
    rollup_levels = monthly_sketches.select(
        F.expr("stack(3, year, month, year, 0, 0, 0) AS (year, month)"),
        "rows",
        "tickers",
        "bars",
    )
    # Ensure the overall row exists even when the feed is empty.
    overall = deliveries.sparkSession.sql("SELECT 0 AS year, 0 AS month, 0L AS rows")
    return (
        rollup_levels.unionByName(overall, allowMissingColumns=True)
        .groupBy("year", "month")
        .agg(
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("tickers", True)).alias(
                "ticker_estimate"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("bars", True)).alias("bar_estimate"),
        )
    )

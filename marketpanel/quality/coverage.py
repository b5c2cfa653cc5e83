"""Cross-source coverage checks: members against bars, and bars against factors and vendor files."""

import datetime as dt
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.dates import year_and_month
from marketpanel.operators.joins import join_members
from marketpanel.schemas import BAR_KEY, FACTORS, RETURNS
from marketpanel.storage.scratch import materialize_as_table


def to_vendor_symbol(ticker: Column) -> Column:
    """Normalize a ticker to the price vendor's format: uppercase, hyphens for dots, no spaces."""
    source_chars = string.ascii_lowercase + ". \N{NO-BREAK SPACE}"
    return F.translate(ticker, source_chars, string.ascii_uppercase + "-")


def universe_coverage(
    members: DataFrame, bars: DataFrame, run_date: dt.date, max_age_days: int = 7
) -> DataFrame:
    """Summarize each index member's bars and assign a `status`: 'ok', 'stale' or 'missing'.

    A missing member gets a `suggestion` if bars exist under its normalized vendor symbol.
    """
    bar_stats = bars.groupBy("ticker").agg(
        F.count("*").alias("bar_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    # Look up the original and normalized symbols in one join so the bars are aggregated only once.
    symbol = F.explode(F.array("ticker", to_vendor_symbol(F.col("ticker"))))
    candidate_symbols = materialize_as_table(
        members.select(
            "list_id", F.col("ticker").alias("member"), symbol.alias("ticker")
        )
    )
    is_exact_match = F.col("ticker") == F.col("member")
    member_stats = (
        join_members(bar_stats, candidate_symbols)
        .unionByName(candidate_symbols, allowMissingColumns=True)
        .groupBy("list_id", "member")
        .agg(
            *(
                F.max(F.when(is_exact_match, F.col(name))).alias(name)
                for name in bar_stats.columns[1:]
            ),
            F.max(F.when(F.isnotnull("bar_count"), F.col("ticker"))).alias(
                "priced_spelling"
            ),
        )
    )
    is_missing = F.isnull("bar_count")
    is_stale = F.col("last_date") < run_date - dt.timedelta(days=max_age_days)
    return member_stats.select(
        "list_id",
        F.col("member").alias("ticker"),
        F.coalesce("bar_count", F.lit(0)).alias("bar_count"),
        "first_date",
        "last_date",
        F.when(is_missing, "missing")
        .when(is_stale, "stale")
        .otherwise("ok")
        .alias("status"),
        F.when(is_missing, F.col("priced_spelling")).alias("suggestion"),
    )


def panel_completeness(panel: DataFrame) -> DataFrame:
    """Count complete panel rows and rows missing a close, returns or factors, per month."""
    lacks_factors = F.isnull(F.coalesce(*FACTORS))
    is_complete = F.least(*map(F.isnotnull, ("close", *RETURNS, *FACTORS)))
    counts = {
        "row_count": F.count("*"),
        "no_close": F.count_if(F.isnull("close")),
        "no_return_1": F.count_if(F.isnull("return_1")),
        "no_return_63": F.count_if(F.isnull("return_63")),
        "no_factors": F.count_if(lacks_factors),
        "dates_without_factors": F.bool_or(lacks_factors).cast("int"),
        "complete_rows": F.count_if(is_complete),
    }
    daily_counts = panel.groupBy("date").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return daily_counts.groupBy(*year_and_month()).agg(
        *(F.sum(name).alias(name) for name in counts)
    )


def reconcile_closes(
    bars: DataFrame, file_bars: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Count each ticker's closes that match, differ or appear in only one of the two sources."""

    def select_closes(df: DataFrame, alias: str) -> DataFrame:
        return df.filter(F.isnotnull("close")).select(
            *BAR_KEY, F.col("close").alias(alias)
        )

    joined = select_closes(bars, "downloaded").join(
        select_closes(file_bars, "filed"), list(BAR_KEY), "full"
    )
    abs_diff = F.abs(F.col("downloaded") - F.col("filed"))
    return joined.groupBy("ticker").agg(
        F.count_if(F.isnull("filed")).alias("only_bars"),
        F.count_if(F.isnull("downloaded")).alias("only_files"),
        F.count_if(abs_diff <= tolerance).alias("agreeing"),
        F.count_if(abs_diff > tolerance).alias("differing"),
        F.max(abs_diff).alias("largest_gap"),
        F.min(F.when(abs_diff > tolerance, F.col("date"))).alias("first_differing"),
    )

"""Reports on quality rule violations in the raw `history` table. Duplicate rows are counted once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, count_if, inline, struct

from barlake.functions.quality import is_valid, with_status
from barlake.operators.day_sets import day_count, explode_day_bitmaps, build_day_bitmaps

INVALID_RATE_THRESHOLD = 0.1


def invalid_rows(history: DataFrame) -> DataFrame:
    """Return every invalid bar, labeled with the first rule it violates."""
    return (
        with_status(history)
        .filter(~is_valid())
        .select("date", "ticker", "status")
        .distinct()
    )


def validation_summary(history: DataFrame) -> DataFrame:
    """Return the bar count, distinct ticker count and share of all bars for each status."""
    bitmaps_df = build_day_bitmaps(with_status(history), "status")
    ticker_counts_df = bitmaps_df.groupBy("status", "ticker").agg(
        F.sum(day_count()).alias("bars")
    )
    totals_df = ticker_counts_df.groupBy("status").agg(
        F.sum("bars").alias("bar_count"), count("*").alias("ticker_count")
    )
    # There are only six statuses, so it is safe to collect them into one row to compute the grand total.
    collected_df = totals_df.agg(
        collect_list(struct("*")).alias("statuses"), F.sum("bar_count").alias("total")
    )
    shares_df = collected_df.select(inline("statuses"), "total").withColumn(
        "share", col("bar_count") / col("total")
    )
    return shares_df.drop("total")


def daily_alerts(
    history: DataFrame, threshold: float = INVALID_RATE_THRESHOLD
) -> DataFrame:
    """Return the share of invalid bars per date, setting `alert` where it is strictly above `threshold`."""
    by_date = explode_day_bitmaps(
        build_day_bitmaps(with_status(history), "status")
    ).groupBy("date")
    counts_df = by_date.agg(
        count("*").alias("bar_count"), count_if(~is_valid()).alias("invalid_count")
    )
    invalid_share = col("invalid_count") / col("bar_count")
    return counts_df.withColumns(
        {"invalid_share": invalid_share, "alert": invalid_share > threshold}
    )

"""Completeness checks on the raw `history`: missing tickers, missing days and late-arriving bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lag, lit, row_number, when

from barlake.functions.quality import is_valid, with_status
from barlake.operators.calendar import broadcast_daily, trading_days
from barlake.operators.day_sets import day_count, build_day_bitmaps, with_exists_flag
from barlake.operators.rolling import ticker_window
from barlake.operators.versions import deduplicate_bars
from barlake.schemas import BAR_KEY
from barlake.session import checkpoint


def ticker_coverage(history: DataFrame, companies: DataFrame) -> DataFrame:
    """Report coverage for every ticker in either table.

    Shows why a ticker may be missing from a view: it is not in the company dimension, is "stale" or has "no_bars".
    """
    bitmaps = build_day_bitmaps(
        with_status(history),
        "status",
        count=count("*"),
        first=F.min("date"),
        last=F.max("date"),
    )
    ticker_stats = bitmaps.groupBy("ticker").agg(
        F.sum("count").alias("stored_rows"),
        F.sum(when(is_valid(), day_count())).alias("valid_bars"),
        F.min(when(is_valid(), col("first"))).alias("first_date"),
        F.max(when(is_valid(), col("last"))).alias("last_date"),
    )
    checkpointed_stats = checkpoint(ticker_stats)
    latest_date = checkpointed_stats.agg(F.max("last_date")).scalar()
    state = (
        when(isnull("last_date"), "no_bars")
        .when(col("last_date") == latest_date, "current")
        .otherwise("stale")
    )
    coverage = companies.select("ticker", lit(True).alias("in_dimension")).join(
        checkpointed_stats, "ticker", "full"
    )
    return coverage.fillna(
        {"in_dimension": False, "stored_rows": 0, "valid_bars": 0}
    ).withColumn("state", state)


def find_missing_day_gaps(history: DataFrame) -> DataFrame:
    """Find trading-day gaps between a ticker's valid bars, and count the days in each gap with an invalid bar.

    A trading day is any date on which at least one ticker has a row, so weekends and holidays are not gaps.
    """
    deduplicated = deduplicate_bars(
        with_status(history).withColumn("valid", is_valid()), "valid"
    )
    valid_bars = deduplicated.withColumn(
        "row_index", row_number().over(ticker_window())
    ).filter("valid")
    with_calendar = valid_bars.join(broadcast_daily(trading_days(history)), "date")
    previous = {
        name: lag(name).over(ticker_window())
        for name in ("day_after", "day_index", "row_index")
    }
    return with_calendar.select(
        "ticker",
        previous["day_after"].alias("gap_start"),
        col("day_before").alias("gap_end"),
        (col("day_index") - previous["day_index"] - 1)
        .cast("bigint")
        .alias("missing_days"),
        (col("row_index") - previous["row_index"] - 1)
        .cast("bigint")
        .alias("invalid_days"),
    ).filter("missing_days > 0")


def find_late_rows(history: DataFrame, staged: DataFrame) -> DataFrame:
    """Summarize, per ticker, the `staged` bars missing from `history` and dated on or before its high-water mark."""
    stored_bitmaps = checkpoint(build_day_bitmaps(history, last=F.max("date")))
    behind_watermark = staged.filter(
        col("date") <= stored_bitmaps.agg(F.max("last")).scalar()
    )
    flagged = with_exists_flag(
        behind_watermark.select(*BAR_KEY).distinct(), stored_bitmaps, "stored"
    )
    late_by_ticker = flagged.filter("NOT stored").groupBy("ticker")
    ticker_stats = late_by_ticker.agg(
        count("*").alias("lost_bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    existing_tickers = stored_bitmaps.select(
        "ticker", lit(False).alias("new_ticker")
    ).distinct()
    return ticker_stats.join(existing_tickers, "ticker", "left").fillna(
        {"new_ticker": True}
    )

"""Anomaly checks for bars that pass validation but conflict with adjacent bars, earlier versions or the tick feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lag,
    lead,
    lit,
    struct,
    try_divide,
    when,
)

from barlake.functions.dates import truncate_to_day
from barlake.functions.quality import NORMAL_PRICE_RATIO_BOUNDS, nan_to_null
from barlake.operators.rolling import ticker_window, cumulative_window, with_returns
from barlake.operators.skew import HOT_KEY_ROWS, join_salted
from barlake.operators.versions import get_latest_records
from barlake.schemas import BAR_KEY, OHLCV_COLUMNS, FETCH_ORDER


def detect_price_jumps(
    bars: DataFrame, ratio_bounds: tuple[float, float] = NORMAL_PRICE_RATIO_BOUNDS
) -> DataFrame:
    """Find closes whose ratio to the previous close is outside `ratio_bounds`.

    A jump is a "spike" if the next close reverts, a "shift" if it does not, and "unconfirmed" if there is no next bar.
    """
    with_adjacent = with_returns(bars).withColumn(
        "next_close", lead("close").over(ticker_window())
    )
    has_reverted = (col("next_close") / col("prev_close")).between(*ratio_bounds)
    return with_adjacent.select(
        *BAR_KEY,
        "prev_close",
        "close",
        "next_close",
        (col("close") / col("prev_close")).alias("ratio"),
        when(isnull("next_close"), "unconfirmed")
        .when(has_reverted, "spike")
        .otherwise("shift")
        .alias("kind"),
    ).filter(~col("ratio").between(*ratio_bounds))


def detect_stale_prices(bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find runs of at least `min_bars` consecutive bars with the same close, which indicate a stale feed."""
    change_date = when(expr("close IS DISTINCT FROM prev_close"), col("date"))
    with_adjacent = with_returns(bars).withColumn(
        "next_close", lead("close").over(ticker_window())
    )
    # Most runs are a single bar. Filter them out first to avoid a hash aggregate with one entry per bar.
    is_candidate = expr("close <=> prev_close OR close <=> next_close") | lit(
        min_bars <= 1
    )
    with_run_start = with_adjacent.filter(is_candidate).withColumn(
        "first_date", F.max(change_date).over(cumulative_window())
    )
    runs = with_run_start.groupBy("ticker", "first_date")
    run_stats = runs.agg(
        F.max("date").alias("last_date"),
        F.max("close").alias("close"),
        count("*").alias("bar_count"),
    )
    return run_stats.filter(col("bar_count") >= min_bars)


def revision_rates(fetched_bars: DataFrame) -> DataFrame:
    """Count the fetched, refetched and revised bars per run day, and compute the share of refetches revised.

    Only the latest version of a bar per run day is kept, so at most one version per day is compared.
    """
    daily_versions = get_latest_records(
        nan_to_null(fetched_bars).withColumn("run_day", truncate_to_day("fetched_at")),
        ("run_day", *BAR_KEY),
        FETCH_ORDER,
    )
    lagged = daily_versions.withColumn("version", struct(*OHLCV_COLUMNS)).withColumn(
        "earlier", lag("version").over(Window.partitionBy(*BAR_KEY).orderBy("run_day"))
    )
    counts = lagged.groupBy("run_day").agg(
        count("*").alias("bar_count"),
        count("earlier").alias("refetched_count"),
        count_if(col("version") != col("earlier")).alias("revised_count"),
    )
    return counts.withColumn(
        "revised_share", try_divide("revised_count", "refetched_count")
    )


def count_ticks_outside_range(
    bars: DataFrame, ticks: DataFrame, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Count the `ticks` above the high or below the low of each bar with trades. Duplicates are counted once."""
    first_day = ticks.agg(truncate_to_day(F.min("traded_at"))).scalar()
    price_ranges = (
        bars.filter(col("date") >= first_day).select(*BAR_KEY, "high", "low").distinct()
    )
    trades = ticks.select(
        "tick_id", "ticker", truncate_to_day("traded_at").alias("date"), "price"
    )
    flagged = join_salted(
        trades, price_ranges, BAR_KEY, max_rows=hot_key_rows
    ).selectExpr(*BAR_KEY, "tick_id", "price > high AS above", "price < low AS below")
    ticks_by_bar = flagged.distinct().groupBy(*BAR_KEY)
    return ticks_by_bar.agg(
        count("*").alias("tick_count"),
        count_if("above").alias("above_high"),
        count_if("below").alias("below_low"),
    )

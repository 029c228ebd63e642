"""Tick-level analytics. `ticks` must be valid; duplicates are counted once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from barlake.functions.dates import epoch_days, truncate_to_day, time_bucket
from barlake.functions.numeric import pct_change
from barlake.operators.skew import HOT_KEY_ROWS
from barlake.operators.slices import RunningAggregate, with_running_aggregates

# 2^14 registers give the sketch a standard error of 0.8%.
SKETCH_BITS = 14


def running_vwap(ticks: DataFrame, slice_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Compute the cumulative daily volume, VWAP and drawdown from the intraday high at each trade.

    A single ticker-day can dominate the feed, so any with more than `slice_rows` trades is split across tasks.
    """
    running_totals = with_running_aggregates(
        ticks.withColumns(
            {"day": epoch_days("traded_at"), "value": col("price") * col("shares")}
        ),
        {
            "running_shares": RunningAggregate(F.sum, "shares"),
            "running_value": RunningAggregate(F.sum, "value"),
            "peak": RunningAggregate(F.max, "price"),
        },
        key=["ticker", "day"],
        order=["traded_at", "tick_id"],
        slice_rows=slice_rows,
    )
    return running_totals.select(
        "tick_id",
        "ticker",
        "traded_at",
        "running_shares",
        expr("running_value / running_shares").alias("running_vwap"),
        pct_change("price", "peak").alias("drawdown_pct"),
    )


def active_tickers(ticks: DataFrame) -> DataFrame:
    """Return the exact trade count and approximate distinct ticker count per "hour" and "day".

    Daily estimates merge the hourly HyperLogLog sketches, which avoids shuffling lists of tickers.
    """
    trades = ticks.select("tick_id", "ticker", "traded_at").distinct()
    # Sketch the hash rather than the ticker so that the empty string is counted too.
    hourly = trades.groupBy(time_bucket("traded_at", 60).alias("hour")).agg(
        count("*").alias("ticks"),
        hll_sketch_agg(xxhash64("ticker"), SKETCH_BITS).alias("sketch"),
    )
    periods = hourly.withColumn("day", truncate_to_day("hour")).unpivot(
        ["ticks", "sketch"], ["hour", "day"], "level", "period_start"
    )
    return periods.groupBy("level", "period_start").agg(
        F.sum("ticks").alias("tick_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("active_tickers"),
    )

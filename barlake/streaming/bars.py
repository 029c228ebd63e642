"""Streaming aggregations over raw daily bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, min_by, year

from barlake.functions.dates import truncate_to_month
from barlake.functions.numeric import pct_change, round_half_up, integer_mean
from barlake.functions.quality import valid_rows
from barlake.gold.companies import with_company
from barlake.schemas import BAR_KEY
from barlake.streaming.live_table import LiveTable, ticker_bucket, create_upsert_table
from barlake.streaming.repeats import deduplicate_stream


def latest_drawdown(raw_bars_df: DataFrame, folder: str) -> LiveTable:
    """Track each ticker's drawdown from its peak close and cumulative return since its first close.

    Duplicates do not affect min/max aggregates, so the state is a single row per ticker.
    """
    latest_close = max_by("close", "date")
    first_close = min_by("close", "date")
    peak_close = F.max("close")
    by_ticker = valid_rows(raw_bars_df).groupBy("ticker")
    drawdown_df = by_ticker.agg(
        F.max("date").alias("date"),
        latest_close.alias("close"),
        peak_close.alias("peak_price"),
        round_half_up(pct_change(latest_close, peak_close)).alias("drawdown_pct"),
        round_half_up(pct_change(latest_close, first_close)).alias(
            "cumulative_return_pct"
        ),
    )
    return create_upsert_table(drawdown_df, folder, ticker_bucket(), ["ticker"])


def sector_monthly_volume(
    raw_bars_df: DataFrame, companies_df: DataFrame, folder: str
) -> LiveTable:
    """Aggregate bar count and volume by month and sector, dropping duplicates however late they arrive.

    The totals are running sums over deduplicated bars, so a batch never rereads earlier batches.
    """
    bars_df = deduplicate_stream(
        valid_rows(raw_bars_df).select(*BAR_KEY, "volume"), BAR_KEY
    )
    grouped = with_company(bars_df, companies_df, "sector").groupBy(
        truncate_to_month("date").alias("month"), "sector"
    )
    totals_df = grouped.agg(
        count("*").alias("bar_count"),
        F.sum("volume").alias("total_volume"),
        integer_mean(F.sum("volume"), count("volume")).alias("avg_daily_volume"),
    )
    return create_upsert_table(totals_df, folder, year("month"), ["month", "sector"])

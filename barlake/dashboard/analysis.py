"""Per-ticker metrics for the analysis page."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from barlake.functions.numeric import pct_change, round_half_up
from barlake.gold.companies import with_company
from barlake.gold.prices import MOVING_AVERAGE_WINDOWS, daily_returns
from barlake.operators import rolling


def deep_dive(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute moving averages, drawdown and volume signal per bar. Filters on `ticker` are pushed down to the scan."""
    window_sizes = {f"ma_{size}d": size for size in MOVING_AVERAGE_WINDOWS}
    metrics_df = rolling.with_volume_signal(
        rolling.with_moving_averages(rolling.with_peak_price(bars), window_sizes)
    )
    return with_company(metrics_df, companies, "company_name").select(
        "date",
        "ticker",
        "company_name",
        "close",
        *(round_half_up(name).alias(name) for name in window_sizes),
        round_half_up(pct_change("close", "peak_price")).alias("drawdown_pct"),
        "volume",
        "avg_volume_30d",
        "volume_signal",
    )


def latest_returns(
    bars: DataFrame, companies: DataFrame, ticker: str, limit: int = 10
) -> DataFrame:
    """Return the daily returns for a ticker's last `limit` bars, newest first."""
    returns_df = daily_returns(bars, companies).filter(col("ticker") == ticker)
    return (
        returns_df.select("ticker", "date", "daily_return_pct")
        .orderBy(desc("date"))
        .limit(limit)
    )

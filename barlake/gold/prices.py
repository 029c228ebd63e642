"""Price analytics views with one row per bar."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barlake.functions.numeric import pct_change, round_half_up
from barlake.gold.companies import with_company
from barlake.operators import rolling

MOVING_AVERAGE_WINDOWS = (30, 90)
VOLATILITY_WINDOWS = (30, 90, 180)


def daily_returns(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute each bar's percentage change from the ticker's previous valid close."""
    return with_company(
        rolling.with_returns(bars), companies, "company_name", "sector"
    ).select(
        "date",
        "ticker",
        "company_name",
        "sector",
        "close",
        "prev_close",
        round_half_up(pct_change("close", "prev_close")).alias("daily_return_pct"),
    )


def moving_average(
    bars: DataFrame,
    companies: DataFrame,
    window_sizes: Sequence[int] = MOVING_AVERAGE_WINDOWS,
) -> DataFrame:
    """Compute moving averages of the close over `window_sizes` bars, using partial windows where history is short."""
    windows = {f"ma_{size}d": size for size in window_sizes}
    return with_company(
        rolling.with_moving_averages(bars, windows), companies, "company_name"
    ).select(
        "date",
        "ticker",
        "company_name",
        "close",
        *(round_half_up(name).alias(name) for name in windows),
    )


def cumulative_returns(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute each bar's percentage change from the ticker's first valid close."""
    return with_company(
        rolling.with_first_close(bars), companies, "company_name", "sector"
    ).select(
        "date",
        "ticker",
        "company_name",
        "sector",
        "close",
        round_half_up(pct_change("close", "first_close")).alias(
            "cumulative_return_pct"
        ),
    )


def volatility(
    bars: DataFrame,
    companies: DataFrame,
    window_sizes: Sequence[int] = VOLATILITY_WINDOWS,
) -> DataFrame:
    """Compute rolling sample standard deviations of the close (not of returns) over `window_sizes` bars."""
    windows = {f"volatility_{size}d": size for size in window_sizes}
    return with_company(
        rolling.with_moving_stddevs(bars, windows), companies, "company_name", "sector"
    ).select(
        "date",
        "ticker",
        "company_name",
        "sector",
        *(round_half_up(name).alias(name) for name in windows),
    )


def drawdown(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute each bar's percentage drawdown from the ticker's running maximum close."""
    return with_company(
        rolling.with_peak_price(bars), companies, "company_name"
    ).select(
        "date",
        "ticker",
        "company_name",
        "close",
        "peak_price",
        round_half_up(pct_change("close", "peak_price")).alias("drawdown_pct"),
    )

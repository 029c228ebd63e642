"""Backfill the history of new and lagging tickers, which the daily job's global high-water mark skips."""

from datetime import datetime

from pyspark.sql import DataFrame

from barlake.plans.loads import ValidationResult, load_late_bars
from barlake.session import checkpoint
from barlake.sources.download import PriceSource, download_ranges
from barlake.sources.responses import (
    FetchRange,
    compute_fetch_range,
    compute_ticker_fetch_ranges,
    parse_response_bars,
)
from barlake.sources.warehouse import Warehouse


def backfill(
    warehouse: Warehouse, tickers: DataFrame, source: PriceSource, run_at: datetime
) -> ValidationResult:
    """Backfill each `ticker` from its last stored day to bronze's high-water mark and return the silver load result.

    The high-water mark does not advance, so the daily job still fetches the later days for all tickers.
    """
    daily_range = compute_fetch_range(warehouse.bronze.mark(), run_at.date())
    backfill_range = FetchRange(datetime.min, min(daily_range.start, daily_range.end))
    ticker_ranges = compute_ticker_fetch_ranges(
        warehouse.bronze.read(), tickers, run_at.date()
    )
    responses = download_ranges(ticker_ranges, backfill_range.end, source, run_at)
    return load_late_bars(
        warehouse, checkpoint(parse_response_bars(responses, backfill_range)), run_at
    )

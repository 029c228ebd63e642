"""Parse raw price source responses, which have a header of `Metric_TICKER` names and one row of cells per day."""

from datetime import date, datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    forall,
    get,
    inline,
    inline_outer,
    isnan,
    isnull,
    size,
    when,
)

from barlake.functions.dates import timestamp
from barlake.operators.versions import get_latest_records
from barlake.schemas import BAR_SCHEMA, BAR_KEY, FETCH_ORDER
from barlake.sources.wide import cells_to_bars

# Metric names used in response headers.
METRICS = ("Open", "High", "Low", "Close", "Volume")

# Number of days to backfill for a ticker with no stored bars.
HISTORY_DAYS = 730


class FetchRange(NamedTuple):
    """A date range from `start` (inclusive) to `end` (exclusive)."""

    start: datetime
    end: datetime


def compute_fetch_range(
    watermark: datetime | None, run_date: date, history_days: int = HISTORY_DAYS
) -> FetchRange:
    """Return the date range to fetch after `watermark`, ending early enough to exclude incomplete bars."""
    midnight = datetime.combine(run_date, time.min)
    start = (
        watermark + timedelta(days=1)
        if watermark
        else midnight - timedelta(days=history_days)
    )
    return FetchRange(start, midnight - timedelta(days=1))


def compute_ticker_fetch_ranges(
    history: DataFrame, watchlists: DataFrame, run_date: date
) -> DataFrame:
    """Return the watermark and fetch range for each watchlist ticker. `end_date` is exclusive."""
    backfill_start, end = map(timestamp, compute_fetch_range(None, run_date))
    watermarks = history.groupBy("ticker").agg(F.max("date").alias("last_date"))
    start = coalesce(expr("last_date + INTERVAL 1 DAY"), backfill_start)
    watchlist_tickers = (
        watchlists.select("ticker").distinct().join(watermarks, "ticker", "left")
    )
    return watchlist_tickers.withColumns(
        {"start_date": start, "end_date": end, "needs_fetch": start < end}
    )


def parse_response_bars(responses: DataFrame, fetch_range: FetchRange) -> DataFrame:
    """Return the latest bar per ticker and date in `fetch_range`, for requested tickers with all metric columns.

    Header positions are resolved once per response, and dates are filtered before the arrays are exploded.
    """

    def is_in_range(entry: Column) -> Column:
        return (entry["date"] >= timestamp(fetch_range.start)) & (
            entry["date"] < timestamp(fetch_range.end)
        )

    indexed_responses = responses.select(
        *FETCH_ORDER,
        _complete_ticker_positions().alias("places"),
        F.filter("frame", is_in_range).alias("entries"),
    )
    metric_columns = (
        _get_metric_value(col("cells"), col("positions"), metric).alias(metric.lower())
        for metric in METRICS
    )
    # Plain `inline` would make Spark evaluate both arrays twice. The null rows from `inline_outer` have no close.
    cells = (
        indexed_responses.select(*FETCH_ORDER, "places", inline_outer("entries"))
        .select(*FETCH_ORDER, "date", "cells", inline_outer("places"))
        .select(*FETCH_ORDER, *BAR_KEY, *metric_columns)
    )
    return get_latest_records(cells_to_bars(cells), BAR_KEY, FETCH_ORDER).select(
        *BAR_SCHEMA.names
    )


def skipped_tickers(responses: DataFrame) -> DataFrame:
    """Return the requested tickers that lack columns in a non-empty response, along with their missing metrics."""
    ticker_positions = responses.filter(size("frame.date") > 0).select(
        "fetch_id", inline(_ticker_column_positions())
    )
    missing_metrics = concat_ws(
        ",", *(when(~array_contains("metrics", metric), metric) for metric in METRICS)
    )
    return ticker_positions.select(
        "fetch_id", "ticker", missing_metrics.alias("missing_metrics")
    ).filter("missing_metrics != ''")


def find_tickers_without_closes(responses: DataFrame) -> DataFrame:
    """Return the requested tickers that have all columns in a response but no close on any of its `day_count` days."""

    def has_no_closes(ticker_entry: Column) -> Column:
        def is_close_missing(entry: Column) -> Column:
            close = _get_metric_value(
                entry["cells"], ticker_entry["positions"], "Close"
            )
            return isnull(close) | isnan(close)

        return forall("frame", is_close_missing)

    non_empty_responses = responses.withColumn(
        "day_count", size("frame").cast("bigint")
    ).filter("day_count > 0")
    tickers_without_closes = F.filter(_complete_ticker_positions(), has_no_closes)[
        "ticker"
    ]
    return non_empty_responses.select(
        "fetch_id", explode(tickers_without_closes).alias("ticker"), "day_count"
    )


def _ticker_column_positions() -> Column:
    """Return each requested `ticker` with the sorted `metrics` found for it in the header and their `positions`.

    Requested tickers and header names are sorted together once, so a ticker's columns directly follow its request
    entry. Searching the header for each name would be quadratic in the number of response columns.
    """
    requested_tickers = "array_distinct(array_compact(requested))"
    request_entries = f"transform({requested_tickers}, name -> (name AS ticker, '' AS metric, 0 AS position))"
    header_entries = f"""filter(
        transform(coalesce(header, array()), (name, at) -> (
            substring(name, nullif(instr(name, '_'), 0) + 1) AS ticker,
            substring_index(name, '_', 1) AS metric,
            at AS position)),
        column -> column.ticker IS NOT NULL AND column.metric IN {METRICS})"""
    next_entries = ", ".join(
        f"get(sorted, at + {offset})" for offset in range(1, len(METRICS) + 1)
    )
    ticker_columns = (
        f"filter(array({next_entries}), column -> column.ticker = entry.ticker)"
    )
    matched_entries = f"transform(sorted, (entry, at) -> if(entry.metric = '', (entry.ticker AS ticker, {ticker_columns} AS own), NULL))"
    # The outer transform binds the sorted entries to a lambda variable so that they are evaluated only once.
    return expr(
        f"""transform(
            array_compact(transform(array(sort_array(concat({request_entries}, {header_entries}))), sorted -> {matched_entries})[0]),
            place -> (place.ticker AS ticker, place.own.metric AS metrics, place.own.position AS positions))"""
    )


def _complete_ticker_positions() -> Column:
    """Filter `_ticker_column_positions` to the tickers that have all metric columns."""
    return F.filter(
        _ticker_column_positions(),
        lambda ticker_entry: size(ticker_entry["positions"]) == len(METRICS),
    )


def _get_metric_value(cells: Column, positions: Column, metric: str) -> Column:
    return get(cells, get(positions, sorted(METRICS).index(metric)))

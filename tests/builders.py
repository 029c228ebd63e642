"""Test data builders. All tickers and prices are synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barlake.schemas import BAR_SCHEMA
from barlake.sources.responses import METRICS

NAN = float("nan")


def day(day_number: int, hour: int = 0) -> datetime:
    """Return the datetime for a day number, where day 1 is 2025-01-01."""
    return datetime(2024, 12, 31, hour) + timedelta(days=day_number)


def make_bar(
    ticker: str, date: int | datetime, close: float | None = 10.0, **values
) -> dict:
    """Build a bar with valid defaults, overriding any fields given in `values`."""
    date = day(date) if isinstance(date, int) else date
    defaults = {
        "open": close,
        "high": close,
        "low": close,
        "close": close,
        "volume": 100,
    }
    return {"date": date, "ticker": ticker, **defaults, **values}


def make_daily_bars(
    ticker: str, prices: Iterable[float], first_day: int = 1
) -> list[dict]:
    """Build one bar per price on consecutive days, starting at `first_day`."""
    return [
        make_bar(ticker, day_number, float(price))
        for day_number, price in enumerate(prices, first_day)
    ]


def fetched(row: dict, fetch_id: int, fetched_at: datetime) -> dict:
    return {**row, "fetch_id": fetch_id, "fetched_at": fetched_at}


def company(ticker: str, sector: str | None = "Tech", **values) -> dict:
    defaults = {
        "company_name": f"{ticker} Inc.",
        "sector": sector,
        "industry": "Software",
        "currency": "USD",
    }
    return {"ticker": ticker, **defaults, **values}


def make_tick(
    tick_id: int,
    ticker: str,
    traded_at: datetime,
    price: float | None = 10.0,
    shares: int | None = 1,
) -> dict:
    return {
        "tick_id": tick_id,
        "ticker": ticker,
        "traded_at": traded_at,
        "price": price,
        "shares": shares,
    }


def response(
    fetch_id: int, bars: Sequence[dict], fetched_at: datetime = day(300), **overrides
) -> dict:
    """Build a raw fetch response from `bars`, with NaN where a ticker has no bar on a date."""
    tickers = list(dict.fromkeys(row["ticker"] for row in bars))
    columns = [(metric, ticker) for metric in reversed(METRICS) for ticker in tickers]
    bars_by_key = {(row["ticker"], row["date"]): row for row in bars}

    def make_frame_row(date: datetime) -> dict:
        cells = [
            bars_by_key.get((ticker, date), {}).get(metric.lower(), NAN)
            for metric, ticker in columns
        ]
        return {"date": date, "cells": cells}

    return {
        "fetch_id": fetch_id,
        "fetched_at": fetched_at,
        "requested": tickers,
        "header": ["_".join(column) for column in columns],
        "frame": [
            make_frame_row(date) for date in sorted({row["date"] for row in bars})
        ],
        **overrides,
    }


def frame(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType = BAR_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def write_parquet(
    path: Path, rows: Iterable[Mapping], schema: StructType = BAR_SCHEMA
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)
    return str(path)


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as a sorted list of tuples, or of scalars for a single column. Nulls sort first."""
    selected_df = df.select(*columns) if columns else df
    sorted_rows = sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return (
        [row[0] for row in sorted_rows]
        if len(selected_df.columns) == 1
        else sorted_rows
    )


def values_by_date(df: DataFrame, column: str) -> list:
    """Collect `column` in date order. Expects rows for a single ticker."""
    return [value for _, value in values(df, "date", column)]

"""Asking a price source for bars, from the executors.

The source is any function of a list of tickers, a first day and a day to stop before. It returns a pandas
frame with the dates as its index and a column per metric and ticker, named `(Metric, TICKER)` on two levels
or `Metric_TICKER` on one.
"""

from collections.abc import Callable
from datetime import date, datetime

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from barlake.functions.dates import timestamp
from barlake.operators.calendar import broadcast_daily
from barlake.schemas import RESPONSE_SCHEMA
from barlake.session import checkpoint
from barlake.sources.responses import FetchRange

PriceSource = Callable[[list[str], date, date], pd.DataFrame]


def download(
    tickers: DataFrame,
    days: FetchRange,
    source: PriceSource,
    fetched_at: datetime,
    **limits: int
) -> DataFrame:
    """Like `download_ranges`, with the same `days` for every `ticker`."""
    ranges = tickers.withColumn("start_date", timestamp(days.start))
    return download_ranges(ranges, days.end, source, fetched_at, **limits)


def download_ranges(
    ranges: DataFrame,
    end: datetime,
    source: PriceSource,
    fetched_at: datetime,
    tickers_per_request: int = 50,
    parallel_requests: int = 16,
) -> DataFrame:
    """The raw responses of `source` for each `ticker`, from its `start_date` to before `end`.

    Tickers that start on the same day share requests of about `tickers_per_request`. The responses are kept in
    the shared folder, so reading them again never asks the source again. A failing request is retried with its
    task, and fails the job if it keeps failing.
    """
    wanted = (
        ranges.select("ticker", "start_date")
        .where(col("start_date") < timestamp(end))
        .distinct()
    )
    requests = wanted.groupBy("start_date").agg(
        ceil(count("*") / tickers_per_request).alias("requests")
    )
    fetch_id = xxhash64("start_date", pmod(xxhash64("ticker"), col("requests")))
    numbered = wanted.join(broadcast_daily(requests), "start_date").withColumn(
        "fetch_id", fetch_id
    )
    schema = to_arrow_schema(RESPONSE_SCHEMA)

    def ask(key: tuple[pa.Scalar, ...], request: pa.Table) -> pa.Table:
        requested = sorted(request["ticker"].to_pylist())
        answer = source(requested, request["start_date"][0].as_py().date(), end.date())
        response = {
            "fetch_id": key[0].as_py(),
            "fetched_at": fetched_at,
            "requested": requested,
        }
        return pa.Table.from_pylist([response | _serialize_response(answer)], schema)

    spread = numbered.repartition(parallel_requests, "fetch_id")
    return checkpoint(spread.groupBy("fetch_id").applyInArrow(ask, RESPONSE_SCHEMA))


def _serialize_response(answer: pd.DataFrame) -> dict[str, list]:
    dates = pd.DatetimeIndex(answer.index).tz_localize(None).normalize().to_pydatetime()
    cells = answer.astype("float64").to_numpy().tolist()
    return {
        "header": [
            name if isinstance(name, str) else "_".join(name) for name in answer.columns
        ],
        "frame": [
            {"date": day, "cells": row} for day, row in zip(dates, cells, strict=True)
        ],
    }

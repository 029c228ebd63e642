"""Small input tables of edge-case rows. All tickers, companies and prices are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pandas as pd

from barlake.schemas import OHLCV_COLUMNS, DOUBLE, TIME, struct_of
from barlake.sources.dataset import TABLE_SCHEMAS
from tests.builders import (
    NAN,
    make_bar,
    company,
    fetched,
    response,
    make_tick,
    write_parquet,
)

INVALID_BAR_OVERRIDES = (
    {"open": None},
    {"open": NAN},
    {"close": None},
    {"close": NAN},
    {"close": 0.0},
    {"open": -1.0},
    {"open": 9999.0},
    {"high": 0.01},
    {"high": None},
    {"high": NAN, "low": NAN},
    {"low": 9999.0, "high": None},
    {"volume": 0},
    {"volume": -5},
    {"volume": None},
    {"volume": 9_000_000_000_000},
)

# Tickers that differ only in case or whitespace, need quoting, or sort differently by code point and in UTF-16.
EDGE_CASE_TICKERS = ("zorvaq", "ZORVAQ ", "", "O'HARA_B.XA", "Ｚ", "\U0001d419")

WIDE_TICKERS = (
    "avorix",
    "belqon",
    "cynthu",
    "dorvex",
    "eluniq",
    "fyrano",
    "golveq",
    "hexumi",
)
WIDE_COLUMNS = [
    f"{metric}_{ticker}" for ticker in WIDE_TICKERS for metric in OHLCV_COLUMNS
][:-1]


def weekdays(start_date: str, end_date: str) -> list[datetime]:
    return list(pd.bdate_range(start_date, end_date).to_pydatetime())


DAYS = weekdays("2024-06-03", "2025-07-29")


def make_random_walk_bars(
    ticker: str,
    dates: list[datetime],
    seed: str | None = None,
    flaw_share: float = 0.06,
) -> list[dict]:
    """Generate bars from a shared market return plus per-ticker noise, with missing days and invalid values."""
    rng = random.Random(ticker if seed is None else seed)
    price = 50.0
    rows = []
    for date in dates:
        price *= (
            1 + random.Random(date.toordinal()).gauss(0, 0.02) + rng.gauss(0, 0.009)
        )
        close = round(price, 2)
        row = make_bar(
            ticker,
            date,
            close,
            high=close + 1,
            low=close - 1,
            volume=rng.choice((100, 100, 101, 150, 400)),
        )
        if rng.random() > flaw_share:
            rows.append(
                row | rng.choice(INVALID_BAR_OVERRIDES)
                if rng.random() < flaw_share
                else row
            )
    return rows


def history() -> list[dict]:
    rows = [
        *make_random_walk_bars("MKTALL", DAYS) * 6,
        *make_random_walk_bars("ZORVAQ", DAYS),
        *make_random_walk_bars("TWIN", DAYS, seed="ZORVAQ"),
        *make_random_walk_bars("QUELMY", DAYS[:100] + DAYS[-12:]),
        *make_random_walk_bars("OQARON", DAYS[:90]),
        *make_random_walk_bars("BRYVOQ", DAYS[-8:]),
        *make_random_walk_bars("UNLISTED", DAYS),
        *(row | {"volume": None} for row in make_random_walk_bars("KRUNEQ", DAYS)),
        *(make_bar("VYXANO", date, 654321.99) for date in DAYS),
        *(make_bar("DOUBLING", date, 2.0**i) for i, date in enumerate(DAYS[-20:])),
        *(
            make_bar("HALVES", date, 10.01 + i % 2 / 100)
            for i, date in enumerate(DAYS[-70:])
        ),
        *(
            make_bar("BADPRINT", date, 2500.0 if i == 40 else 25.0)
            for i, date in enumerate(DAYS)
        ),
        *(
            make_bar("LATEVOLUME", date, volume=i or None)
            for i, date in enumerate(DAYS[-40:])
        ),
        *(make_bar("XANTUV", date, -3.0) for date in DAYS[-5:]),
        make_bar("ZELPHU", DAYS[-1]),
        *(
            row
            for ticker in EDGE_CASE_TICKERS
            for row in make_random_walk_bars(ticker, DAYS[-140:])
        ),
    ]
    return _shuffle_rows(rows + rows[::17])


def landing() -> list[dict]:
    first_ts = datetime(2025, 7, 31, 22)
    second_ts = datetime(2025, 8, 4, 22)
    third_ts = datetime(2025, 8, 5, 23, 59, 59)
    early_dates = weekdays("2025-07-25", "2025-07-30")
    later_dates = weekdays("2025-07-30", "2025-08-01")
    fetches = [
        (
            9,
            first_ts,
            make_random_walk_bars("ZORVAQ", DAYS)[-3:]
            + make_random_walk_bars("MKTALL", early_dates, flaw_share=0),
        ),
        (
            3,
            first_ts,
            make_random_walk_bars("MKTALL", early_dates, seed="revised")
            + make_random_walk_bars("NEWCOMER", DAYS[-45:], flaw_share=0.2),
        ),
        (
            1,
            first_ts + timedelta(hours=1),
            [
                make_bar("ZORVAQ", early_dates[-1], NAN),
                make_bar("zorvaq", early_dates[-1], high=NAN),
            ],
        ),
        (
            5,
            second_ts,
            [
                row
                for ticker in ("MKTALL", "ZORVAQ", "")
                for row in make_random_walk_bars(ticker, later_dates, flaw_share=0.3)
            ],
        ),
        (
            2,
            third_ts,
            [
                make_bar("zorvaq", early_dates[-1], high=None),
                make_bar("OQARON", DAYS[200]),
                make_bar("MKTALL", early_dates[-1]),
            ],
        ),
    ]
    rows = [
        fetched(row, fetch_id, fetched_at)
        for fetch_id, fetched_at, bars in fetches
        for row in bars
    ]
    return _shuffle_rows(rows + rows[::5])


def responses() -> list[dict]:
    fetched_at = datetime(2025, 8, 20, 12)
    recent_dates = weekdays("2025-07-28", "2025-08-20")
    multi_ticker_bars = [
        row
        for ticker in ("MKTALL", "ZORVAQ", *EDGE_CASE_TICKERS)
        for row in make_random_walk_bars(ticker, recent_dates, flaw_share=0.2)
    ]
    fractional_volume_bars = [
        make_bar("QUELMY", recent_dates[3], volume=10.9),
        make_bar("QUELMY", recent_dates[4], volume=-0.5),
    ]
    base_response = response(6, make_random_walk_bars("KRUNEQ", recent_dates))
    ragged_rows = [
        {"date": recent_dates[5], "cells": [7.0, 12.5]},
        {"date": recent_dates[6], "cells": None},
    ]
    return [
        response(
            1,
            multi_ticker_bars,
            fetched_at,
            requested=["MKTALL", "MKTALL", None, "ABSENT", *EDGE_CASE_TICKERS],
        ),
        response(
            2,
            make_random_walk_bars(
                "MKTALL", recent_dates[5:], seed="retry", flaw_share=0.3
            ),
            fetched_at,
        ),
        response(
            0,
            make_random_walk_bars("MKTALL", recent_dates[10:], seed="later")
            + fractional_volume_bars,
            fetched_at + timedelta(minutes=1),
        ),
        response(
            3,
            make_random_walk_bars(
                "NEWCOMER", weekdays("2023-08-15", "2023-08-25") + recent_dates
            ),
            fetched_at,
        ),
        response(4, multi_ticker_bars, fetched_at, header=None),
        response(5, multi_ticker_bars, fetched_at, frame=None),
        base_response
        | {
            "header": [
                name.replace("Close", "Adj Close") for name in base_response["header"]
            ]
        },
        response(
            7,
            make_random_walk_bars("BRYVOQ", recent_dates),
            fetched_at,
            frame=ragged_rows,
        ),
        response(8, [], fetched_at, requested=["ABSENT"]),
        response(
            9,
            [
                make_bar("OQARON", recent_dates[4], NAN),
                make_bar("OQARON", recent_dates[5], None),
            ],
            fetched_at,
        ),
    ]


def companies() -> list[dict]:
    return [
        *(
            company(ticker)
            for ticker in (
                "ZORVAQ",
                "TWIN",
                "QUELMY",
                "VYXANO",
                "ZELPHU",
                "NOBARS",
                *EDGE_CASE_TICKERS,
            )
        ),
        *(
            company(ticker, "tech", currency="EUR")
            for ticker in ("HALVES", "BADPRINT", "DOUBLING", "XANTUV")
        ),
        company("MKTALL", None, company_name=None, industry=None, currency=None),
        company("KRUNEQ", "", company_name='Kruneq "Ältere", ' * 300, industry=None),
        company("OQARON", " Tech ", industry=""),
        company("BRYVOQ", None),
        company("LATEVOLUME", "Energy"),
    ]


def company_updates() -> list[dict]:
    rows = [
        *(
            company("ZORVAQ", ("Tech", "Energy", None)[i % 7 % 3], update_id=i**5)
            for i in range(2, 60)
        ),
        company("TWIN", update_id=-4),
        company("KRUNEQ", None, company_name="", update_id=0),
        company("NEWCOMER", update_id=7),
        company(
            "BLANK", None, company_name=None, industry=None, currency=None, update_id=8
        ),
    ]
    return _shuffle_rows(rows + rows[::3])


def watchlists() -> list[dict]:
    tickers_by_watchlist = {
        1: (
            "MKTALL",
            "MKTALL",
            "ZORVAQ",
            "TWIN",
            "KRUNEQ",
            "VYXANO",
            "ZELPHU",
            "NOBARS",
        ),
        2: ("MKTALL", "OQARON", "BRYVOQ", "DOUBLING", "HALVES", *EDGE_CASE_TICKERS),
        3: ("UNLISTED",),
        -4: ("NOBARS", "XANTUV"),
    }
    return [
        {"watchlist_id": watchlist_id, "ticker": ticker}
        for watchlist_id, tickers in tickers_by_watchlist.items()
        for ticker in tickers
    ]


def ticks() -> list[dict]:
    rng = random.Random(0)
    last_closes = {
        row["ticker"]: row["close"] for row in history() if row["date"] == DAYS[-3]
    }
    times_of_day = [
        timedelta(hours=9, minutes=30, seconds=seconds)
        for seconds in (0, 0.000001, 299.999999, 300, 1800, 23400)
    ]
    rows = []
    for tick_id in rng.sample(range(-100, 10**12), 900):
        ticker = rng.choice(
            ("MKTALL", "MKTALL", "MKTALL", "ZORVAQ", "OQARON", "ZELPHU", "NOBARS", "")
        )
        typical_price = round(
            (last_closes.get(ticker) or 10) * rng.uniform(0.93, 1.07), 2
        )
        price = rng.choice([typical_price] * 12 + [None, NAN, 0.0])
        shares = rng.choice([1, 7, 2**33] * 4 + [None, 0, -1])
        traded_at = rng.choice(weekdays("2025-07-25", "2025-07-31")) + rng.choice(
            times_of_day
        )
        rows.append(make_tick(tick_id, ticker, traded_at, price, shares))
    return _shuffle_rows(rows + rows[::9])


def make_wide_rows() -> list[dict]:
    rng = random.Random(0)
    cell_values = (12.75, 3.5, 0.0, -2.9, NAN, None)
    rows = [
        {"date": date, **{name: rng.choice(cell_values) for name in WIDE_COLUMNS}}
        for date in DAYS[:12]
    ]
    return rows + rows[:2]


def tables() -> dict[str, list[dict]]:
    return {
        "bronze_prices": history(),
        "landing_prices": landing(),
        "fetch_responses": responses(),
        "dim_ticker": companies(),
        "ticker_updates": company_updates(),
        "watchlist_members": watchlists(),
        "intraday_ticks": ticks(),
        "wide_prices": make_wide_rows(),
    }


SCHEMAS = {
    **TABLE_SCHEMAS,
    "wide_prices": struct_of(
        **dict.fromkeys(reversed(WIDE_COLUMNS), DOUBLE), date=TIME
    ),
}


def write_tables(output_dir: Path, empty: bool = False) -> str:
    for name, rows in tables().items():
        write_parquet(
            output_dir / f"{name}.parquet", [] if empty else rows, SCHEMAS[name]
        )
    return str(output_dir)


def _shuffle_rows(rows: list[dict]) -> list[dict]:
    return random.Random(0).sample(rows, len(rows))

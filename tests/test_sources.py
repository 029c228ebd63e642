"""Tests for wide-format files, raw response parsing and downloads."""

import time
from datetime import date, datetime

import pandas as pd
import pytest

from barlake.schemas import (
    BAR_SCHEMA,
    OHLCV_COLUMNS,
    DOUBLE,
    RESPONSE_SCHEMA,
    TEXT,
    TIME,
    struct_of,
)
from barlake.sources.download import download
from barlake.sources.frames import create_dataframe
from barlake.sources.responses import (
    FetchRange,
    find_tickers_without_closes,
    compute_fetch_range,
    parse_response_bars,
    skipped_tickers,
)
from barlake.sources.wide import read_wide, wide_to_long
from tests.builders import NAN, make_bar, make_daily_bars, day, frame, response, values

JANUARY = FetchRange(day(1), day(32))


def make_wide_df(spark, tickers, without=(), **overrides):
    row = {
        f"{metric}_{ticker}": 8.5 for ticker in tickers for metric in OHLCV_COLUMNS
    } | overrides
    columns = [name for name in row if name not in without]
    return frame(
        spark,
        [{"date": day(2), **row}],
        struct_of(date=TIME, **dict.fromkeys(columns, DOUBLE)),
    )


def test_wide_to_long_unpivots_columns_into_bars(spark):
    bars_df = wide_to_long(
        make_wide_df(spark, ["acme", "b.x"], high_acme=NAN), ["ACME", "B.X", "ACME"]
    )
    assert bars_df.dtypes == frame(spark, []).dtypes
    assert values(bars_df) == [
        (day(2), "ACME", 8.5, None, 8.5, 8.5, 8),
        (day(2), "B.X", 8.5, 8.5, 8.5, 8.5, 8),
    ]


def test_ticker_with_missing_column_is_logged_and_skipped(spark, caplog):
    wide_df = make_wide_df(spark, ["acme", "bolt"], without=["volume_bolt"])
    assert values(wide_to_long(wide_df, ["ACME", "BOLT", "GONE"]), "ticker") == ["ACME"]
    assert "BOLT is left out for lack of volume_bolt" in caplog.text
    assert "GONE" in caplog.text


def test_wide_to_long_drops_bars_with_missing_close(spark):
    assert wide_to_long(
        make_wide_df(spark, ["acme"], close_acme=NAN), ["ACME"]
    ).isEmpty()


def test_no_usable_tickers_returns_empty_dataframe_with_bar_schema(spark):
    bars_df = wide_to_long(make_wide_df(spark, ["acme"]), ["GONE"])
    assert bars_df.isEmpty() and bars_df.schema == BAR_SCHEMA


def test_wide_csv_header_is_case_insensitive(spark, tmp_path):
    path = tmp_path / "prices.csv"
    path.write_text(
        "Date,Close_ACME,High_ACME,Low_ACME,Open_ACME,Volume_ACME\n2025-01-02,2.5,3,,2,700\n"
    )
    bars_df = wide_to_long(read_wide(spark, str(path)), ["ACME"])
    assert values(bars_df) == [(day(2), "ACME", 2.0, 3.0, None, 2.5, 700)]


def test_fetch_range_starts_after_watermark_and_excludes_incomplete_days():
    assert compute_fetch_range(day(10), day(20).date()) == (day(11), day(19))
    assert compute_fetch_range(None, date(2025, 8, 20)) == (
        datetime(2023, 8, 21),
        datetime(2025, 8, 19),
    )


def test_responses_are_filtered_to_requested_tickers_and_range(spark):
    raw_response = response(
        1,
        make_daily_bars("ACME", [1, 2, 3, 4]) + make_daily_bars("UNASKED", [9, 9]),
        requested=["ACME", "ACME", None],
    )
    bars_df = parse_response_bars(
        frame(spark, [raw_response], RESPONSE_SCHEMA), FetchRange(day(2), day(4))
    )
    assert values(bars_df, "ticker", "close") == [("ACME", 2.0), ("ACME", 3.0)]


def test_deduplication_keeps_latest_retry_with_a_close(spark):
    responses = [
        response(9, make_daily_bars("ACME", [1, 1, 1]), day(50)),
        response(2, make_daily_bars("ACME", [2, 2, NAN]), day(51)),
        response(3, make_daily_bars("ACME", [3]), day(51)),
    ]
    bars_df = parse_response_bars(frame(spark, responses, RESPONSE_SCHEMA), JANUARY)
    assert values(bars_df, "date", "close") == [
        (day(1), 3.0),
        (day(2), 2.0),
        (day(3), 1.0),
    ]


def test_skipped_tickers_reports_missing_metrics(spark):
    responses = [
        response(
            1,
            make_daily_bars("ACME", [1]),
            header=["Open_ACME", "low_ACME", "Close_ACME", "Volume_acme"],
        ),
        response(2, make_daily_bars("ACME", [1]), header=None),
        response(3, [], requested=["ACME"]),
        response(4, [make_bar("ACME", 1, NAN)]),
    ]
    assert values(skipped_tickers(frame(spark, responses, RESPONSE_SCHEMA))) == [
        (1, "ACME", "High,Low,Volume"),
        (2, "ACME", "Open,High,Low,Close,Volume"),
    ]


def test_ticker_is_flagged_only_when_all_closes_are_missing(spark):
    bars = [
        make_bar("BLANK", 1, NAN),
        make_bar("BLANK", 2, None),
        make_bar("PATCHY", 2),
        make_bar("UNASKED", 1, NAN),
    ]
    raw_response = response(1, bars, requested=["BLANK", "PATCHY", "GONE"])
    assert values(
        find_tickers_without_closes(frame(spark, [raw_response], RESPONSE_SCHEMA))
    ) == [(1, "BLANK", 2)]


def make_tickers_df(spark, tickers):
    return create_dataframe(spark, zip(tickers), struct_of(ticker=TEXT))


def test_download_requests_each_ticker_once(spark, tmp_path):
    def fetch_prices(tickers, start, end):
        for ticker in tickers:
            (tmp_path / ticker).touch(exist_ok=False)
        known_tickers = [ticker for ticker in tickers if ticker != "T0"]
        columns = pd.MultiIndex.from_product(
            [["Close", "High", "Low", "Open", "Volume"], known_tickers]
        )
        return pd.DataFrame(
            5, pd.date_range(start, end, inclusive="left", tz="Asia/Tokyo"), columns
        )

    all_tickers = [f"T{i}" for i in range(20)]
    responses_df = download(
        make_tickers_df(spark, all_tickers * 2),
        JANUARY,
        fetch_prices,
        day(40),
        tickers_per_request=5,
    )

    assert 1 < responses_df.count() <= 4
    assert values(
        parse_response_bars(responses_df, JANUARY), "ticker", "date"
    ) == sorted(
        (ticker, day(day_number))
        for ticker in all_tickers[1:]
        for day_number in range(1, 32)
    )
    assert values(skipped_tickers(responses_df), "ticker") == ["T0"]


def test_download_propagates_empty_responses_and_errors(spark):
    def failing_source(tickers, start, end):
        raise ConnectionError("the source is down")

    tickers_df = make_tickers_df(spark, ["ACME"])
    assert parse_response_bars(
        download(tickers_df, JANUARY, lambda *_: pd.DataFrame(), day(40)), JANUARY
    ).isEmpty()
    assert download(
        tickers_df, FetchRange(day(5), day(5)), failing_source, day(40)
    ).isEmpty()
    with pytest.raises(Exception, match="the source is down"):
        download(tickers_df, JANUARY, failing_source, day(40))


def test_wide_response_is_parsed_in_roughly_linear_time(spark):
    def time_parsing(num_tickers):
        bars = [make_bar(f"T_{i}", 1, float(i + 1)) for i in range(num_tickers)]
        responses_df = frame(spark, [response(1, bars)], RESPONSE_SCHEMA)
        start_time = time.perf_counter()
        actual = values(parse_response_bars(responses_df, JANUARY), "ticker", "close")
        assert actual == sorted((row["ticker"], row["close"]) for row in bars)
        return time.perf_counter() - start_time

    # Scanning the header for every column name would be quadratic: 16x the tickers would take 256x as long.
    assert 32 * time_parsing(1000) > time_parsing(16_000)

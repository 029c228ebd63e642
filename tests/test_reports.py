"""Tests for views, dashboard tables, audits and analytics, using small inputs with hand-computed results."""

from datetime import date, timedelta

import pytest

from barlake.analytics import history, market, trends
from barlake.audits import completeness, plausibility
from barlake.audits.reconciliation import reconcile
from barlake.dashboard import overview
from barlake.gold import performance, prices, sectors, volume
from barlake.schemas import COMPANY_SCHEMA, FETCHED_BAR_SCHEMA, SILVER_SCHEMA
from tests.builders import (
    NAN,
    make_bar,
    values_by_date,
    make_daily_bars,
    company,
    day,
    fetched,
    frame,
    values,
)


@pytest.fixture
def companies(spark):
    return frame(spark, [*map(company, "ABCD"), company("E", None)], COMPANY_SCHEMA)


def test_price_views_for_single_ticker(spark, companies):
    bars_df = frame(
        spark,
        make_daily_bars("A", [8, 10, 9, 12]) + make_daily_bars("UNLISTED", [1, 2]),
    )
    assert values_by_date(
        prices.daily_returns(bars_df, companies), "daily_return_pct"
    ) == [None, 25, -10, 33.33]
    assert values_by_date(
        prices.cumulative_returns(bars_df, companies), "cumulative_return_pct"
    ) == [0, 25, 12.5, 50]
    assert values_by_date(prices.drawdown(bars_df, companies), "drawdown_pct") == [
        0,
        0,
        -10,
        0,
    ]
    assert values_by_date(prices.moving_average(bars_df, companies, [3]), "ma_3d") == [
        8,
        9,
        9,
        10.33,
    ]
    assert values_by_date(
        prices.volatility(bars_df, companies, [3]), "volatility_3d"
    ) == [None, 1.41, 1, 1.53]


def test_monthly_volume_ignores_nulls_and_rounds_half_up(spark, companies):
    bars = [
        make_bar("A", day_number, volume=shares)
        for day_number, shares in [(1, 1), (2, 2), (31, None), (32, None)]
    ]
    monthly_df = volume.monthly_volume(frame(spark, bars), companies)
    assert values(monthly_df, "month", "avg_daily_volume", "total_volume") == [
        (day(1), 2, 3),
        (day(32), None, None),
    ]


def test_performance_summary_starts_periods_at_first_bar_and_keeps_stale_tickers(
    spark, companies
):
    bars = [
        make_bar("A", 0, 5.0),
        make_bar("A", 3, 8.0),
        make_bar("A", 59, 16.0),
        make_bar("A", 88, 20.0),
        make_bar("B", -5, 7.0),
    ]
    summary_df = performance.performance_summary(
        frame(spark, bars), companies, date(2025, 3, 31)
    )
    assert values(summary_df.drop("company_name", "sector")) == [
        ("A", 20, 150, 25, 300),
        ("B", 7, None, None, None),
    ]


def test_performers_exclude_stale_tickers_and_rank_null_returns_first(spark, companies):
    bars = [
        *(
            make_bar(ticker, day_number, 10.0)
            for ticker, day_number in [("A", 10), ("B", -300), ("C", 1), ("E", 39)]
        ),
        make_bar("A", 11, 99.0),
        *(
            make_bar(ticker, 40, close)
            for ticker, close in [("A", 12.0), ("B", 12.0), ("C", 9.0), ("D", 1.0)]
        ),
    ]
    ranked_df = performance.best_worst_performers(
        frame(spark, bars), companies, day(40)
    )
    assert values(ranked_df, "rank_best", "ticker", "return_30d_pct") == [
        (1, "D", None),
        (2, "A", 20),
        (2, "B", 20),
        (4, "C", -10),
    ]


def test_as_of_date_defaults_to_today(spark, companies):
    today = day(1) + (date.today() - day(1).date())
    bars = [
        make_bar("A", today - timedelta(days=days_ago), close)
        for days_ago, close in [(100, 5.0), (40, 8.0), (2, 10.0)]
    ]
    ranked_df = performance.best_worst_performers(frame(spark, bars), companies)
    assert values(ranked_df, "return_30d_pct", "return_90d_pct", "return_180d_pct") == [
        (25, 100, None)
    ]


def test_new_ticker_shifts_sector_mean_but_not_chained_index(spark, companies):
    bars_df = frame(
        spark,
        make_daily_bars("A", [10, 10, 20])
        + make_daily_bars("B", [30, 30], first_day=2)
        + make_daily_bars("E", [1, 2, 3]),
    )
    assert values_by_date(
        sectors.sector_comparison(bars_df, companies), "sector_return_pct"
    ) == [0, 100, 150]
    assert values_by_date(
        market.sector_chained_index(bars_df, companies), "index_level"
    ) == [100, 150]


def test_period_uses_prior_close_for_first_return_but_not_for_drawdown_peak(
    spark, companies
):
    bars_df = frame(spark, make_daily_bars("A", [1, 100, 50, 75, 60, 999]))
    (kpis,) = overview.period_kpis(bars_df, companies, day(5), [3]).collect()
    assert (
        kpis["return_count"],
        kpis["avg_return_pct"],
        kpis["max_drawdown_pct"],
    ) == pytest.approx((3, -20 / 3, -20))
    returns_df = overview.period_cumulative_returns(bars_df, companies, day(5), [3])
    assert values_by_date(returns_df, "cumulative_return_pct") == [-50, -25, -40]


def test_gap_detection_and_forward_fill_follow_trading_calendar(spark):
    valid_bars = [make_bar("A", 2, 1.0), make_bar("A", 7, 2.0)]
    stored_df = frame(
        spark,
        [
            *valid_bars,
            make_bar("A", 3, NAN),
            *(make_bar("B", day_number, -1.0) for day_number in (1, 6, 8)),
        ],
    )
    assert values(completeness.find_missing_day_gaps(stored_df)) == [
        ("A", day(3), day(6), 2, 1)
    ]
    filled_df = history.forward_fill_closes(frame(spark, valid_bars), stored_df)
    assert values(filled_df, "date", "close") == [
        (day(2), 1),
        (day(3), 1),
        (day(6), 1),
        (day(7), 2),
    ]


def test_reconcile_detects_missing_changed_duplicate_and_misclassified_rows(spark):
    bronze_rows = [
        make_bar("A", day_number, high=NAN) for day_number in (1, 1, 2, 3, 4, 5)
    ]
    overrides = [
        (1, {}),
        (3, {"volume": 1}),
        (4, {}),
        (4, {}),
        (4, {}),
        (5, {"status": "invalid_null"}),
        (6, {}),
    ]
    silver_rows = [
        make_bar("A", day_number, high=None, status="valid") | override
        for day_number, override in overrides
    ]
    assert values(
        reconcile(frame(spark, bronze_rows), frame(spark, silver_rows, SILVER_SCHEMA))
    ) == [
        (day(1), 1, 1, True),
        (day(2), 1, 0, False),
        (day(3), 1, 1, False),
        (day(4), 1, 3, False),
        (day(5), 1, 1, False),
        (day(6), 0, 1, False),
    ]


def test_price_jumps_are_classified_by_next_bar(spark):
    jumps_df = plausibility.detect_price_jumps(
        frame(spark, make_daily_bars("A", [10, 18, 100, 18, 18, 5]))
    )
    assert values_by_date(jumps_df, "kind") == ["spike", "shift", "unconfirmed"]


def test_stale_price_run_ends_when_price_changes(spark):
    runs_df = plausibility.detect_stale_prices(
        frame(spark, make_daily_bars("A", [4, 4, 4, 5, 4, 4])), min_bars=3
    )
    assert values(runs_df) == [("A", day(1), day(3), 4, 3)]


def test_revision_rates_count_changes_from_previous_run(spark):
    versions = [(1, 10, 9.0), (2, 10, NAN), (3, 11, None), (4, 13, 2.0)]
    rows = [
        fetched(make_bar("A", 1, close), fetch_id, day(run_day, 22))
        for fetch_id, run_day, close in versions
    ]
    rates_df = plausibility.revision_rates(frame(spark, rows, FETCHED_BAR_SCHEMA))
    assert values(rates_df) == [
        (day(10), 1, 0, 0, None),
        (day(11), 1, 1, 0, 0),
        (day(13), 1, 1, 1, 1),
    ]


def test_equal_moving_averages_do_not_trigger_crossover(spark):
    crossovers_df = trends.crossovers(
        frame(spark, make_daily_bars("A", [1, 2, 2, 3, 3, 1, 4])), fast=1, slow=2
    )
    assert values(crossovers_df, "date", "direction") == [
        (day(6), "down"),
        (day(7), "up"),
    ]


def test_drawdown_episode_spans_peak_to_recovery(spark):
    episodes_df = trends.drawdown_episodes(
        frame(spark, make_daily_bars("A", [10, 10, 5, 8, 5, 10, 9]))
    )
    assert values(episodes_df.drop("ticker")) == [
        (day(2), 10, day(3), -50, 3, day(6)),
        (day(6), 10, day(7), -10, 1, None),
    ]


def test_yearly_high_low_uses_364_day_lookback(spark):
    ranges_df = trends.yearly_high_low(
        frame(
            spark,
            [make_bar("A", 1, 9.0), make_bar("A", 365, 5.0), make_bar("A", 366, 6.0)],
        )
    )
    assert values_by_date(ranges_df, "high_52w") == [9, 9, 6]
    assert values_by_date(ranges_df, "new_high") == [False, False, True]

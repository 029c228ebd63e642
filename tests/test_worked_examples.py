"""Test the built-in queries on small datasets with hand-computed results for ties, nulls and boundaries.

Day 212 is the default as-of date, 2025-07-31. Days 182, 122 and 32 are 30, 90 and 180 days before it.
"""

from datetime import timedelta

import numpy as np
import pytest
from pytest import approx

from barlake.defaults import DASHBOARD_TICKERS, MARKET_FUND
from barlake.ready_made import discover_queries
from barlake.sources.dataset import TABLE_SCHEMAS
from tests.builders import (
    NAN,
    make_bar,
    make_daily_bars,
    company,
    day,
    fetched,
    make_tick,
    values,
    write_parquet,
)

QUERIES = discover_queries()


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on `bars` and other tables. By default, `dim_ticker` has every ticker in `bars` except UNLISTED."""

    def run_query(name, bars=(), **tables):
        dim_rows = [
            company(ticker) for ticker in {row["ticker"] for row in bars} - {"UNLISTED"}
        ]
        for table, rows in (
            {"bronze_prices": bars, "dim_ticker": dim_rows} | tables
        ).items():
            write_parquet(tmp_path / f"{table}.parquet", rows, TABLE_SCHEMAS[table])
        return QUERIES[name](spark, str(tmp_path))

    return run_query


def make_bars_on_days(ticker, closes_by_day):
    return [
        make_bar(ticker, day_number, float(close))
        for day_number, close in closes_by_day.items()
    ]


def make_bars_from_returns(ticker, returns, first_day=1):
    return make_daily_bars(
        ticker, 100 * np.cumprod([1, *(1 + np.array(returns))]), first_day
    )


def members(*tickers):
    return [{"watchlist_id": 1, "ticker": ticker} for ticker in tickers]


def make_sinusoidal_returns(phase_degrees, days=60):
    """Generate sinusoidal returns. The correlation of two such series is the cosine of their phase difference."""
    return 0.01 * np.cos(2 * np.pi * np.arange(days) / 60 + np.radians(phase_degrees))


def test_leaderboard_ranks_null_returns_first_and_skips_ranks_after_ties(run):
    prices = {
        "A": {182: 10, 183: 99},
        "B": {5: 10},
        "C": {182: 10.00001},
        "YOUNG": {183: 1},
        "UNLISTED": {1: 1},
    }
    bars = [
        row
        for ticker, history in prices.items()
        for row in make_bars_on_days(ticker, history | {210: 12})
    ] + [make_bar("STALE", 209)]
    actual = values(
        run("dashboard.performer_leaderboard", bars),
        "rank_best",
        "ticker",
        "return_30d_pct",
    )
    assert actual == [(1, "YOUNG", None), (2, "A", 20), (2, "B", 20), (4, "C", 20)]


def test_period_cutoff_is_inclusive_for_base_price_and_exclusive_for_peak(run):
    performance_df = run(
        "dashboard.ranked_performance_table",
        make_bars_on_days("A", {122: 5, 182: 20, 183: 10, 210: 8}),
    )
    actual = values(
        performance_df, "period_days", "return_pct", "max_drawdown_pct", "period_rank"
    )
    assert actual == [(30, -60, -20, 1), (90, 60, -60, 1), (180, None, -60, 1)]


FLAT = [40] * 30
ANOMALOUS_PRICE_CASES = {
    "a bad print": [*FLAT[:14], 4000, *FLAT[15:]],
    "two bad prints in a row": [*FLAT[:14], 4000, 4000, *FLAT[16:]],
    "bad prints at both ends": [4000, *FLAT[2:], 4000],
    "a split": [60] * 15 + FLAT[15:],
    "a reverse split in an unusual ratio": [40 / 70] * 15 + FLAT[15:],
}


@pytest.mark.parametrize("fault", ANOMALOUS_PRICE_CASES)
def test_bad_prints_and_splits_do_not_affect_watchlist_index_or_kpi_cards(run, fault):
    bars = make_daily_bars("A", ANOMALOUS_PRICE_CASES[fault], 183) + make_daily_bars(
        "B", FLAT, 183
    )
    index_df = run(
        "dashboard.watchlist_performance",
        bars,
        watchlist_members=members("A", "B", "B", "NO BARS"),
    )
    assert values(index_df, "ticker_count", "index_level") == [(2, approx(100))] * 29
    assert sum(values(index_df, "repaired_bars")) >= 1

    kpi_rows = values(
        run("dashboard.period_kpi_cards", bars),
        "avg_return_pct",
        "max_drawdown_pct",
        "repaired_bars",
    )
    assert kpi_rows == [approx((0, 0, 2 if "prints" in fault else 1), abs=1e-9)] * 3


def test_genuine_price_moves_affect_watchlist_index_and_kpi_cards(run):
    bars = make_daily_bars("A", [100, 110, 88], 200) + make_daily_bars(
        "B", [50, 50], 200
    )
    index_df = run(
        "dashboard.watchlist_performance", bars, watchlist_members=members("A", "B")
    )
    assert values(index_df, "ticker_count", "index_level") == [
        (1, approx(84)),
        (2, approx(105)),
    ]
    kpi_df = run("dashboard.period_kpi_cards", bars).filter("period_days = 30")
    assert values(kpi_df) == [approx((30, 2, -2.5, -0.05 / 0.045**0.5, -20, 0))]


def test_deep_dive_rounds_half_up_and_flags_volume_only_above_threshold(run):
    bars = [
        make_bar("A", 1, 10.02, volume=1),
        make_bar("A", 2, 10.01, volume=3),
        make_bar("A", 3, 5.01, volume=None),
    ]
    bars += [
        make_bar("A", 4, 12.0, volume=5),
        make_bar("A", 5, 12.0, volume=1),
        make_bar("UNLISTED", 1),
    ]
    deep_dive_df = run("dashboard.ticker_deep_dive", bars)
    actual = values(
        deep_dive_df,
        "date",
        "ma_30d",
        "drawdown_pct",
        "avg_volume_30d",
        "volume_signal",
    )
    assert [row[1:] for row in actual] == [
        (10.02, 0, 1, "normal_volume"),
        (10.02, -0.1, 2, "normal_volume"),
        (8.35, -50, 2, "normal_volume"),
        (9.26, 0, 3, "high_volume"),
        (9.81, 0, 3, "normal_volume"),
    ]


def test_volatility_ranking_ties_on_rounded_values_and_ranks_nulls_last(run):
    prices = {
        "A": [1, 2, 3],
        "B": [1, 2, 3.001],
        "FLAT": [5, 5],
        "ONE": [5],
        "OTHER": [9],
    }
    ranking_df = run(
        "dashboard.volatility_ranking",
        [row for item in prices.items() for row in make_daily_bars(*item)],
    )
    actual = values(ranking_df, "volatility_rank", "ticker", "volatility_30d")
    assert actual == [
        (1, "A", 1),
        (1, "B", 1),
        (3, "FLAT", 0),
        (4, "ONE", None),
        (4, "OTHER", None),
    ]


def test_sector_returns_include_period_start_and_retain_stale_sectors(run):
    bars = (
        make_bars_on_days("A", {0: 1, 1: 5, 119: 7, 120: 8, 181: 10, 200: 10})
        + make_bars_on_days("B", {181: 30}) * 2
    )
    dim_rows = [
        company("A"),
        company("B"),
        company("OLD", "Coal"),
        company("NONE", None),
    ]
    sectors_df = run(
        "dashboard.sector_period_returns",
        [*bars, make_bar("OLD", 0), make_bar("NONE", 200)],
        dim_ticker=dim_rows,
    )
    assert values(sectors_df) == [("Coal", None, None, None), ("Tech", -50, 25, 100)]


def test_correlation_heatmap_has_fixed_shape_and_unit_diagonal(run):
    first_ticker, second_ticker, flat_ticker = DASHBOARD_TICKERS[:3]
    bars = (
        make_bars_from_returns(first_ticker, [0.1, 0, -0.1])
        + make_bars_from_returns(second_ticker, [0, 0.1, -0.1])
        + make_daily_bars(flat_ticker, [5] * 4)
    )
    matrix = {
        row[0]: row[1:] for row in values(run("dashboard.correlation_heatmap", bars))
    }
    assert [matrix[ticker][:4] for ticker in DASHBOARD_TICKERS[:4]] == [
        (1, 0.5, None, None),
        (0.5, 1, None, None),
        (None, None, 1, None),
        (None, None, None, 1),
    ]
    assert len(matrix) == 9


def test_watchlist_correlation_matrix_includes_all_member_pairs(run):
    bars = make_bars_from_returns("A", [0.3, 0.1, -0.1]) + make_bars_from_returns(
        "B", [-0.2, 0.2], first_day=2
    )
    matrix_df = run(
        "dashboard.watchlist_correlation_matrix",
        bars,
        watchlist_members=members("A", "A", "B", "a"),
    )
    cells = [row[2:] for row in values(matrix_df.drop("watchlist_id"))]
    assert cells == [
        (3, 1),
        (2, -1),
        (0, None),
        (2, -1),
        (2, 1),
        (0, None),
        (0, None),
        (0, None),
        (0, 1),
    ]


def test_validation_classifies_distinct_bars_by_first_failed_rule(run):
    bars = [make_bar("A", 1, open=NAN, volume=0)] * 3 + [
        make_bar("A", 2, -1.0, low=5.0),
        make_bar("a", 2, 0.0),
    ]
    bars += [make_bar("A", 3, open=99.0, high=None, volume=None)]
    assert values(run("audits.validation_summary", bars)) == [
        ("invalid_null", 1, 1, 0.25),
        ("invalid_price", 2, 2, 0.5),
        ("valid", 1, 1, 0.25),
    ]
    invalid_rows = values(run("audits.invalid_rows_report", bars))
    assert invalid_rows == [
        (day(1), "A", "invalid_null"),
        (day(2), "A", "invalid_price"),
        (day(2), "a", "invalid_price"),
    ]


def test_quality_alert_is_not_raised_at_exactly_ten_percent_invalid(run):
    bars = [
        make_bar(f"T{i}", day_number, volume=i)
        for day_number, count in ((1, 10), (2, 9))
        for i in range(count)
    ]
    actual = values(run("audits.daily_quality_alerts", bars + bars[:1]))
    assert actual == [(day(1), 10, 1, 0.1, False), (day(2), 9, 1, 1 / 9, True)]


def test_ticker_coverage_uses_valid_bars_but_counts_all_stored_rows(run):
    bars = [
        make_bar("A", 1),
        make_bar("A", 1),
        make_bar("A", 3, volume=0),
        make_bar("UNLISTED", 2),
    ]
    assert values(
        run("audits.ticker_coverage", bars, dim_ticker=[company("A"), company("A ")])
    ) == [
        ("A", True, 3, 1, day(1), day(1), "stale"),
        ("A ", True, 0, 0, None, None, "no_bars"),
        ("UNLISTED", False, 1, 1, day(2), day(2), "current"),
    ]


def test_late_rows_audit_reports_missing_bars_at_or_before_watermark(run):
    staged_bars = [
        make_bar("A", 1),
        make_bar("A", 2),
        make_bar("A", 2, 11.0),
        make_bar("A", 5),
        make_bar("NEW", 5),
        make_bar("NEW", 6),
    ]
    landing_rows = [
        fetched(row, fetch_id, day(9)) for fetch_id, row in enumerate(staged_bars)
    ]
    late_df = run(
        "audits.late_rows_audit",
        [make_bar("A", 5, volume=0)],
        landing_prices=landing_rows,
    )
    assert values(late_df) == [
        ("A", 2, day(1), day(2), False),
        ("NEW", 1, day(5), day(5), True),
    ]


def test_range_audit_flags_only_ticks_strictly_outside_non_null_bounds(run):
    bars = [make_bar("A", 1, high=11.0, low=9.0), make_bar("B", 1, high=None, low=9.0)]
    prices = [
        (ticker, price) for ticker in "ABC" for price in (8.99, 9.0, 11.0, 11.01, NAN)
    ]
    trades = [
        make_tick(tick_id, ticker, day(1, 12), price)
        for tick_id, (ticker, price) in enumerate(prices)
    ]
    result_df = run("audits.ticks_outside_bar_range", bars, intraday_ticks=trades * 2)
    assert values(result_df) == [("A", day(1), 4, 1, 1), ("B", day(1), 4, 0, 1)]


def test_change_log_distinguishes_null_from_empty_string_and_skips_noop_updates(run):
    sectors = {4: "", 1: "Tech", 3: None, 2: None}
    updates = [
        company("A", sector, update_id=update_id)
        for update_id, sector in sectors.items()
    ]
    updates += [{"ticker": "NEW", "currency": "EUR", "update_id": 5}] * 2
    assert values(
        run(
            "audits.dimension_change_log",
            dim_ticker=[company("A")],
            ticker_updates=updates,
        )
    ) == [
        (2, "A", "sector", "Tech", None),
        (4, "A", "sector", None, ""),
        (5, "NEW", "currency", None, "EUR"),
    ]


def test_monthly_return_uses_previous_close_across_missing_months(run):
    bars = [
        make_bar("A", 1, 12.0, open=11.0),
        make_bar("A", 31, 8.0),
        make_bar("A", 91, 10.0, high=None, low=None, volume=None),
    ]
    assert values(run("analytics.monthly_bars", bars)) == [
        ("A", day(1), 11, 12, 8, 8, 200, 2, None),
        ("A", day(91), 10, None, None, 10, None, 1, 25),
    ]


def test_exponential_moving_averages_do_not_decay_over_missing_days(run):
    bars = [
        make_bar("A", 1, 1.0),
        make_bar("A", 2, 500.0, volume=0),
        make_bar("A", 50, 1.0 + 31 * 91),
    ]
    actual = values(
        run("analytics.exponential_moving_averages", bars), "ema_30", "ema_90"
    )
    assert actual == [(1, 1), approx((1 + 2 * 91, 1 + 2 * 31))]


def test_beta_requires_two_observations_per_year_and_correlation_requires_nonzero_variance(
    run,
):
    market_returns = np.array([0.05, 0.1, -0.1, 0.2])
    bars = (
        make_bars_from_returns(MARKET_FUND, market_returns, -1)
        + make_bars_from_returns("A", 2 * market_returns + 0.01, -1)
        + make_daily_bars("FLAT", [5] * 3)
    )
    assert values(run("analytics.benchmark_beta", bars)) == [
        ("A", 2024, 1, None, None, None),
        ("A", 2025, 3, approx(2), approx(0.01), approx(1)),
        ("FLAT", 2025, 2, 0, 0, None),
    ]


def test_top_movers_tie_on_rounded_returns_and_exclude_zero_returns(run):
    second_day_closes = {
        "A": 101,
        "B": 101.004,
        "C": 102,
        "D": 103,
        "E": 104,
        "F": 105,
        "ZERO": 99.996,
        "LOW": 99,
    }
    bars = [
        row
        for ticker, close in (second_day_closes | {"UNLISTED": 150}).items()
        for row in make_daily_bars(ticker, [100, close])
    ]
    actual = values(run("analytics.daily_top_movers", bars), "side", "place", "ticker")
    assert actual == [
        *(("gainer", rank, ticker) for rank, ticker in enumerate("FEDCA", 1)),
        ("loser", 1, "LOW"),
    ]


def test_volume_spike_follow_through_uses_five_bar_returns_and_retains_null_sector(run):
    bars = make_daily_bars("A", [10] * 5 + [10, 15, 12])
    bars[1]["volume"] = 301
    result_df = run(
        "analytics.volume_spike_follow_through", bars, dim_ticker=[company("A", None)]
    )
    assert values(result_df) == [
        (None, "high_volume", 1, 1, 50, 50),
        (None, "normal_volume", 2, 0.5, 10, 10),
    ]


def test_turnover_rollup_distinguishes_null_sector_from_subtotal(run):
    bars = [make_bar("A", 1), make_bar("A", 2), make_bar("B", 1, volume=None)]
    result_df = run(
        "analytics.turnover_rollup",
        bars,
        dim_ticker=[company("A"), company("B", None, industry=None)],
    )
    assert values(result_df.drop("month", "currency")) == [
        ("currency", None, None, 2, 3, 2000),
        ("industry", None, None, 1, 1, None),
        ("industry", "Tech", "Software", 1, 2, 2000),
        ("sector", None, None, 1, 1, None),
        ("sector", "Tech", None, 1, 2, 2000),
    ]


def test_running_vwap_breaks_ties_by_id_and_resets_daily(run):
    trades = [
        make_tick(2, "A", day(1, 10), 8.0, 3),
        make_tick(1, "A", day(1, 10), 16.0),
        make_tick(0, "A", day(2), 4.0),
    ]
    result_df = run(
        "analytics.intraday_running_vwap",
        intraday_ticks=[*trades * 2, make_tick(9, "A", day(1, 9), shares=0)],
    )
    assert values(result_df.drop("ticker", "traded_at")) == [
        (0, 1, 4, 0),
        (1, 1, 16, 0),
        (2, 4, 10, -50),
    ]


def test_correlated_peers_require_sixty_overlapping_days_and_break_ties_by_ticker(run):
    phases = {"A": 0, "B": 60, "C": 90, "D": 120, "E": 0, "F": 180, "G": 180}
    bars = [
        row
        for ticker, phase in phases.items()
        for row in make_bars_from_returns(ticker, make_sinusoidal_returns(phase))
    ] + make_bars_from_returns("H", make_sinusoidal_returns(0, 59))
    peers_df = run("analytics.top_correlated_peers", bars)
    actual = values(
        peers_df.filter("ticker IN ('A', 'H')"), "place", "peer", "correlation"
    )
    assert actual == [
        (1, "E", 1),
        (2, "B", 0.5),
        (3, "C", 0),
        (4, "D", -0.5),
        (5, "F", -1),
    ]


def test_clusters_link_tickers_transitively_when_rounded_correlation_meets_threshold(
    run,
):
    phase_step = np.degrees(np.arccos(0.79996))
    phases = {
        "C": 0,
        "A": phase_step,
        "B": 2 * phase_step,
        "APART": 3 * phase_step + 0.01,
    }
    bars = [
        row
        for ticker, phase in phases.items()
        for row in make_bars_from_returns(ticker, make_sinusoidal_returns(phase))
    ] + [make_bar("NEW", 1)]
    actual = values(run("analytics.correlation_clusters", bars))
    assert actual == [
        ("A", "A", 3),
        ("APART", "APART", 1),
        ("B", "A", 3),
        ("C", "A", 3),
        ("NEW", "NEW", 1),
    ]


def test_momentum_backtest_breaks_ties_by_ticker_and_includes_delisted_tickers(run):
    prices = {
        "BEST": {1: 5, 31: 10, 59: 20},
        "A": {1: 10, 31: 10, 40: 9},
        "B": {1: 10, 31: 10},
        "TOO YOUNG": {2: 1, 31: 10, 59: 1},
    }
    result_df = run(
        "analytics.momentum_backtest",
        [row for item in prices.items() for row in make_bars_on_days(*item)],
    )
    assert values(result_df) == [
        (day(31), 1, 1, 100, 50, 1),
        (day(31), 2, 1, -10, -10, 0),
        (day(31), 4, 1, 0, 0, 0),
    ]


def test_value_at_risk_counts_tied_losses_separately_in_rolling_250_return_window(run):
    result_df = run(
        "analytics.value_at_risk_backtest",
        make_bars_from_returns("A", [-0.5, -0.5, -0.5] + [0] * 247 + [-0.5, 0, -0.25]),
    )
    assert values(result_df.drop("ticker")) == [
        (day(252), -0.5, -0.5, False, 1, 0),
        (day(253), 0, -0.5, False, 2, 0),
        (day(254), -0.25, 0, True, 3, 1 / 3),
    ]


def test_streaming_quality_counts_deduplicate_bars_per_fetch(run):
    rows = [fetched(make_bar("A", 1), fetch_id, day(2, 22)) for fetch_id in (1, 1, 2)]
    counts_df = run(
        "streaming.quality_counts",
        landing_prices=[*rows, fetched(make_bar("A", 1, NAN), 3, day(3))],
    )
    assert values(counts_df) == [(day(2), "valid", 2), (day(3), "invalid_null", 1)]


def test_streaming_dimension_upsert_applies_latest_update_including_nulls(run):
    updates = [
        company("A", None, update_id=2),
        company("A", "Energy", update_id=1),
        company("a", update_id=3),
    ]
    result_df = run(
        "streaming.dimension_upsert",
        dim_ticker=[company("A"), company("B")],
        ticker_updates=updates,
    )
    rows = values(result_df, "ticker", "sector", "last_update_id")
    assert rows == [("A", None, 2), ("B", "Tech", None), ("a", "Tech", 3)]


def test_streaming_drawdown_uses_date_order_not_arrival_order(run):
    bars = [
        *make_bars_on_days("A", {3: 15, 1: 10, 2: 20}),
        make_bar("A", 4, 99.0, volume=0),
    ]
    assert values(run("streaming.latest_drawdown", bars)) == [
        ("A", day(3), 15, 20, -25, 50)
    ]


def test_streaming_sector_volume_rounds_half_up_and_preserves_nulls(run):
    bars = [
        make_bar("A", 30, volume=1),
        make_bar("A", 31, volume=2),
        make_bar("A", 31, volume=2),
        make_bar("A", 32, volume=None),
    ]
    result_df = run(
        "streaming.sector_monthly_volume",
        [*bars, make_bar("B", 1)],
        dim_ticker=[company("A", None)],
    )
    assert values(result_df) == [
        (day(1), None, 2, 3, 2),
        (day(32), None, 1, None, None),
    ]


def test_five_minute_bar_window_includes_start_and_excludes_end(run):
    start = day(1, 10)
    end = day(1, 10) + timedelta(minutes=5)
    trades = [
        make_tick(2, "A", start, 9.0),
        make_tick(1, "A", start, 7.0),
        make_tick(0, "A", end - timedelta.resolution, 4.0, 2),
    ]
    result_df = run(
        "streaming.five_minute_bars",
        intraday_ticks=[*trades * 2, make_tick(3, "A", end, 5.0)],
    )
    assert values(result_df) == [
        ("A", start, 7, 9, 4, 4, 4, 3, 6),
        ("A", end, 5, 5, 5, 5, 1, 1, 5),
    ]


def test_price_alert_fires_on_first_trade_more_than_five_percent_from_previous_close(
    run,
):
    prices = {9: 105.0, 8: 95.0, 6: 200.0, 5: 94.9}
    trades = [
        make_tick(tick_id, "A", day(9, 10 if tick_id > 7 else 11), price)
        for tick_id, price in prices.items()
    ]
    bars = [make_bar("A", 1, 100.0), make_bar("A", 9, 50.0), make_bar("NEW", 9, 1.0)]
    result_df = run(
        "streaming.price_move_alerts",
        bars,
        intraday_ticks=[*trades, make_tick(1, "NEW", day(9, 10))],
    )
    assert values(result_df) == [("A", day(9), 5, day(9, 11), 94.9, 100)]

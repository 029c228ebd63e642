"""Tests for the physical plan properties that performance on a large cluster depends on."""

import pytest

from barlake.ready_made import discover_queries

QUERIES = discover_queries()


@pytest.fixture
def plan_of(spark, sample_tables, capsys):
    """Return a function that gets a query's physical plan with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")

    def explain_query(name):
        QUERIES[name](session, sample_tables).explain()
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    "name",
    [
        "gold.daily_returns",
        "gold.moving_average",
        "gold.performance_summary",
        "gold.cumulative_returns",
        "gold.volatility",
        "gold.drawdown",
        "gold.volume_vs_price",
        "dashboard.ticker_deep_dive",
    ],
)
def test_bars_and_companies_are_each_shuffled_once(plan_of, name):
    plan = plan_of(name)
    assert plan.count("Exchange") == plan.count("Exchange hashpartitioning(ticker") == 2
    assert "partial_" in plan


@pytest.mark.parametrize(
    "name",
    [
        "analytics.monthly_bars",
        "analytics.split_adjusted_history",
        "analytics.moving_average_crossovers",
        "analytics.drawdown_episodes",
        "analytics.yearly_high_low",
        "analytics.exponential_moving_averages",
        "analytics.value_at_risk_backtest",
        "audits.price_jump_report",
        "audits.frozen_price_runs",
        "models.conditional_volatility_fit",
    ],
)
def test_per_ticker_queries_use_one_scan_and_one_shuffle(plan_of, name):
    plan = plan_of(name)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


@pytest.mark.parametrize(
    "name", ["last_ten_returns", "pair_correlation_lookup", "correlation_heatmap"]
)
def test_ticker_filters_are_pushed_down_to_scan(plan_of, name):
    scans = [
        line for line in plan_of(f"dashboard.{name}").splitlines() if "FileScan" in line
    ]
    assert scans and all(
        "ZORVAQ" in scan.partition("PushedFilters")[2] for scan in scans
    )


def test_top_movers_apply_partial_limit_before_shuffle(plan_of):
    assert "5, Partial" in plan_of("analytics.daily_top_movers")


def test_watermark_scan_reads_only_key_columns(plan_of):
    assert "ReadSchema: struct<date:timestamp_ntz,ticker:string>" in plan_of(
        "audits.ticker_fetch_ranges"
    )


@pytest.mark.parametrize(
    "name",
    [name for name in QUERIES if name.startswith(("gold", "dashboard", "audits"))],
)
def test_reports_avoid_cross_joins_and_row_wise_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]

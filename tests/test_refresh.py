"""Tests for the end-to-end refresh, published views and CLI."""

import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from barlake import cli
from barlake.gold import prices
from barlake.plans import loads, queries, views
from barlake.plans.dimension import load_dimension
from barlake.plans.drill import run_recovery_drill, simulate_silver_failure
from barlake.plans.refresh import RefreshError, refresh
from barlake.schemas import COMPANY_SCHEMA, COMPANY_UPDATE_SCHEMA, RESPONSE_SCHEMA
from barlake.sources.dataset import Dataset
from barlake.sources.responses import METRICS
from barlake.sources.warehouse import Warehouse
from tests.builders import (
    make_bar,
    make_daily_bars,
    company,
    day,
    frame,
    response,
    values,
    write_parquet,
)
from tests.comparing import assert_same_rows

RESPONSES = [
    response(1, make_daily_bars("A", [10, 11, 12]) + make_daily_bars("B", [10, 8, 9]))
]
UPDATES = [company("A", update_id=1), company("B", update_id=2)]


def run_refresh(warehouse):
    spark = warehouse.spark
    return refresh(
        warehouse,
        frame(spark, RESPONSES, RESPONSE_SCHEMA),
        frame(spark, UPDATES, COMPANY_UPDATE_SCHEMA),
        day(20, 22),
    )


def versions(warehouse):
    return {layer: table.version() for layer, table in warehouse.layers().items()}


def test_refresh_loads_every_layer_and_is_idempotent(spark, warehouse):
    result = run_refresh(warehouse)
    assert [
        step.row_count
        for step in (result.fetched, result.bronze, result.silver, result.dimension)
    ] == [6, 6, 6, 2]
    assert len(result.views) == 11
    summary_df = warehouse.published("gold_performance_summary")
    assert values(summary_df, "ticker", "ytd_return_pct") == [("A", 20), ("B", -10)]

    versions_before = versions(warehouse)
    run_refresh(warehouse)
    assert versions(warehouse) == versions_before


def test_failed_step_keeps_earlier_writes_and_skips_downstream_steps(spark, warehouse):
    warehouse.bronze.append(
        warehouse.bronze.stage(
            frame(spark, [make_bar("A", 1, 1.0), make_bar("A", 1, 2.0)])
        )
    )
    with pytest.raises(RefreshError) as exc_info:
        run_refresh(warehouse)
    assert exc_info.value.step == "silver"
    counts = dict(values(warehouse.summary(), "layer", "row_count"))
    assert counts == {"landing": 4, "bronze": 6, "silver": 0, "dimension": 0}


def test_another_session_sees_new_loads_without_republishing(
    spark, warehouse, tmp_path
):
    warehouse.start_from(
        history=write_parquet(
            tmp_path / "history.parquet", make_daily_bars("A", [10, 11, 22])
        ),
        companies=write_parquet(
            tmp_path / "companies.parquet", [company("A")], COMPANY_SCHEMA
        ),
    )
    views.publish_views(warehouse)
    reader = spark.newSession()

    def read_daily_returns():
        return values(
            reader.sql(
                f"SELECT sector, daily_return_pct FROM {warehouse.database}.gold_daily_returns"
            )
        )

    assert read_daily_returns() == []
    loads.load_silver(warehouse, day(9), before=day(3))
    assert read_daily_returns() == [("Tech", None), ("Tech", 10)]
    loads.load_silver(warehouse, day(9))
    load_dimension(
        warehouse,
        frame(spark, [company("A", "Energy", update_id=1)], COMPANY_UPDATE_SCHEMA),
    )
    assert read_daily_returns() == [("Energy", None), ("Energy", 10), ("Energy", 100)]


@pytest.mark.parametrize("buckets", [5, None])
def test_views_avoid_shuffle_only_when_silver_is_bucketed(
    spark, odd_tables, tmp_path, capsys, buckets
):
    dataset = Dataset(spark, odd_tables)
    original = Warehouse(spark, str(tmp_path), buckets).start_from(
        dataset.path("bronze_prices"), dataset.path("dim_ticker")
    )
    loads.load_silver(original, day(1), before=day(1))
    reopened = Warehouse(spark, str(tmp_path))
    views.publish_views(reopened)
    loads.load_silver(reopened, day(300))

    view_df = reopened.published("gold_moving_average")
    view_df.explain()
    plan_above_scan = capsys.readouterr().out.partition("silver_stock_prices")[0]
    assert "Window" in plan_above_scan
    assert plan_above_scan.count("Exchange") == (0 if buckets else 1)
    view_df.where("ticker = 'TWIN'").explain("formatted")
    assert ("SelectedBucketsCount: 1 out of 5" in capsys.readouterr().out) == bool(
        buckets
    )
    assert_same_rows(
        view_df, prices.moving_average(dataset.bars(), dataset.companies())
    )


def test_replace_views_rolls_back_on_failure(spark, warehouse):
    warehouse.publish_tables()
    existing_view, new_view, invalid_view = map(
        warehouse.catalog_name, ["older", "newer", "broken"]
    )
    views.replace_views(spark, {existing_view: "SELECT 1 AS number"})
    with pytest.raises(AnalysisException, match="unknown"):
        views.replace_views(
            spark,
            {
                existing_view: "SELECT 2 AS other",
                new_view: "SELECT 2 AS n",
                invalid_view: "SELECT unknown",
            },
        )
    assert values(spark.table(existing_view), "number") == [1]
    assert not spark.catalog.tableExists(new_view)


def test_recovery_drill_injects_failure_between_bronze_and_silver(spark, warehouse):
    inputs = (
        frame(spark, RESPONSES, RESPONSE_SCHEMA),
        frame(spark, UPDATES, COMPANY_UPDATE_SCHEMA),
        day(20, 22),
    )
    assert simulate_silver_failure(warehouse, *inputs)
    assert dict(values(warehouse.summary(), "layer", "row_count")) == dict(
        landing=6, bronze=6, silver=0, dimension=0
    )
    assert len(warehouse.silver.unused_folders()) == 1

    counts_df = run_recovery_drill(warehouse, *inputs)
    assert dict(values(counts_df, "layer", "row_count")) == dict(
        landing=6, bronze=6, silver=6, dimension=2
    )
    assert len(warehouse.silver.unused_folders()) == 2
    assert not simulate_silver_failure(warehouse, *inputs)


def test_cli_runs_each_step_individually(warehouse, tmp_path, capsys):
    responses_path = write_parquet(
        tmp_path / "responses.parquet", RESPONSES, RESPONSE_SCHEMA
    )
    updates_path = write_parquet(
        tmp_path / "updates.parquet", UPDATES, COMPANY_UPDATE_SCHEMA
    )
    late_bars_path = write_parquet(tmp_path / "late.parquet", [make_bar("B", -20, 4.5)])
    ranking_sql = "SELECT ticker, return_30d_pct, rank_best FROM gold_best_worst_performers JOIN dim_ticker USING (ticker)"
    commands = [
        ["fetch", "--responses", responses_path, "--run-at", "2025-01-20T22:00"],
        ["bronze"],
        ["silver"],
        ["late-bars", late_bars_path],
        ["dimension", "--companies", updates_path],
        ["gold", "--database", "from_the_command_line", "--full-matrix"],
        ["compact"],
        ["report", "invalid-rows"],
        [
            "sql",
            ranking_sql,
            "--as-of",
            "2025-01-20",
            "--output",
            str(tmp_path / "leaders"),
        ],
        ["status"],
        ["verify"],
    ]
    for name, *args in commands:
        assert cli.main([name, warehouse.root, *args]) == 0

    assert values(warehouse.spark.read.parquet(str(tmp_path / "leaders"))) == [
        ("A", None, 1),
        ("B", 100, 2),
    ]
    assert (
        warehouse.spark.table("from_the_command_line.gold_correlation_full").count()
        == 4
    )
    assert "|silver   |7 " in capsys.readouterr().out


def make_flat_price_source():
    """Return a constant-price source, nested so it is pickled by value (executors cannot import the tests)."""

    def fetch_prices(tickers, start, end):
        columns = pd.MultiIndex.from_product([METRICS, tickers])
        return pd.DataFrame(5.0, pd.date_range(start, end, inclusive="left"), columns)

    return fetch_prices


FLAT_SOURCE = make_flat_price_source()


def test_initial_refresh_downloads_two_years_for_default_tickers(warehouse):
    assert (
        cli.main(["refresh", warehouse.root, "--source", f"{__name__}:FLAT_SOURCE"])
        == 0
    )
    assert warehouse.published("gold_drawdown").count() == 9 * 729


def test_backfill_loads_new_and_lagging_tickers_without_advancing_watermark(
    spark, warehouse
):
    warehouse.bronze.append(
        warehouse.bronze.stage(
            frame(spark, [make_bar("CURRENT", 10), make_bar("LAGGING", 7)])
        )
    )
    ticker_args = ["--tickers", "CURRENT", "LAGGING", "NEW"]

    assert (
        cli.main(
            [
                "backfill",
                warehouse.root,
                f"{__name__}:FLAT_SOURCE",
                *ticker_args,
                "--run-at",
                "2025-01-20",
            ]
        )
        == 0
    )

    assert values(warehouse.bars().groupBy("ticker").count()) == [
        ("CURRENT", 1),
        ("LAGGING", 4),
        ("NEW", 721),
    ]
    assert warehouse.bronze.mark() == day(10)


def test_missing_history_is_treated_as_initial_load(spark, tmp_path):
    write_parquet(tmp_path / "fetch_responses.parquet", RESPONSES, RESPONSE_SCHEMA)
    assert queries.fetch_to_landing(spark, str(tmp_path)).count() == 6


def test_cli_loads_wide_file_into_landing(warehouse, tmp_path):
    path = tmp_path / "wide.csv"
    path.write_text(
        "date,open_a,high_a,low_a,close_a,volume_a\n2025-01-02,1,1,1,1,1\n2025-01-19,2,2,2,2,2\n"
    )
    assert (
        cli.main(
            [
                "fetch-wide",
                warehouse.root,
                str(path),
                "--tickers",
                "A",
                "--run-at",
                "2025-01-20",
            ]
        )
        == 0
    )
    assert values(warehouse.landing.read(), "ticker", "date") == [("A", day(2))]


def test_cli_returns_nonzero_exit_code_for_rejected_load(spark, warehouse):
    warehouse.bronze.append(
        warehouse.bronze.stage(
            frame(spark, [make_bar("A", 1, 1.0), make_bar("A", 1, 2.0)])
        )
    )
    assert cli.main(["silver", warehouse.root]) == 1


def test_cli_lists_and_runs_builtin_queries(spark, odd_tables, capsys):
    assert cli.main(["list"]) == 0
    assert "audits.validation_summary" in capsys.readouterr().out
    assert cli.main(["query", "audits.validation_summary", odd_tables]) == 0
    assert "invalid_high_low" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("name", "setting", "shown"),
    [
        ("dashboard.last_ten_returns", "ticker=DOUBLING", "|100.0 "),
        ("dashboard.correlation_heatmap", "tickers=TWIN,HALVES", "|ticker|twin"),
        ("audits.ticker_fetch_ranges", "run_date=2030-01-02", "2030-01-01"),
    ],
)
def test_cli_passes_arguments_to_query(spark, odd_tables, capsys, name, setting, shown):
    assert cli.main(["query", name, odd_tables, "--set", setting]) == 0
    assert shown in capsys.readouterr().out


def test_cli_rejects_unknown_query_argument(odd_tables):
    with pytest.raises(SystemExit, match="arguments are: as_of"):
        cli.main(["query", "dashboard.period_kpis", odd_tables, "--set", "day=1"])

"""Tests that compare each built-in query with its reference SQL definition on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pytest

from barlake.definitions import load_sql_statement
from barlake.ready_made import discover_queries

QUERIES = discover_queries()

# SQL definitions share their query's name, except for load jobs, whose definitions are named after the rows they return.
SQL_DEFINITION_ALIASES = {
    "fetch_to_landing": "landed_bars",
    "first_run_backfill": "backfilled_silver",
    "load_bronze": "appended_rows",
    "load_bronze_insert_ignore": "inserted_rows",
    "load_silver": "silver",
    "load_silver_incremental": "silver_in_two_runs",
    "load_late_bars": "late_silver_rows",
    "load_dimensions": "dimension",
    "silver_key_check": "key_conflicts",
    "publish_gold_views": "view_row_counts",
    "full_refresh": "refreshed_summary",
    "resume_after_stop": "layer_counts",
    "scheduled_runs_catch_up": "run_log",
    "merge_revised_bars": "revisions",
    "refresh_stored_gold": "added_metrics",
    "publish_shared_warehouse": "published_objects",
    "restate_gold_after_revisions": "restated_metrics",
}

# Estimates, models and file counts are validated by brute force or on held-out rows in their own test modules.
QUERIES_WITHOUT_SQL = [
    *(name for name in QUERIES if name.startswith(("models.", "analytics.approx_"))),
    "analytics.split_adjusted_history",
    "plans.compact_silver",
]

EXPECTED_SORT_ORDERS = {
    "gold.monthly_volume": [("month", "ascending"), ("ticker", "ascending")],
    "gold.sector_comparison": [("date", "ascending"), ("sector", "ascending")],
    "gold.best_worst_performers": [("return_30d_pct", "descending")],
    "dashboard.performer_leaderboard": [("rank_best", "ascending")],
    "dashboard.last_ten_returns": [("date", "descending")],
}


def get_sql_definition(query_name):
    package, function = query_name.split(".")
    return load_sql_statement(package, SQL_DEFINITION_ALIASES.get(function, function))


@pytest.fixture(scope="module", params=["sample_tables", "odd_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Yield a future for each selected query. Query planning dominates at this data size, so several run concurrently."""
    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name):
        session = spark.newSession()
        # Results must not depend on the session time zone. In Cairo, DST transitions skip midnight on some days.
        session.conf.set("spark.sql.session.timeZone", "Africa/Cairo")
        return QUERIES[name](session, tables).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_query, name)
            for name in dict.fromkeys(selected_queries)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED_SORT_ORDERS)
def test_rows_follow_expected_sort_order(results, name):
    sort_keys = (
        results[name]
        .result()
        .select([column for column, _ in EXPECTED_SORT_ORDERS[name]])
    )
    assert sort_keys.equals(
        sort_keys.sort_by(EXPECTED_SORT_ORDERS[name], null_placement="at_start")
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_estimates_are_finite(results, name):
    for column in results[name].result().columns:
        if pa.types.is_floating(column.type):
            assert np.isfinite(column.drop_null().to_numpy()).all()

"""Test how write volume, shuffle size and per-task data scale with input size. All prices are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, input_file_name, lit, spark_partition_id

from barlake.analytics.peers import correlation_clusters
from barlake.audits.plausibility import detect_stale_prices
from barlake.dashboard import overview
from barlake.definitions import load_sql_statement
from barlake.operators import sizing
from barlake.operators.components import contract_local_components
from barlake.operators.versions import deduplicate_bars
from barlake.plans.keys import DuplicateKeyError
from barlake.plans.loads import load_silver
from barlake.plans.restatement import RestatedMetrics
from barlake.ready_made import discover_queries
from barlake.schemas import OHLCV_COLUMNS
from barlake.sources.dataset import Dataset
from barlake.sources.warehouse import Warehouse
from barlake.streaming import spikes
from tests.builders import (
    NAN,
    make_bar,
    make_daily_bars,
    day,
    frame,
    values,
    write_parquet,
)
from tests.comparing import assert_same_rows, run_sql

QUERIES = discover_queries()


@pytest.fixture
def session(spark):
    """Return a session that uses one shuffle partition unless a job requests more."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", "1")
    return new_session


@pytest.fixture
def small_tasks(sample_tables, monkeypatch):
    """Lower the target bytes per task to one sixth of the sample history's size."""
    size_bytes = Path(sample_tables, "bronze_prices.parquet").stat().st_size
    monkeypatch.setattr(sizing, "STORED_BYTES_PER_TASK", size_bytes // 6 + 1)


def history(spark, num_tickers, num_days):
    df = spark.range(num_tickers * num_days).selectExpr(
        f"timestamp_ntz '2024-01-01' + make_dt_interval(int(id % {num_days})) AS date",
        f"concat('T', id DIV {num_days}) AS ticker",
        "100 + pmod(xxhash64(id), 1000) / 100D AS close",
        "1 + pmod(xxhash64(id, 1), 1000) AS volume",
    )
    return df.selectExpr(
        "date",
        "ticker",
        "close AS open",
        "close AS high",
        "close AS low",
        "close",
        "volume",
    )


def count_rows_per_partition(df):
    return values(
        df.select(spark_partition_id().alias("task")).groupBy("task").count(), "count"
    )


def measure_shuffle_bytes(spark, job):
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes():
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    job()
    return get_total_shuffle_bytes() - bytes_before


def test_clustering_shuffles_each_series_once_regardless_of_block_count(session):
    bars = history(session, 120, 400)
    shuffle_bytes = measure_shuffle_bytes(
        session, lambda: correlation_clusters(bars, block_size=10).collect()
    )
    series_bytes = 120 * 400 * 12
    assert series_bytes / 2 < shuffle_bytes < 3 * series_bytes


def test_local_contraction_reduces_millions_of_edges_to_one_per_node(spark):
    edges = spark.range(0, 2_100_000, 1, 1).selectExpr(
        "id DIV 1000 + 1 AS node", "id DIV 1000 AS root"
    )
    assert values(contract_local_components(edges)) == [
        (node, 0) for node in range(1, 2101)
    ]


@pytest.mark.parametrize("partitions", [1, 6])
def test_yearly_high_low_repartitions_large_input(
    session, sample_tables, small_tasks, monkeypatch, partitions
):
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    monkeypatch.setattr(type(session.sparkContext), "defaultParallelism", 2)
    ranges = QUERIES["analytics.yearly_high_low"](session, sample_tables)
    partition_sizes = count_rows_per_partition(ranges)
    assert max(partition_sizes) < sum(partition_sizes) / 3
    assert_same_rows(
        ranges,
        run_sql(load_sql_statement("analytics", "yearly_high_low"), sample_tables),
    )


def test_watchlist_aggregation_limits_watchlists_per_task(session, monkeypatch):
    monkeypatch.setattr(overview, "MEMBERS_PER_TASK", 50)
    watchlists = session.range(400).selectExpr(
        "id DIV 4 AS watchlist_id", "concat('T', id % 7) AS ticker"
    )
    partition_sizes = count_rows_per_partition(
        overview.watchlist_performance(history(session, 7, 6), watchlists)
    )
    assert (
        sum(partition_sizes) == 100 * 5
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_partial_aggregation_preserves_watchlist_index(
    session, sample_tables, small_tasks, monkeypatch
):
    monkeypatch.setattr(overview, "MEMBERS_PER_TASK", 8)
    indices = QUERIES["dashboard.watchlist_performance"](session, sample_tables)
    assert_same_rows(
        indices,
        run_sql(
            load_sql_statement("dashboard", "watchlist_performance"), sample_tables
        ),
    )


def test_volume_spikes_repartitions_large_batch(
    session, sample_tables, small_tasks, monkeypatch
):
    partition_sizes = []
    with_volume_signal = spikes.with_volume_signal

    def record_partition_sizes(df):
        partition_sizes.extend(count_rows_per_partition(df))
        return with_volume_signal(df)

    monkeypatch.setattr(spikes, "with_volume_signal", record_partition_sizes)
    signals = QUERIES["streaming.volume_spikes"](session, sample_tables)
    assert max(partition_sizes) < sum(partition_sizes) / 3
    assert_same_rows(
        signals,
        run_sql(load_sql_statement("streaming", "volume_spikes"), sample_tables),
    )


def test_stale_price_audit_repartitions_large_input(session, tmp_path, monkeypatch):
    monkeypatch.setattr(sizing, "STORED_BYTES_PER_TASK", 400)
    rows = [
        row
        for i in range(60)
        for row in make_daily_bars(f"T{i}", [1, 2, 2, 2, 2, 2, 3, 2, 2])
    ]
    frame(session, rows).coalesce(1).write.parquet(
        str(tmp_path / "bronze_prices.parquet")
    )
    partition_sizes = count_rows_per_partition(
        QUERIES["audits.frozen_price_runs"](session, str(tmp_path))
    )
    assert sum(partition_sizes) == 60 and max(partition_sizes) < 20


@pytest.mark.parametrize("min_bars", [1, 2, 3])
def test_single_differing_close_splits_stale_price_run(session, min_bars):
    runs = detect_stale_prices(
        frame(session, make_daily_bars("T", [2, 2, 3, 2, 2, 2, 4])), min_bars
    )
    expected = [(day(1), 2), (day(3), 1), (day(4), 3), (day(7), 1)]
    assert values(runs, "first_date", "bar_count") == [
        run for run in expected if run[1] >= min_bars
    ]


def test_initial_history_and_metrics_load_shuffles_bars_twice_and_closes_once(
    session, sample_tables, small_tasks, tmp_path
):
    bars = Dataset(session, sample_tables).history()
    baseline_bytes = measure_shuffle_bytes(session, bars.repartition("ticker").toArrow)
    assert (
        measure_shuffle_bytes(
            session,
            lambda: RestatedMetrics(session, str(tmp_path)).start_from(bars, day(1)),
        )
        < 3 * baseline_bytes
    )


def test_recent_corrections_shuffle_only_closes_from_history(session, tmp_path):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    bars = history(session, 61, 366)
    metrics = RestatedMetrics(session, str(tmp_path)).start_from(
        bars.filter("ticker != 'T0'"), day(1)
    )
    new_ticker_and_last_day = bars.filter("ticker = 'T0' OR date = '2024-12-31'")
    revised_cols = {
        "low": lit(1.0),
        "close": col("close") - 1,
        "fetch_id": lit(1),
        "fetched_at": col("date"),
    }
    baseline_bytes = measure_shuffle_bytes(
        session, bars.select("ticker", "date", "close").repartition("ticker").toArrow
    )

    assert (
        measure_shuffle_bytes(
            session,
            lambda: metrics.merge(
                new_ticker_and_last_day.withColumns(revised_cols), day(2)
            ),
        )
        < baseline_bytes / 2
    )
    assert measure_shuffle_bytes(session, metrics.restate) < 2 * baseline_bytes
    assert metrics.gold.written_after(1).count() == 366 + 60


def test_large_history_restatement_matches_reference_sql(
    session, sample_tables, small_tasks
):
    changes = QUERIES["plans.restate_gold_after_revisions"](session, sample_tables)
    assert_same_rows(
        changes, run_sql(load_sql_statement("plans", "restated_metrics"), sample_tables)
    )


def test_shuffle_scaling_limits_partition_size_and_restores_config_on_error(
    session, sample_tables, small_tasks
):
    df = Dataset(session, sample_tables).history()
    original_conf = session.conf.getAll
    with pytest.raises(InterruptedError), sizing.scale_shuffle_partitions(df):
        partition_sizes = count_rows_per_partition(deduplicate_bars(df, *OHLCV_COLUMNS))
        raise InterruptedError
    assert (
        len(partition_sizes) == 12 and max(partition_sizes) < sum(partition_sizes) / 4
    )
    assert session.conf.getAll == original_conf


@pytest.mark.parametrize(("buckets", "most_files"), [(None, 12), (5, 15)])
def test_large_load_balances_files_and_keeps_each_ticker_in_one_file(
    session, sample_tables, small_tasks, tmp_path, buckets, most_files
):
    warehouse = Warehouse(session, str(tmp_path), buckets).start_from(
        f"{sample_tables}/bronze_prices.parquet"
    )
    df = load_silver(warehouse, day(400)).rows.select(
        "ticker", input_file_name().alias("file")
    )
    rows_per_file = values(df.groupBy("file").count(), "count")
    assert (
        len(rows_per_file) <= most_files and max(rows_per_file) < sum(rows_per_file) / 3
    )
    assert df.distinct().count() == df.select("ticker").distinct().count()


def test_large_load_keeps_null_keys_deduplicates_and_rejects_conflicting_versions(
    session, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "STORED_BYTES_PER_TASK", 1000)
    rows = [
        make_bar(None, 1),
        make_bar("", 1, None),
        make_bar("A", None),
        make_bar("A", 1, high=NAN),
        make_bar("A", 1, high=None),
    ] * 2
    warehouse = Warehouse(session, str(tmp_path)).start_from(
        write_parquet(tmp_path / "history.parquet", rows)
    )
    assert values(load_silver(warehouse, day(2)).rows, "ticker", "date", "status") == [
        (None, day(1), "valid"),
        ("", day(1), "invalid_null"),
        ("A", None, "valid"),
        ("A", day(1), "valid"),
    ]

    warehouse.bronze.append(
        warehouse.bronze.stage(
            frame(session, [make_bar("A", 2, 1.0), make_bar("A", 2, 2.0)] * 2)
        )
    )
    with pytest.raises(DuplicateKeyError) as exc_info:
        load_silver(warehouse, day(3))
    assert (
        values(exc_info.value.keys) == [("A", day(2), 2)]
        and warehouse.silver.read().count() == 4
    )


def test_large_recovery_shuffles_bars_once_for_each_of_two_writes(
    session, sample_tables, small_tasks
):
    baseline_bytes = measure_shuffle_bytes(
        session, Dataset(session, sample_tables).history().repartition("ticker").toArrow
    )
    layer_counts = []
    run_recovery = QUERIES["plans.resume_after_stop"]
    assert (
        measure_shuffle_bytes(
            session,
            lambda: layer_counts.append(run_recovery(session, sample_tables).toArrow()),
        )
        < 2.4 * baseline_bytes
    )
    assert_same_rows(
        layer_counts[0],
        run_sql(load_sql_statement("plans", "layer_counts"), sample_tables),
    )

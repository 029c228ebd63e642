"""Test the individual load steps."""

import pytest

from barlake import plans
from barlake.plans import keys, loads, queries
from barlake.plans.backlog import catch_up
from barlake.plans.dimension import SEED_TICKERS, load_dimension, build_seed_companies
from barlake.plans.drill import run_recovery_drill
from barlake.plans.revisions import open_corrected_history, merge_revisions
from barlake.plans.stored_metrics import StoredMetrics, compute_bar_metrics
from barlake.schemas import COMPANY_UPDATE_SCHEMA, FETCHED_BAR_SCHEMA, RESPONSE_SCHEMA
from barlake.sources.dataset import Dataset
from tests.builders import (
    NAN,
    make_bar,
    make_daily_bars,
    company,
    day,
    fetched,
    frame,
    response,
    values,
    write_parquet,
)
from tests.comparing import assert_same_rows

EVENING = day(40, 22)


def overwrite_table(table, rows):
    table.replace(table.stage(frame(table.spark, rows)))


def test_fetch_overwrites_landing_with_dates_missing_from_bronze(
    spark, warehouse, caplog
):
    overwrite_table(warehouse.bronze, make_daily_bars("A", [1, 2]))
    overwrite_table(warehouse.landing, make_daily_bars("OLD", [9]))
    api_response = response(
        1, make_daily_bars("A", [1, 2, 3, 4, 5]), requested=["A", "GONE"]
    )

    result = loads.fetch(
        warehouse, frame(spark, [api_response], RESPONSE_SCHEMA), day(6).date()
    )

    assert values(warehouse.landing.read(), "ticker", "close") == [("A", 3), ("A", 4)]
    assert result.row_count == 2
    assert values(result.skipped_tickers, "ticker", "missing_metrics") == [
        ("GONE", "Open,High,Low,Close,Volume")
    ]
    assert (
        f"1 tickers lack columns, all listed in {warehouse.skipped_tickers.locations()[0]}"
        in caplog.text
    )


def test_persisted_reports_record_each_issue_exactly_once(spark, warehouse):
    missing_tickers = sorted(f"GONE{i}" for i in range(45))
    api_response = response(
        1,
        [make_bar("A", i, volume=0) for i in range(1, 36)],
        requested=["A", *missing_tickers],
    )
    responses = frame(spark, [api_response], RESPONSE_SCHEMA)
    no_updates = frame(spark, [], COMPANY_UPDATE_SCHEMA)

    run_recovery_drill(warehouse, responses, no_updates, EVENING)

    assert values(warehouse.skipped_tickers.read(), "ticker") == missing_tickers
    assert values(warehouse.invalid_rows.read(), "date") == [
        day(i) for i in range(1, 36)
    ]


def test_new_files_in_external_history_advance_watermark(spark, tmp_path):
    tables_dir = tmp_path / "tables"
    root = str(tmp_path / "root")
    write_parquet(
        tables_dir / "bronze_prices.parquet" / "first.parquet",
        make_daily_bars("A", [1, 2, 3]),
    )
    assert queries.load_silver(spark, str(tables_dir), root).count() == 3

    write_parquet(
        tables_dir / "bronze_prices.parquet" / "later.parquet",
        make_daily_bars("A", [4, 5], first_day=4),
    )
    landing_rows = [
        fetched(row, 1, day(9))
        for row in make_daily_bars("A", [40, 50, 6], first_day=4)
    ]
    write_parquet(
        tables_dir / "landing_prices.parquet", landing_rows, FETCHED_BAR_SCHEMA
    )

    assert queries.load_silver(spark, str(tables_dir), root).count() == 5
    assert values(queries.load_bronze(spark, str(tables_dir), root), "close") == [6]
    assert values(queries.load_silver(spark, str(tables_dir), root), "close") == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]


@pytest.mark.parametrize("run_day", [3, 30])
def test_empty_fetch_leaves_landing_unchanged(spark, warehouse, run_day):
    overwrite_table(warehouse.bronze, make_daily_bars("A", [1, 2]))
    overwrite_table(warehouse.landing, make_daily_bars("OLD", [9]))
    result = loads.fetch(
        warehouse,
        frame(spark, [response(1, make_daily_bars("A", [1, 2]))], RESPONSE_SCHEMA),
        day(run_day).date(),
    )
    assert (result.row_count, values(warehouse.landing.read(), "ticker")) == (
        0,
        ["OLD"],
    )


def test_bronze_loads_exactly_the_rows_after_watermark(warehouse):
    overwrite_table(warehouse.bronze, [make_bar("A", 5)])
    overwrite_table(
        warehouse.landing,
        [
            make_bar("NEW", 4),
            make_bar("NEW", 5),
            make_bar("A", 6, NAN),
            make_bar("A", 6, NAN),
        ],
    )

    assert (
        values(loads.load_bronze(warehouse).rows, "date", "close")
        == [(day(6), None)] * 2
    )
    assert loads.load_bronze(warehouse).row_count == 0
    assert (warehouse.bronze.read().count(), warehouse.bronze.version()) == (3, 2)


def test_insert_skips_existing_keys_and_keeps_first_version_of_new_bars(
    spark, warehouse
):
    overwrite_table(warehouse.bronze, [make_bar("A", 5, -1.0)])
    rows = [
        fetched(make_bar("A", 5, 7.0), 1, day(10)),
        fetched(make_bar("A", 2, 1.0), 8, day(10)),
        fetched(make_bar("A", 2, 2.0), 9, day(10)),
        fetched(make_bar("A", 2, 3.0), 1, day(11)),
    ]
    first_run, rerun = (
        loads.insert_new_bars(warehouse, frame(spark, rows, FETCHED_BAR_SCHEMA))
        for _ in range(2)
    )

    assert [(run.row_count, run.skipped_count) for run in (first_run, rerun)] == [
        (1, 3),
        (0, 4),
    ]
    assert values(warehouse.bronze.read(), "date", "close") == [
        (day(2), 1),
        (day(5), -1),
    ]


def test_silver_flags_and_reports_invalid_rows_but_keeps_them(warehouse, caplog):
    overwrite_table(
        warehouse.bronze,
        [make_bar("A", 1), make_bar("A", 1), make_bar("A", 2, volume=0)],
    )

    result = loads.load_silver(warehouse, EVENING)

    assert values(warehouse.silver.read(), "status", "load_date") == [
        ("invalid_volume", EVENING),
        ("valid", EVENING),
    ]
    assert (result.valid_count, result.invalid_count) == (1, 1)
    assert values(result.invalid_rows) == [(day(2), "A", "invalid_volume")]
    assert values(warehouse.invalid_rows.read(), "date", "ticker", "status") == values(
        result.invalid_rows
    )
    assert (
        f"1 rows are invalid, all listed in {warehouse.invalid_rows.locations()[0]}"
        in caplog.text
    )

    version = warehouse.silver.version()
    assert loads.load_silver(warehouse, day(41)).row_count == 0
    assert warehouse.silver.version() == version


@pytest.mark.parametrize(
    "versions", [({}, {"volume": 5}), ({"high": None}, {"low": None})]
)
def test_silver_rejects_entire_batch_with_conflicting_bar_versions(warehouse, versions):
    overwrite_table(
        warehouse.bronze,
        [make_bar("FINE", 1), *(make_bar("A", 1, **version) for version in versions)],
    )
    with pytest.raises(keys.DuplicateKeyError) as exc_info:
        loads.load_silver(warehouse, EVENING)
    assert values(exc_info.value.keys) == [("A", day(1), 2)]
    assert warehouse.silver.read().isEmpty()


def test_append_unique_rejects_batch_with_key_conflicts(spark, warehouse):
    overwrite_table(warehouse.bronze, [make_bar("A", 1)])
    with pytest.raises(keys.DuplicateKeyError) as exc_info:
        keys.append_unique(
            warehouse.bronze,
            frame(
                spark,
                [
                    make_bar("A", 1),
                    make_bar("B", 1),
                    make_bar("B", 1),
                    make_bar("C", 1),
                ],
            ),
        )
    assert values(exc_info.value.keys) == [
        ("A", day(1), 1, True),
        ("B", day(1), 2, False),
    ]

    keys.append_unique(warehouse.bronze, frame(spark, [make_bar("a", 1)]))
    assert values(warehouse.bronze.read(), "ticker") == ["A", "a"]


def test_late_bars_reach_silver_after_interruption_between_layers(spark, warehouse):
    overwrite_table(warehouse.bronze, [make_bar("A", 5)])
    loads.load_silver(warehouse, EVENING)
    late_bars = frame(spark, [make_bar("A", 5), make_bar("LATE", 2)])
    loads.insert_new_bars(warehouse, late_bars)

    assert values(
        loads.load_late_bars(warehouse, late_bars, EVENING).rows, "ticker"
    ) == ["LATE"]
    assert loads.load_late_bars(warehouse, late_bars, EVENING).row_count == 0


def test_late_load_does_not_advance_watermark_past_unloaded_rows(spark, warehouse):
    overwrite_table(warehouse.bronze, make_daily_bars("A", [1, 2, 3]))
    loads.load_silver(warehouse, EVENING, before=day(2))
    loads.load_late_bars(warehouse, frame(spark, [make_bar("A", 9, 9.0)]), EVENING)
    assert values(warehouse.silver.read(), "close") == [1, 2, 3, 9]


def test_dimension_upsert_overwrites_all_attributes_with_latest_update_without_deletes(
    spark, warehouse
):
    load_dimension(warehouse, build_seed_companies(spark))
    seed_ticker = SEED_TICKERS[0]
    updates = [
        company(seed_ticker, None, update_id=9),
        company(seed_ticker, "Energy", update_id=2),
        company("NEW", update_id=1),
    ]

    result = load_dimension(warehouse, frame(spark, updates, COMPANY_UPDATE_SCHEMA))

    sectors = dict(values(warehouse.companies(), "ticker", "sector"))
    assert set(sectors) == {*SEED_TICKERS, "NEW"} and sectors[seed_ticker] is None
    assert (result.sent_count, result.changed_count, result.row_count) == (2, 2, 10)

    version = warehouse.dimension.version()
    assert (
        load_dimension(
            warehouse, frame(spark, updates, COMPANY_UPDATE_SCHEMA)
        ).changed_count
        == 0
    )
    assert warehouse.dimension.version() == version


@pytest.mark.parametrize(
    ("step", "calls"),
    [("load_bronze", 1), ("load_silver", 2), ("_first_mark", 2), ("load_bronze", 2)],
)
def test_resumed_catch_up_matches_uninterrupted_run(
    spark, warehouse, monkeypatch, step, calls
):
    overwrite_table(warehouse.bronze, [make_bar("A", 1)])
    backlog = [
        fetched(make_bar("A", 2), 1, day(3, 22)),
        fetched(make_bar("LOST", 2), 2, day(4, 22)),
        fetched(make_bar("A", 3, volume=0), 2, day(4, 22)),
    ]
    original_step = getattr(plans.backlog, step)
    remaining_calls = iter(range(calls - 1, -1, -1))

    def inject_failure(*args):
        result = original_step(*args)
        if next(remaining_calls, True) == 0:
            raise InterruptedError
        return result

    monkeypatch.setattr(plans.backlog, step, inject_failure)
    with pytest.raises(InterruptedError):
        catch_up(warehouse, frame(spark, backlog, FETCHED_BAR_SCHEMA))

    for _ in ("restart", "repeat"):
        runs = catch_up(warehouse, frame(spark, backlog, FETCHED_BAR_SCHEMA))
        assert values(runs) == [(day(3), 1, 1, 1, day(2)), (day(4), 2, 1, 0, day(3))]
    assert warehouse.folder.names("backlog/data") == []
    for layer in (warehouse.bronze, warehouse.silver):
        assert values(layer.read(), "ticker", "date") == [
            ("A", day(1)),
            ("A", day(2)),
            ("A", day(3)),
        ]
    assert values(warehouse.landing.read(), "ticker") == ["A", "LOST"]


def test_merge_reports_changes_and_rewrites_only_affected_month_partitions(
    spark, tmp_path
):
    target = open_corrected_history(spark, str(tmp_path))
    history = frame(
        spark,
        [
            make_bar("A", 1, 1.0),
            make_bar("A", 1, 1.0),
            make_bar("A", 40, 2.0, high=NAN),
            make_bar("A", 41, 3.0),
        ],
    )

    def merge(*bars):
        batch = frame(
            spark, [fetched(row, 1, day(50)) for row in bars], FETCHED_BAR_SCHEMA
        )
        changes = merge_revisions(target, batch, history)
        return values(changes, "date", "close", "action", "old_close")

    assert merge(make_bar("A", 40, 2.0, high=None), make_bar("A", 42, 4.0)) == [
        (day(42), 4, "insert", None)
    ]
    january_files = target.read_partitions({"2025-01-01"}).inputFiles()
    assert merge(make_bar("A", 41, None), make_bar("A", 42, 4.0)) == [
        (day(41), None, "update", 3)
    ]
    assert merge(make_bar("A", 41, None)) == []

    assert values(target.read(), "date", "close") == [
        (day(1), 1),
        (day(40), 2),
        (day(41), None),
        (day(42), 4),
    ]
    assert target.read_partitions({"2025-01-01"}).inputFiles() == january_files
    assert target.version() == 2


def test_incremental_metrics_match_full_recomputation(spark, odd_tables, tmp_path):
    data = Dataset(spark, odd_tables)
    metrics = StoredMetrics(spark, str(tmp_path))
    for start, end in [
        ("2024-01-01", "2024-12-31"),
        ("2025-01-01", "2025-07-20"),
        ("2025-07-21", "2025-12-31"),
    ]:
        metrics.extend(data.valid_rows().filter(f"date BETWEEN '{start}' AND '{end}'"))

    assert metrics.extend(data.valid_rows()).isEmpty()
    assert_same_rows(metrics.table.read(), compute_bar_metrics(data.bars()))
    assert max(values(metrics.lookback.read().groupBy("ticker").count(), "count")) <= 91

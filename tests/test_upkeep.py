"""Tests for silver compaction and for restating stored metrics after corrections."""

import pytest

from barlake.plans import compaction, loads, queries
from barlake.plans.restatement import GOLD_SCHEMA, RestatedMetrics
from barlake.plans.stored_metrics import compute_bar_metrics
from barlake.schemas import FETCHED_BAR_SCHEMA
from barlake.sources import table
from barlake.sources.warehouse import Warehouse
from tests.builders import NAN, make_bar, make_daily_bars, day, fetched, frame, values
from tests.comparing import assert_same_rows


def load(warehouse, *days):
    rows = [
        make_bar(f"T{ticker_index}", day_number, volume=ticker_index)
        for day_number in days
        for ticker_index in range(12)
    ]
    warehouse.bronze.append(warehouse.bronze.stage(frame(warehouse.spark, rows)))
    return loads.load_silver(warehouse, day(max(days), 22))


@pytest.mark.parametrize("buckets", [None, 3])
def test_compaction_preserves_rows_and_rewrites_only_partitions_with_new_data(
    spark, tmp_path, buckets
):
    warehouse = Warehouse(spark, str(tmp_path), buckets)
    for days in ([30, 31, 32], [33], [34]):
        load(warehouse, *days)
    warehouse.publish_tables()
    published_df = spark.newSession().table(
        warehouse.catalog_name("silver_stock_prices")
    )
    silver = warehouse.silver
    rows_before = values(published_df.drop("part"))

    assert compaction.compact(silver) == ["2025-01-01", "2025-02-01"]
    assert values(silver.read()) == values(published_df.drop("part")) == rows_before
    assert (
        values(compaction.summarize_files_by_month(silver.read()), "files")
        == [buckets or 1] * 2
    )
    assert published_df.where("ticker = 'T7'").count() == 5

    version = silver.version()
    january_location = silver.locations()[0]
    assert compaction.compact(silver) == [] and (silver.version(), silver.mark()) == (
        version,
        day(34),
    )
    assert load(warehouse, 35).row_count == 12
    assert (
        compaction.compact(silver) == ["2025-02-01"]
        and january_location in silver.locations()
    )


def test_compaction_aborts_on_data_mismatch(warehouse, monkeypatch):
    load(warehouse, 1, 2)
    original_write = table._write
    locations = warehouse.silver.locations()
    monkeypatch.setattr(
        table,
        "_write",
        lambda df, *args: original_write(df.replace(7, 8, "volume"), *args),
    )
    with pytest.raises(compaction.CompactionMismatchError):
        compaction.compact(warehouse.silver)
    assert (
        warehouse.silver.locations() == locations
        and not warehouse.silver.unused_folders()
    )


def test_compaction_job_reports_every_silver_month(spark, odd_tables, tmp_path):
    report_df = queries.compact_silver(spark, odd_tables, str(tmp_path))
    keys_pdf = (
        Warehouse(spark, str(tmp_path))
        .bronze.read()
        .select("ticker", "date")
        .distinct()
        .toPandas()
    )
    by_month = keys_pdf.groupby(keys_pdf["date"].dt.to_period("M").dt.to_timestamp())
    expected = [
        (month, len(group), group["ticker"].nunique(), group["date"].max(), 1)
        for month, group in by_month
    ]
    assert (
        values(
            report_df, "month", "row_count", "ticker_count", "last_date", "files_after"
        )
        == expected
    )
    assert max(values(report_df, "files_before")) > 1


def test_corrections_propagate_after_interruption_between_silver_and_gold_writes(
    spark, tmp_path
):
    history_df = frame(
        spark,
        make_daily_bars("A", [10, 20, 30])
        + [make_bar("B", 1, volume=0), make_bar("B", 2)]
        + make_daily_bars("SAME", [5, 6]),
    )
    versions = [
        fetched(make_bar("A", 2, 25.0), 9, day(5)),
        fetched(make_bar("A", 2, -1.0), 1, day(6)),
        fetched(make_bar("B", 1, 5.0), 1, day(6)),
        fetched(make_bar("SAME", 2, 6.0, volume=7), 1, day(6)),
    ]
    corrections_df = frame(spark, versions, FETCHED_BAR_SCHEMA)

    def merge_corrections():
        metrics = RestatedMetrics(spark, str(tmp_path)).start_from(history_df, day(4))
        metrics.merge(corrections_df, day(7))
        return metrics

    merge_corrections()
    metrics = merge_corrections()
    assert values(metrics.restate()) == [
        ("A", day(2), "delete", None, None, None, None),
        ("A", day(3), "update", 200, 20, 200, 0),
        ("B", day(1), "insert", None, 5, 0, 0),
        ("B", day(2), "update", 100, 7.5, 100, 0),
    ]
    assert values(
        metrics.silver.read().where("status != 'valid'"), "ticker", "status"
    ) == [("A", "invalid_price")]
    assert_same_rows(
        metrics.gold.read(),
        compute_bar_metrics(metrics.silver.read().where("status = 'valid'")).to(
            GOLD_SCHEMA
        ),
    )

    versions_before = metrics.silver.version(), metrics.gold.version()
    assert (
        merge_corrections().restate().isEmpty()
        and (metrics.silver.version(), metrics.gold.version()) == versions_before
    )


def restated(metrics, *bars):
    metrics.merge(
        frame(
            metrics.silver.spark,
            [fetched(row, 1, day(500)) for row in bars],
            FETCHED_BAR_SCHEMA,
        ),
        day(500),
    )
    return values(metrics.restate(), "ticker", "date", "action")


def test_each_ticker_is_restated_from_its_earliest_correction(spark, tmp_path):
    rows = [
        make_bar(ticker, day_number)
        for ticker in ("OLD", "NEW")
        for day_number in (1, 40, 400)
    ] + [make_bar("BAD", 1, volume=0)]
    metrics = RestatedMetrics(spark, str(tmp_path)).start_from(
        frame(spark, rows), day(401)
    )

    assert restated(
        metrics, make_bar("NEW", 400, 11.0), make_bar("BAD", 1), make_bar("OLD", 1)
    ) == [
        ("BAD", day(1), "insert"),
        ("NEW", day(400), "update"),
    ]
    assert restated(
        metrics,
        make_bar("NEW", 400),
        make_bar("BAD", 1, None),
        make_bar("OLD", 20, 12.0),
    ) == [
        ("BAD", day(1), "delete"),
        ("NEW", day(400), "update"),
        ("OLD", day(20), "insert"),
        ("OLD", day(40), "update"),
        ("OLD", day(400), "update"),
    ]
    assert_same_rows(
        metrics.gold.read(),
        compute_bar_metrics(metrics.silver.read().where("status = 'valid'")).to(
            GOLD_SCHEMA
        ),
    )


def test_restatement_handles_duplicates_missing_values_and_null_keys(spark, tmp_path):
    # The bars with a null ticker or date are synthetic edge cases. A null key never matches a stored row.
    rows = [
        make_bar("", 1, high=NAN),
        make_bar(None, 1),
        make_bar("A", None),
        make_bar("A", 1),
        make_bar("B", 1),
    ] * 2
    metrics = RestatedMetrics(spark, str(tmp_path)).start_from(
        frame(spark, rows), day(4)
    )

    assert (
        restated(metrics) == restated(metrics, make_bar("", 1, high=None)) == []
        and metrics.silver.version() == 1
    )
    assert restated(
        metrics,
        *[
            make_bar("", 1, 5.0),
            make_bar(None, 1, 5.0),
            make_bar("A", 2),
            make_bar("B", None, 5.0),
        ]
        * 2,
    ) == [
        ("", day(1), "update"),
        ("A", None, "delete"),
        ("A", None, "insert"),
        ("A", day(2), "insert"),
        ("B", None, "insert"),
        ("B", day(1), "update"),
    ]

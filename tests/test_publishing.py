"""Tests for published catalog tables and views, read from a separate Spark session."""

import pytest

from barlake.defaults import AS_OF
from barlake.gold import queries as gold
from barlake.gold.statements import PAIR_VIEWS
from barlake.plans import loads, queries, views
from barlake.sources.dataset import Dataset
from barlake.sources.warehouse import Warehouse
from tests.builders import make_bar, day, frame, values


@pytest.fixture(scope="module")
def reader(spark, odd_tables, tmp_path_factory):
    dataset = Dataset(spark, odd_tables)
    warehouse = Warehouse(
        spark, str(tmp_path_factory.mktemp("published")), database="markets"
    )
    loads.load_silver(
        warehouse.start_from(dataset.path("bronze_prices"), dataset.path("dim_ticker")),
        day(300),
    )
    views.publish_views(warehouse, AS_OF, full_matrix=True)
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    session.catalog.setCurrentDatabase("markets")
    return session


@pytest.mark.parametrize("view", PAIR_VIEWS)
def test_pair_lookup_pushes_down_ticker_filters(reader, capsys, view):
    pair_predicate = "ticker_a = 'TWIN' AND ticker_b = 'HALVES' OR ticker_a = 'HALVES' AND ticker_b = 'TWIN'"
    reader.sql(f"SELECT * FROM {view} WHERE {pair_predicate}").explain()
    join_scans = [
        line for line in capsys.readouterr().out.splitlines() if "FileScan" in line
    ][:2]
    pushed_filters = [scan.partition("PushedFilters")[2] for scan in join_scans]
    assert len(pushed_filters) == 2 and all(
        "TWIN" in filters and "HALVES" in filters for filters in pushed_filters
    )


def test_bronze_table_exposes_single_file_history(spark, odd_tables, reader):
    assert (
        reader.table("bronze_stock_prices").count()
        == Dataset(spark, odd_tables).history().count()
    )


def test_reopened_warehouse_keeps_catalog_in_sync(spark, tmp_path):
    Warehouse(spark, str(tmp_path), database="remembered").publish_tables()
    other_session = spark.newSession()
    landing = Warehouse(spark, str(tmp_path)).landing
    assert other_session.table("remembered.landing_stock_prices").isEmpty()
    for ticker in ("OLD", "NEW"):
        landing.replace(landing.stage(frame(spark, [make_bar(ticker, 1)])))
        assert values(
            other_session.table("remembered.landing_stock_prices"), "ticker"
        ) == [ticker]


def test_publish_does_not_overwrite_tables_of_another_warehouse(
    spark, reader, tmp_path
):
    with pytest.raises(ValueError, match="does not belong"):
        Warehouse(spark, str(tmp_path), database="markets").publish_tables()
    assert not reader.table("silver_stock_prices").isEmpty()


def test_publish_shared_warehouse_is_idempotent(spark, odd_tables, tmp_path):
    first_df, second_df = (
        queries.publish_shared_warehouse(spark, odd_tables, str(tmp_path), "twice")
        for _ in range(2)
    )
    assert values(second_df, "object_name", "rows_before") == values(
        first_df, "object_name", "rows_after"
    )
    assert values(second_df.drop("rows_before")) == values(first_df.drop("rows_before"))
    tables_df = spark.sql("SHOW TABLES IN twice").filter("NOT isTemporary")
    assert values(tables_df, "tableName") == values(first_df, "object_name")

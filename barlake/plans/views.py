"""Publish the gold views to the catalog so that any session sharing it can query them by name."""

import logging
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, when

from barlake.gold.statements import FULL_MATRIX_VIEW, PAIR_VIEWS, build_view_statements
from barlake.sources.catalog import PARTITION_COLUMN
from barlake.sources.warehouse import TABLE_NAMES, Warehouse

log = logging.getLogger(__name__)


def publish_views(
    warehouse: Warehouse, as_of: date | None = None, full_matrix: bool = False
) -> list[str]:
    """Publish the layer tables and gold views to the warehouse database and return the view names.

    If one view fails, all views are rolled back. They are not materialized, so each query sees the current silver
    and dimension tables. Without `as_of`, periods end on the query date. `full_matrix` adds `gold_correlation_full`
    for matrix displays.
    """
    warehouse.publish_tables()
    silver, companies = (
        warehouse.catalog_name(TABLE_NAMES[layer]) for layer in ("silver", "dimension")
    )
    views = build_view_statements(silver, companies, as_of)
    if not full_matrix:
        del views[FULL_MATRIX_VIEW]
    replace_views(
        warehouse.spark,
        {warehouse.catalog_name(name): statement for name, statement in views.items()},
    )
    log.info(
        "gold: published %d views in the database %s", len(views), warehouse.database
    )
    return list(views)


def replace_views(spark: SparkSession, statements: Mapping[str, str]) -> None:
    """Create or replace a view for each entry in `statements`, rolling all of them back if one fails."""
    rollback_statements: dict[str, str] = {}

    def replace_view(name: str) -> None:
        if spark.catalog.tableExists(name):
            previous_ddl = spark.sql(f"SHOW CREATE TABLE {name}").first()[0]
            rollback_sql = previous_ddl.replace(
                "CREATE VIEW", "CREATE OR REPLACE VIEW", 1
            )
        else:
            rollback_sql = f"DROP VIEW {name}"
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {statements[name]}")
        rollback_statements[name] = rollback_sql

    try:
        # Creating a view only requires query analysis, which can run concurrently across threads.
        with ThreadPoolExecutor(4) as pool:
            list(pool.map(replace_view, statements))
    except BaseException:
        for rollback_sql in rollback_statements.values():
            spark.sql(rollback_sql)
        raise


def inspect_catalog(
    spark: SparkSession, database: str, names: Iterable[str]
) -> DataFrame:
    """Look up each catalog object by name and return its kind, columns, row count and latest date.

    The pairwise views are too large to count in a health check, so their `row_count` is null.
    """

    def summarize_object(name: str) -> DataFrame:
        df = spark.table(f"{database}.{name}").drop(PARTITION_COLUMN)
        is_view = spark.catalog.getTable(f"{database}.{name}").tableType == "VIEW"
        return (df.limit(0) if name in PAIR_VIEWS else df).agg(
            lit(name).alias("object_name"),
            lit("view" if is_view else "table").alias("kind"),
            lit(",".join(df.columns)).alias("column_names"),
            when(lit(name not in PAIR_VIEWS), count("*")).alias("row_count"),
            (
                F.max("date")
                if "date" in df.columns
                else lit(None).cast("timestamp_ntz")
            ).alias("latest_date"),
        )

    return reduce(DataFrame.union, map(summarize_object, names))


def count_view_rows(warehouse: Warehouse, views: Iterable[str]) -> DataFrame:
    """Return `view_name` and `row_count` for the published `views`, as reported by `inspect_catalog`."""
    return inspect_catalog(warehouse.spark, warehouse.database, views).selectExpr(
        "object_name AS view_name", "row_count"
    )

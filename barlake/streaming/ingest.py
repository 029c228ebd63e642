"""Streaming ingestion for silver, its data quality counts and the company dimension."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, to_date, year

from barlake.functions.dates import truncate_to_day, truncate_to_month
from barlake.functions.quality import with_status
from barlake.operators.versions import get_latest_records
from barlake.schemas import BAR_SCHEMA, BAR_KEY, COMPANY_SCHEMA, FETCH_ORDER
from barlake.sources.keyed_table import KeyedTable
from barlake.sources.table import PartitionedTable
from barlake.streaming.live_table import (
    LiveTable,
    keep_first,
    ticker_bucket,
    create_upsert_table,
)
from barlake.streaming.repeats import deduplicate_stream


def silver(landing_df: DataFrame, folder: str) -> LiveTable:
    """Add a validation status and deduplicate bars, keeping the earliest fetched version even if it arrives last.

    The fetch order is stored in the target table, so the stream is stateless.
    """
    validated_df = with_status(landing_df).select(
        *BAR_SCHEMA.names, *FETCH_ORDER, "status"
    )
    table = PartitionedTable(
        landing_df.sparkSession,
        f"{folder}/table",
        validated_df.schema,
        to_date(truncate_to_month("date")),
    )
    merge_batch = partial(keep_first, table, key=BAR_KEY, order=FETCH_ORDER)
    return LiveTable(
        folder, validated_df, table, merge_batch, shown=lambda df: df.drop("fetched_at")
    )


def quality_counts(landing_df: DataFrame, folder: str) -> LiveTable:
    """Count incoming rows by run day and status. Each bar is counted once per fetch."""
    deduped_df = deduplicate_stream(
        with_status(landing_df).select(*BAR_KEY, *FETCH_ORDER, "status"),
        ["fetch_id", *BAR_KEY],
    )
    counts_df = deduped_df.groupBy(
        truncate_to_day("fetched_at").alias("run_day"), "status"
    ).agg(count("*").alias("row_count"))
    return create_upsert_table(
        counts_df, folder, year("run_day"), ["run_day", "status"]
    )


def dimension(updates_df: DataFrame, companies_df: DataFrame, folder: str) -> LiveTable:
    """Seed the dimension from `companies_df`, then upsert the row with the highest `update_id` for each ticker."""
    changes_df = updates_df.select(
        *COMPANY_SCHEMA.names, col("update_id").alias("last_update_id")
    )
    key, order = ["ticker"], ["last_update_id"]
    table = KeyedTable(
        updates_df.sparkSession,
        f"{folder}/table",
        changes_df.schema,
        ticker_bucket(),
        key,
        order,
    )
    if not table.version():
        table.upsert(
            companies_df.withColumn("last_update_id", lit(None).cast("bigint"))
        )
    return LiveTable(
        folder,
        changes_df,
        table,
        lambda batch: table.upsert(get_latest_records(batch, key, order)),
    )

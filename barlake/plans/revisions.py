"""Maintain a corrected copy of the history, with the late-arriving and revised bars that append-only bronze skips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct, when

from barlake.functions.dates import truncate_to_month
from barlake.functions.quality import nan_to_null
from barlake.operators.versions import get_latest_records
from barlake.schemas import (
    BAR_SCHEMA,
    BAR_KEY,
    OHLCV_COLUMNS,
    DOUBLE,
    FETCH_ORDER,
    LONG,
    TEXT,
    struct_of,
)
from barlake.sources.table import PartitionedTable

# Records the last merge that changed each bar; `version` is the table version that merge committed.
REVISION_SCHEMA = struct_of(version=LONG, action=TEXT, old_close=DOUBLE)
CORRECTED_BAR_SCHEMA = struct_of(BAR_SCHEMA, revision=REVISION_SCHEMA)


def open_corrected_history(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the corrected history table at `path`, which has one row per ticker and date."""
    return PartitionedTable(
        spark, path, CORRECTED_BAR_SCHEMA, truncate_to_month("date").cast("date")
    )


def merge_revisions(
    target: PartitionedTable, fetched: DataFrame, history: DataFrame
) -> DataFrame:
    """Atomically merge the latest `fetched` version of each bar into `target` and return the changed rows.

    An empty target is initialized from the deduplicated `history`. Later merges read and rewrite only the monthly
    partitions present in `fetched`, and leave the table unchanged if no bar differs.
    """
    version = target.version() + 1
    is_changed = col("revision.version") == version
    if target.partitions():
        months = target.partitions_of(fetched)
        target.replace_partitions(
            months,
            _merged(target.read_partitions(months), fetched, version),
            is_changed,
        )
    else:
        initial_bars = (
            nan_to_null(history)
            .dropDuplicates(list(BAR_KEY))
            .withColumn("revision", lit(None).cast(REVISION_SCHEMA))
        )
        target.replace_partitions((), _merged(initial_bars, fetched, version))
        months = target.partitions()
    return (
        target.read_partitions(months)
        .filter(is_changed)
        .select(*BAR_SCHEMA.names, "revision.action", "revision.old_close")
    )


def _merged(existing: DataFrame, fetched: DataFrame, version: int) -> DataFrame:
    """Return `existing` with the latest fetched version of each new or changed bar upserted."""
    ohlcv = struct(*OHLCV_COLUMNS)
    incoming = get_latest_records(nan_to_null(fetched), BAR_KEY, FETCH_ORDER).select(
        *BAR_KEY, ohlcv.alias("new")
    )
    joined = existing.select(*BAR_KEY, ohlcv.alias("old"), "revision").join(
        incoming, list(BAR_KEY), "full"
    )
    revision = struct(
        lit(version).cast(LONG).alias("version"),
        when(isnull("old"), "insert").otherwise("update").alias("action"),
        col("old.close").alias("old_close"),
    )
    is_changed = expr("new IS NOT NULL AND new IS DISTINCT FROM old")
    return joined.withColumn("current", coalesce("new", "old")).select(
        *BAR_KEY,
        "current.*",
        when(is_changed, revision).otherwise(col("revision")).alias("revision")
    )

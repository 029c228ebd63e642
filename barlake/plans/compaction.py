"""Compact the small files written by daily loads into a few files per calendar month."""

import logging
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    create_map,
    expr,
    input_file_name,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from barlake.functions.dates import truncate_to_month
from barlake.functions.quality import is_valid
from barlake.schemas import BAR_KEY
from barlake.sources.table import Table

log = logging.getLogger(__name__)

# Roughly 150 MB of bars.
ROWS_PER_FILE = 5_000_000


class CompactionMismatchError(RuntimeError):
    """The compacted rows did not match the original rows. The table is left unchanged."""


def compact(table: Table, rows_per_file: int = ROWS_PER_FILE) -> list[str]:
    """Atomically rewrite each month that has new data into its own partition, and return those months.

    Writes one file per `rows_per_file` rows of a month, or one per bucket if the table is bucketed. Months with no
    new data since their last compaction are neither read nor rewritten. The rows and the high-water mark are
    preserved: the new files replace the old only if each month's row count and checksum match. The old files are
    retained for in-flight readers and are listed by `unused_folders`.
    """
    partition_locations = table.locations_by_partition()
    uncompacted_locations = partition_locations.pop(None, [])
    if not uncompacted_locations:
        return []
    months = sorted(
        row[0]
        for row in _read(table, uncompacted_locations)
        .select(_month_key())
        .distinct()
        .collect()
    )
    source_locations = uncompacted_locations + [
        location for month in months for location in partition_locations.get(month, [])
    ]
    source_df = _read(table, source_locations)
    expected_checksums = _compute_monthly_checksums(source_df)

    def verify_checksums(written_df: DataFrame) -> dict[str, datetime]:
        if _compute_monthly_checksums(written_df) != expected_checksums:
            raise CompactionMismatchError(
                f"compacting {table.path} would have changed its rows"
            )
        return {
            month: last_date for month, (_, _, last_date) in expected_checksums.items()
        }

    file_counts = {
        month: table.buckets() or -(-count // rows_per_file)
        for month, (count, _, _) in expected_checksums.items()
    }
    file_count_map = create_map(
        *(lit(item) for pair in file_counts.items() for item in pair)
    ).cast("map<string, int>")
    repartitioned_df = source_df.withColumn("part", _month_key()).repartition(
        "part", pmod(F.hash("ticker"), file_count_map[col("part")])
    )
    table.regroup(
        source_locations,
        repartitioned_df.sortWithinPartitions("part", *BAR_KEY),
        verify_checksums,
    )
    log.info(
        "compaction: %d folders became %d, one for each month",
        len(source_locations),
        len(months),
    )
    return months


def summarize_files_by_month(silver: DataFrame) -> DataFrame:
    """Return row statistics and the number of `files` per `month`. `silver` must be read directly from its files."""
    grouped = silver.withColumn("file", input_file_name()).groupBy(
        truncate_to_month("date").alias("month"), "file", "ticker"
    )
    partial_stats = grouped.agg(
        expr("count(*) bars"),
        count_if(is_valid()).alias("valid"),
        expr("max(date) date"),
    )
    return partial_stats.groupBy("month").agg(
        F.sum("bars").alias("row_count"),
        F.sum("valid").alias("valid_rows"),
        count_distinct("ticker").alias("ticker_count"),
        F.max("date").alias("last_date"),
        count_distinct("file").alias("files"),
    )


def _month_key() -> Column:
    return truncate_to_month("date").cast("date").cast("string")


def _read(table: Table, locations: Collection[str]) -> DataFrame:
    return table.spark.read.schema(table.schema).parquet(*locations)


def _compute_monthly_checksums(df: DataFrame) -> dict[str, tuple]:
    """Return each month's row count, checksum and last date. `xxhash64` skips nulls, so null flags are hashed too."""
    checksum = F.sum(
        xxhash64(*df.columns, *map(isnull, df.columns)).cast("decimal(20, 0)")
    )
    monthly_stats = df.groupBy(_month_key()).agg(F.count("*"), checksum, F.max("date"))
    return {month: tuple(stats) for month, *stats in monthly_stats.collect()}

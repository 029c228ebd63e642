"""Write a stream to a stored table with `foreachBatch`.

Spark replays any micro-batch it has not recorded as complete. Every sink here is idempotent, so a restart
neither loses nor duplicates rows.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, pmod, struct, xxhash64
from pyspark.sql.streaming import StreamingQuery

from barlake.operators.versions import get_earliest_records, upsert_rows
from barlake.session import changed_settings
from barlake.sources.keyed_table import KeyedTable
from barlake.sources.table import PartitionedTable

# Defaults that the session can override. Without a watermark state is unbounded, so keep it on disk, not on the heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Stateful streams disable adaptive execution. The sinks' batch jobs need it to handle skew and size output files.
SINK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

TICKER_BUCKETS = 16


@dataclass(frozen=True)
class LiveTable:
    """A streaming job and its target table. `apply` writes each micro-batch; `shown` transforms the table on read.

    `folder` holds the table and the checkpoint. Recreating the job with the same folder resumes it.
    """

    folder: str
    stream: DataFrame
    table: PartitionedTable
    apply: Callable[[DataFrame], object]
    shown: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the streaming query with an optional trigger, such as `processingTime="1 minute"`."""
        writer = self.stream.writeStream.outputMode("update").option(
            "checkpointLocation", f"{self.folder}/position"
        )
        writer = writer.foreachBatch(lambda batch, _: self._apply_adaptively(batch))
        spark = self.stream.sparkSession
        # The query copies the session config on start, so the original settings can be restored immediately.
        with changed_settings(
            spark,
            {
                key: spark.conf.get(key, value)
                for key, value in STATE_STORE_CONF.items()
            },
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        return self.shown(self.table.read())

    def _apply_adaptively(self, batch: DataFrame) -> None:
        with changed_settings(batch.sparkSession, SINK_CONF):
            self.apply(batch)


def create_upsert_table(
    agg_df: DataFrame, folder: str, partition: Column, key: Sequence[str]
) -> LiveTable:
    """Create a job that upserts a streaming aggregation into a table by `key`. Each batch writes only changed rows."""
    table = KeyedTable(
        agg_df.sparkSession, f"{folder}/table", agg_df.schema, partition, key
    )
    return LiveTable(folder, agg_df, table, table.upsert)


def keep_first(
    table: PartitionedTable, batch: DataFrame, key: Sequence[str], order: Sequence[str]
) -> None:
    """Atomically merge `batch` into `table`, keeping the earliest row by `order` for each `key`.

    New keys are appended. A partition is rewritten only if one of its rows is superseded by an
    earlier one, or if it has accumulated enough small folders to need compaction.
    """
    earliest_df = get_earliest_records(batch, key, order)
    if not table.partitions():
        table.replace_partitions((), earliest_df)
        return
    with cached(earliest_df) as incoming_df:
        existing_df = table.read_partitions(table.partitions_of(incoming_df)).join(
            incoming_df, list(key), "left_semi"
        )
        existing_order_df = existing_df.select(*key, struct(*order).alias("rival"))
        is_new_or_earlier = isnull("rival") | (struct(*order) < col("rival"))
        with cached(
            incoming_df.join(existing_order_df, list(key), "left").filter(
                is_new_or_earlier
            )
        ) as upserts_df:
            to_rewrite = (
                table.partitions_of(upserts_df.filter("rival IS NOT NULL"))
                | table.crowded_partitions()
            )
            table.replace_partitions(
                to_rewrite,
                upsert_rows(
                    table.read_partitions(to_rewrite), upserts_df.drop("rival"), key
                ),
            )


def ticker_bucket() -> Column:
    """Return the hash partition expression for tables with one row per ticker."""
    return pmod(xxhash64("ticker"), lit(TICKER_BUCKETS))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` while a batch is processed and unpersist on exit."""
    # Rebalancing drops the streaming aggregation's sort order, which prevents Spark 4.1 from caching a batch.
    cached_df = rows.hint("rebalance").persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()

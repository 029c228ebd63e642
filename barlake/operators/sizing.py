"""Shuffle partition sizing for packed rows.

Spark sizes post-shuffle tasks by compressed bytes and caps their number at the shuffle partition count.
Packed bars grow many times larger once unpacked and sorted, so the task count is derived from the input size instead.
"""

from contextlib import AbstractContextManager, nullcontext
from math import ceil

from pyspark.sql import DataFrame

from barlake.session import changed_settings

# Target input file bytes per task, roughly half a million bars.
STORED_BYTES_PER_TASK = 8 << 20

_UNKNOWN_SIZE = 2**63 - 1

_PARTITIONS = "spark.sql.shuffle.partitions"
_MERGING = "spark.sql.adaptive.coalescePartitions.enabled"


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count from Spark's size statistics for the input files of `df`. Other sources are ignored."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = map(leaves.apply, range(leaves.size()))
    sizes = (
        int(source.stats().sizeInBytes())
        for source in sources
        if source.nodeName() == "LogicalRelation"
    )
    return ceil(
        sum(size for size in sizes if size < _UNKNOWN_SIZE) / STORED_BYTES_PER_TASK
    )


def needs_more_partitions(df: DataFrame, num_tasks: int) -> bool:
    """Return whether the current session settings might shuffle `df` into fewer than `num_tasks` partitions."""
    spark = df.sparkSession
    coalesce_enabled = spark.conf.get(_MERGING).lower() != "false"
    return num_tasks > _get_shuffle_partitions(df) or (
        coalesce_enabled and num_tasks > spark.sparkContext.defaultParallelism
    )


def scale_shuffle_partitions(
    df: DataFrame, buckets: int | None = None
) -> AbstractContextManager[None]:
    """Return a context manager that sizes shuffles for `df`, so a job built and run in it needs no extra repartition.

    Only session settings can size the shuffle inside an aggregation; repartitioning first would shuffle every duplicate
    of a hot key. Partitions are half the usual size, since each task holds its rows both packed and unpacked. The
    partition count is a multiple of the job's output `buckets`, so each task writes to only one bucket.
    """
    if not needs_more_partitions(df, num_tasks := estimate_task_count(df)):
        return nullcontext()
    num_partitions = (
        ceil(2 * num_tasks / buckets) * buckets if buckets else 2 * num_tasks
    )
    return changed_settings(
        df.sparkSession, {_PARTITIONS: str(num_partitions), _MERGING: "false"}
    )


def repartition_by_key(df: DataFrame, num_tasks: int, *key: str) -> DataFrame:
    """Repartition `df` by `key`, forcing at least `num_tasks` partitions if Spark might create fewer."""
    if not needs_more_partitions(df, num_tasks):
        return df.repartition(*key)
    # Spark skips a repartition that matches an earlier shuffle's partitioning, and AQE then coalesces those partitions.
    return df.repartition(num_tasks + (num_tasks == _get_shuffle_partitions(df)), *key)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(_PARTITIONS))

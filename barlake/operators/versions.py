"""Deduplication and upserts by key. Map-side partial aggregation keeps the shuffle small for skewed keys."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, inline, max_by, min_by, struct

from barlake.operators.sizing import (
    repartition_by_key,
    needs_more_partitions,
    estimate_task_count,
)


def deduplicate_bars(df: DataFrame, *value_columns: str) -> DataFrame:
    """Return the distinct rows of `ticker`, `date` and `value_columns`. Only exact duplicates are removed.

    `dropDuplicates` would shuffle by ticker and date, and a window over the ticker would shuffle again. Instead,
    each task pre-aggregates its rows into one set per ticker, whose size is bounded by the calendar regardless of
    the number of duplicates. This takes one shuffle and leaves the partitioning that windows and joins need. For a
    large history the sets are repartitioned, so that the number of bars each task explodes and sorts stays bounded.
    A job inside `scale_shuffle_partitions(df)` already has enough partitions and skips the second shuffle.
    """
    bars_by_ticker = df.groupBy("ticker").agg(
        collect_set(struct("date", *value_columns)).alias("bars")
    )
    if needs_more_partitions(df, task_count := estimate_task_count(df)):
        bars_by_ticker = repartition_by_key(bars_by_ticker, task_count, "ticker")
    return bars_by_ticker.select("ticker", inline("bars"))


def get_latest_records(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order` values for each `key`. Ties are assumed to be duplicates."""
    return _select_row_per_key(df, key, order, max_by)


def get_earliest_records(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest `order` values for each `key`. Ties are assumed to be duplicates."""
    return _select_row_per_key(df, key, order, min_by)


def upsert_rows(target: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return `updates` plus the `target` rows with no matching key. Key comparison is null-safe."""
    join_condition = reduce(
        and_, (col(f"stored.{name}").eqNullSafe(col(f"changes.{name}")) for name in key)
    )
    return updates.unionByName(
        target.alias("stored").join(
            updates.alias("changes"), join_condition, "left_anti"
        )
    )


def _select_row_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_struct = struct(*(name for name in df.columns if name not in key))
    aggregated = df.groupBy(*key).agg(
        agg_func(value_struct, struct(*order)).alias("chosen")
    )
    return aggregated.select(
        *(name if name in key else f"chosen.{name}" for name in df.columns)
    )

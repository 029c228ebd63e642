"""Exact ranks and medians without sorting a whole group in one task.

Values are binned into narrow log-scale buckets. Row counts per bucket give each bucket's offset, so sorting
is only needed within a bucket. There are at most 50,000 buckets; real data fills a few thousand. Only these
counts are moved to a single task, which is what Spark's warning about an unpartitioned window refers to.
"""

from collections.abc import Sequence
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    rank,
    when,
)

from barlake.functions.numeric import column
from barlake.operators.skew import broadcast_if_small

_BUCKETS_PER_DOUBLING = 256
_EXPONENT_LIMIT = 48


def with_rank(
    df: DataFrame,
    value_col: Column | str,
    output_col: str,
    *,
    by: Sequence[str] = (),
    nulls_first: bool = False,
    then_by: str | None = None,
) -> DataFrame:
    """Add the descending rank of `value_col` per `by` group. The `by` columns must be non-null and low-cardinality.

    Ties share a rank and leave gaps, unless the string column `then_by` breaks them.
    """
    order, bucket = ["_order"], _band("_order")
    if then_by:
        # Zero is the only heavily skewed value in real returns, so split its bucket by the tiebreaker's first character.
        order.append(then_by)
        bucket += when(
            col("_order") == 0, least(F.ascii(then_by), lit(128)) / 256
        ).otherwise(0)
    keyed = df.withColumn(
        "_order", coalesce(-column(value_col), lit(-inf if nulls_first else inf))
    )
    bucketed = keyed.withColumn("_band", bucket)
    all_tied = lit(not then_by) & (F.min("_order") == F.max("_order"))
    bucket_counts = bucketed.groupBy(*by, "_band").agg(
        count("*").alias("count"), all_tied.alias("_tied")
    )
    offsets = bucket_counts.select(
        *by, "_band", "_tied", _count_preceding_rows(by, "_band").alias("_offset")
    )
    # A bucket whose rows are all tied needs no sorting, so they can be spread across tasks.
    bucket_window = Window.partitionBy(
        *by, "_band", when(col("_tied"), F.hash(*df.columns))
    ).orderBy(*order)
    with_offsets = bucketed.join(broadcast(offsets), [*by, "_band"], "left")
    return with_offsets.select(
        *df.columns, (col("_offset") + rank().over(bucket_window)).alias(output_col)
    )


def compute_medians(
    df: DataFrame, value_col: str, output_col: str, *, by: str
) -> DataFrame:
    """Compute the median of the non-null `value_col` per `by`, averaging the middle two values for an even count.

    `by` must be non-null; wrap nullable columns in a struct. `df` is scanned twice.
    """
    bucketed = df.select(by, value_col, _band(value_col).alias("_band"))
    total = F.sum("count").over(Window.partitionBy(by))
    bucket_counts = (
        bucketed.groupBy(by, "_band")
        .count()
        .withColumns({"_before": _count_preceding_rows([by], "_band"), "_total": total})
    )
    contains_median = (
        "_before <= _total DIV 2 AND _before + count >= (_total + 1) DIV 2"
    )
    candidates = bucketed.join(
        broadcast_if_small(bucket_counts.filter(contains_median).drop("count")),
        [by, "_band"],
    )
    value_counts = candidates.groupBy(
        by, "_band", "_before", "_total", value_col
    ).count()
    with_offsets = value_counts.withColumn(
        "_before", col("_before") + _count_preceding_rows([by, "_band"], value_col)
    )
    return (
        with_offsets.filter(contains_median)
        .groupBy(by)
        .agg(avg(value_col).alias(output_col))
    )


def log_bucket_sql(value: str) -> str:
    """Build SQL for an integer-valued log-scale bucket ID that is non-decreasing in `value` and 0 only for zero."""
    exponent = (
        f"least(greatest(log2(abs({value})), -{_EXPONENT_LIMIT}), {_EXPONENT_LIMIT})"
    )
    return f"signum({value}) * (1 + rint(({exponent} + {_EXPONENT_LIMIT}) * {_BUCKETS_PER_DOUBLING})) + 0D"


def _band(value: str) -> Column:
    return expr(log_bucket_sql(value))


def _count_preceding_rows(partition_cols: Sequence[str], order: str) -> Column:
    preceding = (
        Window.partitionBy(*partition_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum("count").over(preceding), lit(0))

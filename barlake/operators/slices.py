"""Running aggregates over keys that may be too large for one task.

A hot key is split into consecutive slices of roughly equal size. Each slice gets a carry-forward row that
aggregates all preceding slices, so a window over the slice alone gives the same values as one over the whole
key. Other keys are not split.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    isnotnull,
    isnull,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from barlake.operators.skew import HOT_KEY_ROWS, with_broadcast_hint, find_hot_keys
from barlake.session import checkpoint

_SAMPLES_PER_SLICE = 32


class RunningAggregate(NamedTuple):
    """An aggregate of one `column` that can also merge its own partial results, such as `F.sum` or `F.max`."""

    combine: Callable[[str], Column]
    column: str

    def over(self, window: WindowSpec) -> Column:
        return self.combine(self.column).over(window)


def with_running_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    *,
    key: Sequence[str],
    order: Sequence[str],
    include_current: bool = True,
    slice_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Deduplicate `df` and add running `aggregates` per `key`.

    A key with more than `slice_rows` rows is split into slices of about that size, regardless of how its rows are
    distributed along `order`. Each aggregate needs its own input column, which must not be in `order`.
    """
    hot_keys = find_hot_keys(df, key, slice_rows)
    if hot_keys is None:
        # No key is hot even counting duplicates, so the distinct and the window can share one shuffle.
        prepared = (
            df.repartition(*key)
            .distinct()
            .withColumns({"_slice": lit(0), "_opening": lit(None)})
        )
    else:
        sliced = with_slice_ids(df, hot_keys, key, order, slice_rows).distinct()
        prepared = sliced.unionByName(
            _build_carry_forward_rows(sliced, key, aggregates), allowMissingColumns=True
        )

    slice_window = Window.partitionBy(*key, "_slice").orderBy(
        isnull("_opening"), *order
    )
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, 0 if include_current else -1
    )
    aggregated = prepared.withColumns(
        {name: aggregate.over(running_window) for name, aggregate in aggregates.items()}
    )
    return aggregated.filter("_opening IS NULL").select(*df.columns, *aggregates)


def with_slice_ids(
    df: DataFrame,
    hot_keys: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    slice_rows: int,
) -> DataFrame:
    """Add `_slice`, which increments along `order` about every `slice_rows` distinct rows of a hot key.

    It is null for other keys. The bounds are quantiles of a hash-based sample, so they are stable across task retries.
    """
    sort_key = struct(*order)
    stride = max(slice_rows // _SAMPLES_PER_SLICE, 1)
    sampled_rows = df.filter(pmod(xxhash64(*order), lit(stride)) == 0).join(
        hot_keys, list(key), "left_semi"
    )
    sampled_keys = sampled_rows.select(*key, sort_key.alias("place")).distinct()
    numbered = sampled_keys.withColumn(
        "number", row_number().over(Window.partitionBy(*key).orderBy("place"))
    )
    quantiles = numbered.filter(col("number") % (slice_rows // stride) == 0).groupBy(
        *key
    )
    bounds = checkpoint(
        quantiles.agg(sort_array(collect_list("place")).alias("_bounds"))
    )
    total_bounds, max_bounds = bounds.selectExpr(
        "coalesce(sum(size(_bounds)), 0)", "coalesce(max(size(_bounds)), 0)"
    ).first()

    # Binary search for the number of bounds before each row, using one plain column expression per step.
    sliced = df.join(
        with_broadcast_hint(bounds, total_bounds), list(key), "left"
    ).withColumn("_slice", when(isnotnull("_bounds"), 0))
    for step in (1 << bit for bit in reversed(range(max_bounds.bit_length()))):
        bound = get("_bounds", col("_slice") + (step - 1))
        sliced = sliced.withColumn(
            "_slice", col("_slice") + when(bound < sort_key, step).otherwise(0)
        )
    return sliced.drop("_bounds")


def _build_carry_forward_rows(
    sliced: DataFrame, key: Sequence[str], aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    by_slice = sliced.filter("_slice IS NOT NULL").groupBy(*key, "_slice")
    slice_totals = by_slice.agg(
        *(combine(column).alias(column) for combine, column in aggregates.values())
    )
    preceding = (
        Window.partitionBy(*key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_forward = {
        aggregate.column: aggregate.over(preceding) for aggregate in aggregates.values()
    }
    return slice_totals.withColumns({**carry_forward, "_opening": lit(True)})

"""Window functions over each ticker's bars.

The input has one row per ticker and date, so window partition size is bounded by the calendar regardless of
duplicates in storage. All operators here use the same partitioning and ordering, so chained calls share one
shuffle and one sort. Longer computations are defined as SQL `ProjectionSteps`, which catalog views also use.
"""

from collections.abc import Iterable, Mapping
from fractions import Fraction
from math import gcd

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, greatest, lag, max_by, product

from barlake.functions.numeric import change, integer_mean_sql

HIGH_VOLUME = "high_volume"
NORMAL_VOLUME = "normal_volume"

# A bar is high-volume if its volume exceeds SPIKE_FACTOR times the moving average over SPIKE_BARS bars.
SPIKE_FACTOR, SPIKE_BARS = 1.5, 30

# Spark recomputes a sliding frame's aggregate for every row. Long frames are therefore composed of up
# to _MAX_BLOCKS frames of at most _BLOCK bars, reusing the aggregates computed for earlier rows.
_BLOCK, _MAX_BLOCKS = 30, 24

_HALF_WORD = 2**32

TICKER_WINDOW_SQL = "PARTITION BY ticker ORDER BY date"
CUMULATIVE_WINDOW_SQL = f"{TICKER_WINDOW_SQL} ROWS UNBOUNDED PRECEDING"

# SQL expressions keyed by column name. Each step may reference columns from earlier steps; the last defines the output.
ProjectionSteps = list[dict[str, str]]


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date."""
    return Window.partitionBy("ticker").orderBy("date")


def cumulative_window() -> WindowSpec:
    """Return a window over a ticker's bars up to and including the current row."""
    return ticker_window().rowsBetween(Window.unboundedPreceding, 0)


def with_returns(bars: DataFrame) -> DataFrame:
    """Add `prev_close` and `daily_return` (as a fraction), both null on a ticker's first bar."""
    lagged = bars.withColumn("prev_close", lag("close").over(ticker_window()))
    return lagged.withColumn("daily_return", change("close", "prev_close"))


def returns(bars: DataFrame) -> DataFrame:
    """Return `ticker`, `date` and `daily_return` for every bar that has a previous close."""
    return (
        with_returns(bars)
        .filter("prev_close IS NOT NULL")
        .select("ticker", "date", "daily_return")
    )


def get_closes_since(bars: DataFrame, cutoff: Column) -> DataFrame:
    """Return the closes after `cutoff`, plus each ticker's latest close on or before it. Tolerates duplicate bars.

    Older history, usually most of the data, is aggregated to one row per ticker before the shuffle.
    """
    grouped = bars.groupBy("ticker", greatest("date", cutoff).alias("slot"))
    return grouped.agg(
        F.max("date").alias("date"), max_by("close", "date").alias("close")
    ).drop("slot")


def with_peak_price(bars: DataFrame) -> DataFrame:
    """Add `peak_price`, the running maximum close."""
    return bars.withColumn("peak_price", F.max("close").over(cumulative_window()))


def with_first_close(bars: DataFrame) -> DataFrame:
    """Add `first_close`, the close of the ticker's earliest bar."""
    return bars.withColumn("first_close", first("close").over(cumulative_window()))


def with_index_level(daily_returns: DataFrame, group_col: str) -> DataFrame:
    """Add `index_level` by compounding `mean_return` from a base of 100. Expects one row per `group_col` and date."""
    window = (
        Window.partitionBy(group_col)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily_returns.withColumn(
        "index_level", 100 * product(1 + col("mean_return")).over(window)
    )


def with_moving_averages(bars: DataFrame, lengths: Mapping[str, int]) -> DataFrame:
    """Add the moving average columns defined by `build_moving_average_steps`."""
    return _apply_steps(bars, build_moving_average_steps(lengths))


def with_moving_stddevs(
    bars: DataFrame, lengths: Mapping[str, int], value_col: str = "close"
) -> DataFrame:
    """Add the moving standard deviation columns defined by `build_moving_stddev_steps`."""
    return _apply_steps(bars, build_moving_stddev_steps(lengths, value_col))


def with_volume_signal(
    bars: DataFrame, length: int = SPIKE_BARS, factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Add the average volume and signal columns defined by `volume_signal`."""
    return _apply_steps(bars, volume_signal(length, factor))


def build_moving_average_steps(lengths: Mapping[str, int]) -> ProjectionSteps:
    """Build steps for moving averages of the close. `lengths` maps output column names to window lengths in bars."""
    steps, blocks = _split_window_frames(lengths, total="sum(close)")

    def build_mean_sql(frame: list[str]) -> str:
        total, count = (
            _sum(f"{block}_{suffix}" for block in frame) for suffix in ("total", "bars")
        )
        return f"{total} / {count}"

    return [*steps, {name: build_mean_sql(blocks[name]) for name in lengths}]


def build_moving_stddev_steps(
    lengths: Mapping[str, int], value_col: str = "close"
) -> ProjectionSteps:
    """Build steps for a moving sample standard deviation of the non-null `value_col` for each window in `lengths`.

    Blocks are pooled by their means and variances. Unlike running sums of squares, this keeps precision
    at high prices, and an outlier has no effect once it has left the frame.
    """
    steps, blocks = _split_window_frames(
        lengths, mean=f"avg({value_col})", variance=f"var_pop({value_col})"
    )

    def build_stddev_sql(frame: list[str]) -> str:
        offsets = {block: f"({block}_mean - {frame[0]}_mean)" for block in frame}
        count = _sum(f"{block}_bars" for block in frame)
        offset_sum = _sum(
            f"{block}_bars * {offset}" for block, offset in offsets.items()
        )
        sum_sq = _sum(
            f"{block}_bars * ({block}_variance + {offset} * {offset})"
            for block, offset in offsets.items()
        )
        return f"sqrt(try_divide(greatest({sum_sq} - {offset_sum} * {offset_sum} / {count}, 0), {count} - 1))"

    return [*steps, {name: build_stddev_sql(blocks[name]) for name in lengths}]


def volume_signal(
    length: int = SPIKE_BARS, factor: float = SPIKE_FACTOR
) -> ProjectionSteps:
    """Build steps for `avg_volume_<length>d` and `volume_signal`, which flags volumes above `factor` times that mean.

    Null volumes count toward the window length but are excluded from the mean. The comparison uses integer
    arithmetic, so a volume exactly at the threshold is never flagged.
    """
    ratio = Fraction(str(factor))
    # Sum the upper and lower 32 bits of each volume separately to avoid overflow. Recombining them falls back to
    # slow decimal arithmetic only for frames with an extremely large volume.
    running_totals = {
        "_upper": f"sum(coalesce(volume DIV {_HALF_WORD}, 0))",
        "_lower": f"sum(coalesce(volume % {_HALF_WORD}, 0))",
        "_known": "count(volume)",
    }

    def build_exprs(sql_type: str) -> tuple[str, str]:
        total = f"(CAST(_upper AS {sql_type}) * {_HALF_WORD} + _lower)"
        is_high = f"CAST(volume AS {sql_type}) * (_known * {ratio.denominator}) > {total} * {ratio.numerator}"
        return integer_mean_sql(total, "_known"), is_high

    fits_bigint = f"_upper < {2**30 // (length * max(ratio.numerator, ratio.denominator)) - length}"
    mean, is_high = (
        f"if({fits_bigint}, {fast}, {fallback})"
        for fast, fallback in zip(build_exprs("BIGINT"), build_exprs("DECIMAL(19, 0)"))
    )
    return [
        {
            f"{name}_so_far": f"{total} OVER ({CUMULATIVE_WINDOW_SQL})"
            for name, total in running_totals.items()
        },
        {
            name: f"{name}_so_far - lag({name}_so_far, {length}, 0) OVER ({TICKER_WINDOW_SQL})"
            for name in running_totals
        },
        {
            f"avg_volume_{length}d": mean,
            "volume_signal": f"if({is_high}, '{HIGH_VOLUME}', '{NORMAL_VOLUME}')",
        },
    ]


def to_select_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Convert one projection step to a list of aliased SELECT expressions."""
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def _apply_steps(bars: DataFrame, steps: ProjectionSteps) -> DataFrame:
    df = bars
    for step in steps[:-1]:
        df = df.selectExpr("*", *to_select_exprs(step))
    return df.selectExpr(*bars.columns, *to_select_exprs(steps[-1]))


def _split_window_frames(
    lengths: Mapping[str, int], **aggregates: str
) -> tuple[ProjectionSteps, dict[str, list[str]]]:
    """Split each frame into contiguous blocks, with the columns `<block>_bars` and `<block>_<aggregate>`.

    Returns the projection steps and each frame's blocks, newest first. A block before the first bar is all zeros.
    """
    current_exprs = {"_position": f"row_number() OVER ({TICKER_WINDOW_SQL})"}
    lagged_exprs = {}
    blocks = {}
    for name, length in lengths.items():
        common_gcd, frame_gcd = gcd(*lengths.values(), _BLOCK), gcd(length, _BLOCK)
        size = next(
            size
            for size in (common_gcd, frame_gcd, length)
            if length <= size * _MAX_BLOCKS
        )
        blocks[name] = [f"_block{size}_{offset}" for offset in range(0, length, size)]
        for index, block in enumerate(blocks[name]):
            lagged_exprs[f"{block}_bars"] = (
                f"greatest(least(_position - {index * size}, {size}), 0)"
            )
            for suffix, aggregate in aggregates.items():
                if index == 0:
                    current_exprs[f"{block}_{suffix}"] = (
                        f"{aggregate} OVER ({TICKER_WINDOW_SQL} ROWS {size - 1} PRECEDING)"
                    )
                else:
                    source = f"{blocks[name][0]}_{suffix}"
                    lagged_exprs[f"{block}_{suffix}"] = (
                        f"lag({source}, {index * size}, 0D) OVER ({TICKER_WINDOW_SQL})"
                    )
    return [current_exprs, lagged_exprs], blocks


def _sum(terms: Iterable[str]) -> str:
    return f"({' + '.join(terms)})"

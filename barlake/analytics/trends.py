"""Trend indicators computed from each ticker's closing prices."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    lag,
    lead,
    least,
    max_by,
    row_number,
    struct,
    when,
)

from barlake.functions.dates import epoch_days, from_epoch_days
from barlake.functions.numeric import pct_change, round_half_up
from barlake.gold.prices import MOVING_AVERAGE_WINDOWS
from barlake.operators import rolling
from barlake.operators.matrices import in_chunks, padded
from barlake.operators.series import pack_closes
from barlake.schemas import BAR_KEY

YEAR_DAYS = 364


def crossovers(
    bars: DataFrame,
    fast: int = MOVING_AVERAGE_WINDOWS[0],
    slow: int = MOVING_AVERAGE_WINDOWS[1],
) -> DataFrame:
    """Return the bars where the `fast` moving average crosses the `slow` one, with direction "up" or "down".

    Both windows must be full. Averages are compared at display precision, rounded to the cent. While they are
    equal, the previous direction is retained.
    """
    window_sizes = {f"ma_{fast}d": fast, f"ma_{slow}d": slow}
    fast_ma, slow_ma = map(col, window_sizes)
    numbered = bars.withColumn("position", row_number().over(rolling.ticker_window()))
    averages = rolling.with_moving_averages(numbered, window_sizes).withColumns(
        {name: round_half_up(name) for name in window_sizes}
    )
    with_direction = averages.filter(
        (col("position") >= slow) & (fast_ma != slow_ma)
    ).select(
        *BAR_KEY,
        *window_sizes,
        when(fast_ma > slow_ma, "up").otherwise("down").alias("direction"),
    )
    lagged = with_direction.withColumn(
        "previous", lag("direction").over(rolling.ticker_window())
    )
    return lagged.filter("direction != previous").drop("previous")


def drawdown_episodes(bars: DataFrame) -> DataFrame:
    """Return one row per run of consecutive closes below the running peak; `recovery_date` is null if ongoing."""
    peak_date = F.max(when(col("close") == col("peak_price"), col("date"))).over(
        rolling.cumulative_window()
    )
    with_peaks = rolling.with_peak_price(bars).withColumns(
        {
            "peak_date": peak_date,
            "next_date": lead("date").over(rolling.ticker_window()),
        }
    )
    episodes = with_peaks.filter("close < peak_price").groupBy("ticker", "peak_date")
    return episodes.agg(
        F.max("peak_price").alias("peak_price"),
        F.min(struct("close", "date"))["date"].alias("trough_date"),
        pct_change(F.min("close"), F.max("peak_price")).alias("depth_pct"),
        count("*").alias("bars_under_water"),
        max_by("next_date", "date").alias("recovery_date"),
    )


def yearly_high_low(bars: DataFrame, window_days: int = YEAR_DAYS) -> DataFrame:
    """Compute the highest and lowest close over the trailing `window_days` calendar days, flagging new extremes.

    A sliding frame would scan about 250 rows per bar. Instead, dates are split into buckets of `window_days`. Each
    window is a prefix of the bar's bucket plus a suffix of the previous one, and both need only a running min/max.
    """
    bucketed = bars.select(
        *BAR_KEY, "close", epoch_days("date").alias("day")
    ).selectExpr(
        *BAR_KEY,
        "close",
        f"pmod(day, {window_days}) AS offset",
        f"stack(2, floor(day / {window_days}), true, floor(day / {window_days}) + 1, false) AS (stretch, own)",
    )
    bucket_window = Window.partitionBy("ticker", "stretch")
    suffix_window = bucket_window.orderBy(desc("offset"), "own").rowsBetween(
        Window.unboundedPreceding, 0
    )
    prefix_window = bucket_window.orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )

    prev_bucket_close = when(~col("own"), col("close"))
    suffix_extremes = bucketed.withColumns(
        {
            "high": F.max(prev_bucket_close).over(suffix_window),
            "low": F.min(prev_bucket_close).over(suffix_window),
        }
    )
    prior_extremes = suffix_extremes.filter("own").withColumns(
        {
            "high": greatest("high", F.max("close").over(prefix_window)),
            "low": least("low", F.min("close").over(prefix_window)),
        }
    )
    return prior_extremes.selectExpr(
        *BAR_KEY,
        "close",
        "greatest(high, close) AS high_52w",
        "least(low, close) AS low_52w",
        "coalesce(close > high, false) AS new_high",
        "coalesce(close < low, false) AS new_low",
    )


def exponential_averages(
    bars: DataFrame, spans: Sequence[int] = MOVING_AVERAGE_WINDOWS
) -> DataFrame:
    """Compute `ema_<span>` for each bar, seeded with the first close and using a smoothing factor of 2/(span+1).

    Window functions cannot express recurrences, so NumPy iterates over the days, vectorized across all tickers
    in a batch.
    """
    alphas = 2 / (np.array(spans) + 1)
    ema_columns = [f"ema_{span}" for span in spans]

    def compute_emas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches):
            closes, valid_mask = padded(batch["values"])
            averages = np.repeat(closes.T[:, :, None], len(alphas), axis=2)
            for previous, current in pairwise(averages):
                current[:] = previous + alphas * (current - previous)
            tickers = batch["ticker"].take(np.nonzero(valid_mask)[0])
            ema_arrays = (
                averages[:, :, index].T[valid_mask] for index in range(len(alphas))
            )
            yield pa.record_batch(
                [tickers, batch["days"].flatten(), closes[valid_mask], *ema_arrays],
                ["ticker", "day", "close", *ema_columns],
            )

    schema = "ticker string, day int, close double" + "".join(
        f", {name} double" for name in ema_columns
    )
    emas = pack_closes(bars).mapInArrow(compute_emas, schema)
    return emas.select(
        "ticker", from_epoch_days("day").alias("date"), "close", *ema_columns
    )

"""Backtests over the full price history. Signals use only point-in-time data to avoid look-ahead bias."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, last, lead, size, struct, when

from barlake.functions.dates import epoch_days, from_epoch_days, truncate_to_month
from barlake.functions.numeric import change, clip, pct_change
from barlake.operators.calendar import broadcast_daily, trading_days
from barlake.operators.matrices import in_chunks
from barlake.operators.ranking import compute_medians, with_rank
from barlake.operators.rolling import ticker_window
from barlake.operators.series import pack_returns
from barlake.session import checkpoint

QUINTILES = 5


def backtest_momentum(
    bars: DataFrame, lookback_days: int = 30, clip_pct: float = 50.0
) -> DataFrame:
    """Compute forward returns per month-end ranking date and momentum quintile (1 is the best).

    Tickers with a bar on the month's last trading day are ranked by their return since the latest close at least
    `lookback_days` earlier, with ties broken by ticker. The forward return ends at the last close on or before the
    next ranking date, so delisted tickers are included. The mean clips returns to +/-`clip_pct`, the median is exact,
    and `stay_share` is the fraction of tickers that remain in the same quintile.
    """
    day_window = Window.partitionBy("ticker").orderBy(epoch_days("date"))
    base_close = last("close").over(
        day_window.rangeBetween(Window.unboundedPreceding, -lookback_days)
    )
    enriched = bars.withColumns(
        {
            "month": truncate_to_month("date"),
            "base": base_close,
            "next_bar": lead("date").over(day_window),
        }
    )
    month_end_bars = enriched.filter(
        ~truncate_to_month("next_bar").eqNullSafe(col("month"))
    )
    month_ends = checkpoint(
        month_end_bars.withColumn(
            "later", lead(struct("date", "close")).over(ticker_window())
        )
    )

    ranking_dates = trading_days(
        month_ends.groupBy("month").agg(F.max("date").alias("date"))
    )
    exit_close = when(
        col("later.date") <= col("day_after"), col("later.close")
    ).otherwise(col("close"))
    eligible = month_ends.filter("base IS NOT NULL").join(
        broadcast_daily(ranking_dates), "date"
    )
    returns = eligible.withColumns(
        {"gain": change("close", "base"), "outcome": pct_change(exit_close, "close")}
    )
    projected = returns.select("ticker", "date", "day_after", "gain", "outcome")
    ranked = with_rank(projected, "gain", "place", by=["date"], then_by="ticker")

    with_counts = ranked.join(broadcast_daily(eligible.groupBy("date").count()), "date")
    bucketed = with_counts.withColumn(
        "cell",
        expr(f"(date, int({QUINTILES} * (place - 1) DIV count + 1) AS quintile)"),
    )
    same_quintile = (
        lead("cell")
        .over(ticker_window())
        .eqNullSafe(expr("(day_after AS date, cell.quintile AS quintile)"))
    )
    outcomes = checkpoint(
        bucketed.withColumn("stays", same_quintile).filter("day_after IS NOT NULL")[
            "cell", "outcome", "stays"
        ]
    )
    quintile_stats = outcomes.groupBy("cell").agg(
        count("*").alias("ticker_count"),
        avg(clip("outcome", clip_pct)).alias("mean_return_pct"),
        avg(col("stays").cast("int")).alias("stay_share"),
    )
    return quintile_stats.join(
        compute_medians(outcomes, "outcome", "median_return_pct", by="cell"), "cell"
    ).selectExpr(
        "cell.date ranking_date",
        "cell.quintile",
        "ticker_count",
        "median_return_pct",
        "mean_return_pct",
        "stay_share",
    )


def rolling_value_at_risk(
    bars: DataFrame, window: int = 250, nth_lowest: int = 3
) -> DataFrame:
    """Compute each bar's historical value at risk (VaR) as the `nth_lowest` of the preceding `window` returns.

    Output starts after a ticker's first `window` returns. The defaults give the one-day 99% VaR from a year of
    returns. A `breach` is a return strictly below the VaR, and `breach_rate` is the ticker's cumulative breach count
    divided by `tested_bars`. Duplicate bars do not affect the result.
    """

    def compute_var_thresholds(returns: np.ndarray) -> np.ndarray:
        return np.partition(sliding_window_view(returns[:-1], window), nth_lowest - 1)[
            :, nth_lowest - 1
        ].copy()

    def backtest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, tickers=256):
            series = [row.values.to_numpy() for row in batch["values"]]
            thresholds = list(map(compute_var_thresholds, series))
            breaches = [
                returns[window:] < threshold
                for returns, threshold in zip(series, thresholds)
            ]
            columns = {
                "day": [row.values.to_numpy()[window:] for row in batch["days"]],
                "daily_return": [returns[window:] for returns in series],
                "var_return": thresholds,
                "breaches": list(map(np.cumsum, breaches)),
                "tested_bars": [
                    np.arange(1, len(threshold) + 1) for threshold in thresholds
                ],
            }
            tickers = batch["ticker"].take(
                np.repeat(np.arange(len(batch)), list(map(len, thresholds)))
            )
            yield pa.record_batch(
                {"ticker": tickers}
                | {name: np.concatenate(arrays) for name, arrays in columns.items()}
            )

    schema = "ticker string, day int, daily_return double, var_return double, breaches long, tested_bars long"
    results = (
        pack_returns(bars)
        .filter(size("days") > window)
        .mapInArrow(backtest_batches, schema)
    )
    return results.withColumn("date", from_epoch_days("day")).selectExpr(
        "ticker",
        "date",
        "daily_return",
        "var_return",
        "daily_return < var_return AS breach",
        "tested_bars",
        "breaches / tested_bars AS breach_rate",
    )

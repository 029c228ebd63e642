"""Maintain a table of per-bar metrics incrementally by appending new days."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, lead, max_by

from barlake.functions.dates import timestamp
from barlake.functions.numeric import pct_change, round_half_up
from barlake.operators import rolling
from barlake.operators.versions import deduplicate_bars
from barlake.schemas import DOUBLE, TEXT, TIME, struct_of
from barlake.sources.table import Table

MOVING_AVERAGE_BARS = 90

CLOSES_SCHEMA = struct_of(date=TIME, ticker=TEXT, close=DOUBLE)
METRICS_SCHEMA = struct_of(
    CLOSES_SCHEMA,
    daily_return_pct=DOUBLE,
    ma_90d=DOUBLE,
    cumulative_return_pct=DOUBLE,
    drawdown_pct=DOUBLE,
)


class StoredMetrics:
    """The metrics table and a lookback table of the closes needed to compute future values.

    The lookback holds each ticker's first close, peak close and last 89 closes. Combining it with new bars gives
    the same results as a full recomputation without scanning history, even after a long gap in a ticker's data.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = Table(spark, f"{folder}/metrics", METRICS_SCHEMA)
        self.lookback = Table(spark, f"{folder}/lookback", CLOSES_SCHEMA)

    def extend(self, bars: DataFrame) -> DataFrame:
        """Append metrics for the valid `bars` dated after the watermark and return the appended rows.

        Duplicate bars are ignored. The lookback has its own watermark and is derived from the metrics table, so
        the two stay consistent if a run is interrupted at any point.
        """
        watermark = self.table.mark()
        self._advance_lookback()
        closes = self.lookback.read().unionByName(
            _filter_after_watermark(bars, watermark).select(*CLOSES_SCHEMA.names)
        )
        return self.table.append(
            self.table.stage(
                _filter_after_watermark(
                    compute_bar_metrics(deduplicate_bars(closes, "close")), watermark
                )
            )
        )

    def _advance_lookback(self) -> None:
        watermark = self.lookback.mark()
        if self.table.has_rows_after(watermark):
            closes = self.lookback.read().unionByName(
                self.table.read_after(watermark).select(*CLOSES_SCHEMA.names)
            )
            self.lookback.replace(self.lookback.stage(_filter_retained_closes(closes)))


def compute_bar_metrics(bars: DataFrame) -> DataFrame:
    """Compute the daily return, 90-bar moving average, cumulative return and drawdown for each bar."""
    enriched = rolling.with_first_close(
        rolling.with_peak_price(rolling.with_returns(bars))
    )
    return rolling.with_moving_averages(
        enriched, {"ma_90d": MOVING_AVERAGE_BARS}
    ).select(
        "date",
        "ticker",
        "close",
        round_half_up(pct_change("close", "prev_close")).alias("daily_return_pct"),
        round_half_up("ma_90d").alias("ma_90d"),
        round_half_up(pct_change("close", "first_close")).alias(
            "cumulative_return_pct"
        ),
        round_half_up(pct_change("close", "peak_price")).alias("drawdown_pct"),
    )


def _filter_after_watermark(df: DataFrame, watermark: datetime | None) -> DataFrame:
    return df.filter(col("date") > timestamp(watermark)) if watermark else df


def _filter_retained_closes(closes: DataFrame) -> DataFrame:
    unbounded_window = rolling.ticker_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first = lag("date").over(rolling.ticker_window()).isNull()
    is_peak = col("date") == max_by("date", "close").over(unbounded_window)
    is_recent = (
        lead("date", MOVING_AVERAGE_BARS - 1).over(rolling.ticker_window()).isNull()
    )
    return closes.withColumn("needed", is_first | is_peak | is_recent).filter("needed")

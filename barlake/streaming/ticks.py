"""Streaming jobs that build bars and price alerts from raw trade ticks."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lead,
    max_by,
    min_by,
    struct,
    to_date,
)

from barlake.functions.dates import truncate_to_day, time_bucket, timestamp
from barlake.functions.quality import filter_valid_ticks
from barlake.operators.rolling import ticker_window, get_closes_since
from barlake.operators.skew import HOT_KEY_ROWS, join_salted
from barlake.schemas import BAR_SCHEMA, BAR_KEY, DOUBLE, LONG, TEXT, TIME, struct_of
from barlake.session import checkpoint
from barlake.sources.keyed_table import KeyedTable
from barlake.sources.table import PartitionedTable
from barlake.streaming.live_table import (
    LiveTable,
    cached,
    keep_first,
    create_upsert_table,
)
from barlake.streaming.repeats import deduplicate_stream

TRADE_ORDER = ("traded_at", "tick_id")

# Inclusive bounds on the ratio of trade price to previous close. Trades within them raise no alert.
NO_ALERT_RATIO_BOUNDS = (0.95, 1.05)

ALERTS_SCHEMA = struct_of(
    ticker=TEXT,
    date=TIME,
    tick_id=LONG,
    traded_at=TIME,
    price=DOUBLE,
    prev_close=DOUBLE,
)


def daily_bars(
    raw_ticks: DataFrame, output_dir: str, today: date | None = None
) -> LiveTable:
    """Aggregate ticks into one bar per ticker and completed day, in the landing schema.

    The table never contains bars dated on or after `today` (default: the current date). Those bars are upserted into
    a staging table and promoted at the first job setup or micro-batch after their day has ended.
    """
    bars = _deduplicate_and_group_trades(
        raw_ticks, truncate_to_day("traded_at").alias("date"), "ticker"
    ).agg(*_ohlcv_aggregates())
    final_table, staging_table = (
        KeyedTable(
            raw_ticks.sparkSession,
            f"{output_dir}/{name}",
            BAR_SCHEMA,
            to_date("date"),
            BAR_KEY,
        )
        for name in ("table", "building")
    )

    def promote_completed_days() -> Column:
        """Move completed days from staging to the final table, and return a predicate for bars that are still open."""
        current_day = f"{today or date.today():%Y-%m-%d}"
        if completed_days := {
            day for day in staging_table.partitions() if day < current_day
        }:
            final_table.upsert(staging_table.read_partitions(completed_days))
            staging_table.drop_partitions(completed_days)
        return col("date") >= timestamp(date.fromisoformat(current_day))

    def process_batch(batch_df: DataFrame) -> None:
        is_open = promote_completed_days()
        with cached(batch_df) as updated_bars:
            final_table.upsert(updated_bars.filter(~is_open))
            staging_table.upsert(updated_bars.filter(is_open))

    promote_completed_days()
    return LiveTable(output_dir, bars, final_table, process_batch)


def intraday_bars(raw_ticks: DataFrame, output_dir: str, minutes: int = 5) -> LiveTable:
    """Aggregate ticks into one bar per ticker and time bucket of `minutes`, including trade count and VWAP."""
    vwap = F.sum(col("price") * col("shares")) / F.sum("shares")
    grouped_trades = _deduplicate_and_group_trades(
        raw_ticks, "ticker", time_bucket("traded_at", minutes).alias("bar_start")
    )
    bars = grouped_trades.agg(
        *_ohlcv_aggregates(), count("*").alias("tick_count"), vwap.alias("vwap")
    )
    return create_upsert_table(
        bars, output_dir, to_date("bar_start"), ["ticker", "bar_start"]
    )


def price_move_alerts(
    raw_ticks: DataFrame,
    bars: DataFrame,
    output_dir: str,
    ratio_bounds: tuple[float, float] = NO_ALERT_RATIO_BOUNDS,
) -> LiveTable:
    """Alert on the first trade per ticker and day whose ratio to the previous close is outside `ratio_bounds`.

    Previous closes come from `bars`, which must contain only valid bars.
    """
    alerts_table = PartitionedTable(
        raw_ticks.sparkSession, f"{output_dir}/table", ALERTS_SCHEMA, to_date("date")
    )
    previous_closes = PreviousCloseLookup(bars)

    def process_batch(batch_df: DataFrame) -> None:
        days = [row["date"] for row in batch_df.select("date").distinct().collect()]
        if days:
            keep_first(
                alerts_table,
                detect_price_moves(batch_df, previous_closes.on(days), ratio_bounds),
                BAR_KEY,
                TRADE_ORDER,
            )

    return LiveTable(
        output_dir,
        filter_valid_ticks(raw_ticks).withColumn("date", truncate_to_day("traded_at")),
        alerts_table,
        process_batch,
    )


def detect_price_moves(
    trades: DataFrame,
    closes: DataFrame,
    ratio_bounds: tuple[float, float],
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Return the `trades` whose ratio of price to `prev_close` is outside `ratio_bounds`.

    The join is salted to spread hot tickers across tasks.
    """
    joined_df = join_salted(trades, closes, BAR_KEY, max_rows=hot_rows)
    return joined_df.filter(
        ~(col("price") / col("prev_close")).between(*ratio_bounds)
    ).select(*ALERTS_SCHEMA.names)


class PreviousCloseLookup:
    """Cached lookup of previous closes for a stream. History is reloaded only for days outside the cached range."""

    def __init__(self, bars: DataFrame):
        self._bars = bars
        self._first_day = datetime.max
        self._last_day = datetime.min
        self._recent: DataFrame | None = None

    def on(self, days: list[datetime]) -> DataFrame:
        """Return `prev_close` for each ticker and each of `days`, from its latest earlier bar regardless of age."""
        if min(days) < self._first_day or max(days) > self._last_day:
            self._first_day, self._last_day = min(days), max(*days, self._last_day)
            closes = get_closes_since(
                self._bars, timestamp(self._first_day - timedelta(days=1))
            )
            self._recent = checkpoint(
                closes.withColumn("until", lead("date").over(ticker_window()))
            )
        applicable_days = F.filter(
            array(*map(timestamp, days)),
            lambda day: (day > col("date")) & (day <= coalesce("until", day)),
        )
        return self._recent.select(
            "ticker",
            explode(applicable_days).alias("date"),
            col("close").alias("prev_close"),
        )


def _deduplicate_and_group_trades(
    raw_ticks: DataFrame, *key: Column | str
) -> GroupedData:
    """Deduplicate valid ticks by `tick_id` and group them by `key`.

    Shuffling on `tick_id` spreads hot tickers evenly across tasks, which then pre-aggregate.
    """
    return deduplicate_stream(filter_valid_ticks(raw_ticks), ["tick_id"]).groupBy(*key)


def _ohlcv_aggregates() -> list[Column]:
    return [
        min_by("price", struct(*TRADE_ORDER)).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        max_by("price", struct(*TRADE_ORDER)).alias("close"),
        F.sum("shares").alias("volume"),
    ]

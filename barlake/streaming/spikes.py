"""Detect high-volume signals in a stream of raw bars, and correct them when late bars change a rolling average.

A late bar can fall anywhere in a ticker's history, so all volumes are stored, by ticker and month. Each batch appends
its volumes, reads back only enough months to fill its tickers' window frames (three for a new day's bars), and writes
only the signals that changed.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    inline,
    isnull,
    lit,
    struct,
    to_date,
)
from pyspark.sql.types import ArrayType

from barlake.functions.dates import epoch_days, truncate_to_month
from barlake.functions.quality import valid_rows
from barlake.operators.rolling import HIGH_VOLUME, SPIKE_BARS, with_volume_signal
from barlake.operators.sizing import repartition_by_key, estimate_task_count
from barlake.schemas import BAR_KEY, LONG, TEXT, TIME, struct_of
from barlake.sources.keyed_table import KeyedTable
from barlake.sources.table import PartitionedTable
from barlake.streaming.live_table import LiveTable, cached, ticker_bucket

VOLUMES_SCHEMA = struct_of(
    ticker=TEXT, month=TIME, bars=ArrayType(struct_of(date=TIME, volume=LONG))
)
SIGNALS_SCHEMA = struct_of(ticker=TEXT, date=TIME, volume=LONG, avg_volume_30d=LONG)
FIRST_MONTHS_SCHEMA = struct_of(ticker=TEXT, first_month=TIME, earliness=LONG)

_INITIAL_LOOKBACK = 2

# Volumes take far less space on disk than full bars, so scale the size-based task estimate by this factor.
_DENSITY = 2


def volume_spikes(raw_bars_df: DataFrame, folder: str) -> LiveTable:
    """Track bars whose volume exceeds 1.5 times their ticker's 30-bar rolling average."""
    tracker = _SpikeTracker(raw_bars_df.sparkSession, folder)
    return LiveTable(
        folder,
        valid_rows(raw_bars_df).select(*BAR_KEY, "volume"),
        tracker.signals,
        tracker.apply,
    )


class _SpikeTracker:
    def __init__(self, spark: SparkSession, folder: str):
        self.volumes = PartitionedTable(
            spark, f"{folder}/volumes", VOLUMES_SCHEMA, to_date("month")
        )
        self.firsts = KeyedTable(
            spark,
            f"{folder}/firsts",
            FIRST_MONTHS_SCHEMA,
            ticker_bucket(),
            ["ticker"],
            ["earliness"],
        )
        self.signals = KeyedTable(
            spark,
            f"{folder}/table",
            SIGNALS_SCHEMA,
            to_date(truncate_to_month("date")),
            BAR_KEY,
        )

    def apply(self, batch: DataFrame) -> None:
        """Store the batch's volumes, then recompute the affected signals. Every step is safe to retry."""
        with cached(_collect_bars_by_month(batch)) as incoming_df:
            months = self.volumes.partitions_of(incoming_df)
            if months:
                tickers_df = incoming_df.groupBy("ticker").agg(
                    F.min("month").alias("since")
                )
                self._store(incoming_df, tickers_df)
                self._restate(tickers_df, min(months))

    def _store(self, incoming_df: DataFrame, tickers_df: DataFrame) -> None:
        if to_compact := self.volumes.crowded_partitions():
            self.volumes.replace_partitions(
                to_compact, _collect_bars_by_month(self._bars(to_compact))
            )
        self.volumes.replace_partitions((), incoming_df)
        self.firsts.upsert(
            tickers_df.withColumns(
                {"first_month": col("since"), "earliness": -epoch_days("since")}
            )
        )

    def _restate(self, tickers_df: DataFrame, first_month: str) -> None:
        """Insert, update and delete each ticker's signals, starting from its earliest month in the batch (`since`)."""
        months = self._months_in_reach(tickers_df, first_month)
        flagged_df = with_volume_signal(self._bars(months, tickers_df))
        spikes_df = flagged_df.filter(
            (col("date") >= col("since")) & (col("volume_signal") == HIGH_VOLUME)
        )

        existing_df = self.signals.read_partitions(
            {month for month in months if month >= first_month},
            tickers_df.select("ticker"),
        )
        previous_df = (
            existing_df.join(tickers_df, "ticker")
            .filter("date >= since")
            .selectExpr(*BAR_KEY, "avg_volume_30d AS was")
        )
        joined_df = spikes_df.join(previous_df, list(BAR_KEY), "full")
        self.signals.upsert(
            joined_df.filter("avg_volume_30d IS DISTINCT FROM was"),
            deleted=isnull("avg_volume_30d"),
        )

    def _months_in_reach(self, tickers_df: DataFrame, first_month: str) -> list[str]:
        """Return months from `first_month` on, plus enough lookback to cover each ticker's window or full history."""
        months = sorted(self.volumes.partitions())
        lookback = _INITIAL_LOOKBACK
        while (start := months.index(first_month) - lookback) > 0:
            prior_counts_df = (
                self._bars(months[start:], tickers_df)
                .groupBy("ticker")
                .agg(expr("count_if(date < since) bars"))
            )
            incomplete_df = prior_counts_df.filter(col("bars") < SPIKE_BARS - 1).select(
                "ticker"
            )
            first_months_df = self.firsts.read_partitions(
                self.firsts.partitions(), among=incomplete_df
            )
            if first_months_df.filter(
                to_date("first_month") < lit(months[start]).cast("date")
            ).isEmpty():
                return months[start:]
            lookback *= 2
        return months

    def _bars(
        self, months: Collection[str], tickers_df: DataFrame | None = None
    ) -> DataFrame:
        """Read the deduplicated bars for `months`, inner-joined to `tickers_df` on ticker if provided."""
        # Shuffling monthly arrays moves a twentieth of the rows that the window's own shuffle would.
        volumes_df = self.volumes.read_partitions(months)
        filtered_df = (
            volumes_df if tickers_df is None else volumes_df.join(tickers_df, "ticker")
        )
        group_cols = [
            name for name in filtered_df.columns if name not in ("month", "bars")
        ]
        # Deduplicate within each month to avoid a hash table with one entry per bar.
        grouped = repartition_by_key(
            filtered_df, _DENSITY * estimate_task_count(volumes_df), "ticker"
        ).groupBy(*group_cols, "month")
        deduped_df = grouped.agg(
            array_distinct(flatten(collect_list("bars"))).alias("bars")
        )
        return deduped_df.select(*group_cols, inline("bars"))


def _collect_bars_by_month(bars: DataFrame) -> DataFrame:
    """Collect a set of at most 31 bars per ticker and month. Duplicates are dropped map-side, before the shuffle."""
    grouped = bars.groupBy("ticker", truncate_to_month("date").alias("month"))
    return grouped.agg(collect_set(struct("date", "volume")).alias("bars"))

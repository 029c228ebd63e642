"""Validate late-arriving and corrected bars, restate the stored metrics and report the changes."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct, to_date, when, year

from barlake.functions.dates import epoch_days, truncate_to_month, timestamp
from barlake.functions.quality import is_valid, with_status, nan_to_null
from barlake.operators.sizing import scale_shuffle_partitions
from barlake.operators.versions import deduplicate_bars, get_latest_records
from barlake.plans.keys import with_stored_flag
from barlake.plans.stored_metrics import compute_bar_metrics
from barlake.schemas import (
    BAR_KEY,
    OHLCV_COLUMNS,
    DOUBLE,
    FETCH_ORDER,
    SILVER_SCHEMA,
    TEXT,
    TIME,
    struct_of,
)
from barlake.session import checkpoint
from barlake.sources.folder import Folder
from barlake.sources.keyed_table import KeyedTable

log = logging.getLogger(__name__)

METRIC_COLUMNS = ("daily_return_pct", "ma_90d", "cumulative_return_pct", "drawdown_pct")
GOLD_SCHEMA = struct_of(ticker=TEXT, date=TIME, **dict.fromkeys(METRIC_COLUMNS, DOUBLE))

# Holds an empty marker file for each silver version applied to gold.
_RESTATED_PATH = "gold/_restated"


class RestatedMetrics:
    """A silver table that accepts corrections, and a gold table of per-bar metrics derived from it.

    The tables are written sequentially. Gold records the silver version it reflects, so the next `restate` picks up
    any work left by an interrupted run. Both writes skip unchanged rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Folder(spark, folder)
        self.silver = KeyedTable(
            spark,
            f"{folder}/silver",
            SILVER_SCHEMA,
            to_date(truncate_to_month("date")),
            BAR_KEY,
        )
        self.gold = KeyedTable(
            spark, f"{folder}/gold", GOLD_SCHEMA, year("date"), BAR_KEY
        )

    def start_from(self, history: DataFrame, loaded_at: datetime) -> "RestatedMetrics":
        """Load the validated raw `history` and its metrics, skipping tables that are already initialized."""
        if not self.silver.version():
            with scale_shuffle_partitions(history):
                self.silver.upsert(
                    _validate_bars(
                        deduplicate_bars(nan_to_null(history), *OHLCV_COLUMNS),
                        loaded_at,
                    )
                )
        if not self.gold.version():
            self.gold.upsert(
                compute_bar_metrics(self.silver.read().filter(is_valid())),
                rebalance=False,
            )
            self._note(self.silver.version())
        return self

    def merge(self, fetched: DataFrame, loaded_at: datetime) -> None:
        """Upsert the latest `fetched` version of each bar into silver, regardless of its age or validity."""
        incoming = checkpoint(
            _validate_bars(get_latest_records(fetched, BAR_KEY, FETCH_ORDER), loaded_at)
        )
        existing = self._stored_bars(incoming.select(*BAR_KEY))
        ohlcv = struct(*OHLCV_COLUMNS)
        joined = incoming.join(
            existing.select(*BAR_KEY, ohlcv.alias("stored")), list(BAR_KEY), "left"
        )
        self.silver.upsert(joined.filter(~ohlcv.eqNullSafe(col("stored"))))

    def restate(self) -> DataFrame:
        """Atomically update gold to match a full recomputation and return the changed rows.

        Each row has an `action` (insert, update or delete) and the new `METRIC_COLUMNS`. Only tickers with changed bars
        are recomputed, but over their full history, since the first close or a peak affects every later bar. No metric
        looks ahead, so a ticker's rows are compared only from its earliest changed bar onward.
        """
        silver_version = self.silver.version()
        applied_version = max(map(int, self._folder.names(_RESTATED_PATH)), default=0)
        changed_tickers = _get_earliest_change_dates(
            self.silver.written_after(applied_version)
        )
        input_columns = (*BAR_KEY, "close", "status")
        bars = self.silver.read_partitions(
            self.silver.partitions(),
            among=changed_tickers.select("ticker"),
            columns=input_columns,
        )
        metrics = struct(*METRIC_COLUMNS)
        new = _filter_affected_metrics(
            compute_bar_metrics(bars.filter(is_valid())), changed_tickers
        ).select(*BAR_KEY, metrics.alias("new"))
        old = self._stored_metrics(changed_tickers).select(
            *BAR_KEY, metrics.alias("old")
        )

        action = (
            when(isnull("old"), "insert")
            .when(isnull("new"), "delete")
            .otherwise("update")
        )
        diff = new.join(old, list(BAR_KEY), "full").filter("new IS DISTINCT FROM old")
        with scale_shuffle_partitions(bars):
            changes = checkpoint(diff.select(*BAR_KEY, action.alias("action"), "new.*"))
        if silver_version > applied_version:
            self.gold.upsert(changes, deleted=col("action") == "delete")
            self._note(silver_version)
            log.info("gold: restated up to version %d of silver", silver_version)
        return changes

    def _stored_bars(self, keys: DataFrame) -> DataFrame:
        """Return the silver bars that match `keys`.

        A new ticker's backfill spans every month but matches no stored bar, so the keys are looked up first and values
        are shuffled only for dates with a match. The collected list is bounded by the number of calendar days.
        """
        all_versions = self.silver.written_to(self.silver.partitions_of(keys))
        matched_keys = checkpoint(
            with_stored_flag(keys, all_versions)
            .filter("already_stored")
            .select(*BAR_KEY)
        )
        matched_days = [
            row[0]
            for row in matched_keys.select(epoch_days("date")).distinct().collect()
        ]
        bars = self.silver.read_partitions(
            self.silver.partitions_of(matched_keys), among=matched_keys
        )
        return bars.filter(epoch_days("date").isin(matched_days))

    def _stored_metrics(self, changed_tickers: DataFrame) -> DataFrame:
        """Return the affected gold rows. The scan filters out rows before the earliest change to any ticker in gold."""
        years = self.gold.partitions()
        gold_tickers = self.gold.written_to(years).select("ticker").distinct()
        earliest_change = (
            changed_tickers.join(gold_tickers, "ticker").agg(F.min("since")).scalar()
        )
        metrics = self.gold.read_partitions(
            years, among=changed_tickers.select("ticker")
        )
        return _filter_affected_metrics(
            metrics.filter(_is_on_or_after_or_null(earliest_change)), changed_tickers
        )

    def _note(self, silver_version: int) -> None:
        self._folder.create_text(f"{_RESTATED_PATH}/{silver_version}", "")


def _validate_bars(bars: DataFrame, loaded_at: datetime) -> DataFrame:
    return with_status(bars).withColumn("load_date", timestamp(loaded_at))


def _get_earliest_change_dates(changed_bars: DataFrame) -> DataFrame:
    """Return each `ticker` in `changed_bars` with its earliest date as `since`. Null dates count as the earliest."""
    since = F.min(coalesce("date", timestamp(datetime.min)))
    # The result has one row per ticker, so hint a shuffle hash join to avoid sorting the bars in every join.
    return checkpoint(changed_bars.groupBy("ticker").agg(since.alias("since"))).hint(
        "shuffle_hash"
    )


def _filter_affected_metrics(
    metrics: DataFrame, changed_tickers: DataFrame
) -> DataFrame:
    """Filter `metrics` to `changed_tickers`, from each ticker's earliest change onward."""
    return (
        metrics.join(changed_tickers, "ticker")
        .filter(_is_on_or_after_or_null(col("since")))
        .drop("since")
    )


def _is_on_or_after_or_null(since: Column) -> Column:
    return (col("date") >= since) | isnull("date")

"""Run the streaming jobs over the files currently in a folder of input tables. Each returns its output table.

Given the same `folder` again, a job resumes from its checkpoint and processes only new files. Without one it starts
from scratch in the cluster's shared folder.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barlake.defaults import AS_OF
from barlake.session import new_working_dir
from barlake.sources.dataset import Dataset
from barlake.streaming import bars, ingest, spikes, ticks


def landing_to_silver(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Validate incoming landing rows and deduplicate them to one bar per ticker and date.

    Bars are available as soon as they arrive, and there is no high-water mark to filter out late ones.
    """
    landing_df = Dataset(spark, data_dir).stream("landing_prices")
    return ingest.silver(
        landing_df, folder or new_working_dir(spark, "silver")
    ).catch_up()


def quality_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count incoming landing rows by run day and status.

    The counts can trigger an alert while a bad run is still being ingested.
    """
    landing_df = Dataset(spark, data_dir).stream("landing_prices")
    return ingest.quality_counts(
        landing_df, folder or new_working_dir(spark, "quality")
    ).catch_up()


def dimension_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert a stream of possibly duplicated or out-of-order updates into the company dimension.

    Each row stores its last update ID, so a late-arriving older update cannot overwrite it.
    """
    dataset = Dataset(spark, data_dir)
    folder = folder or new_working_dir(spark, "dimension")
    return ingest.dimension(
        dataset.stream("ticker_updates"), dataset.companies(), folder
    ).catch_up()


def latest_drawdown(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the latest close, peak, drawdown and cumulative return per ticker.

    Monitoring can read the current metrics without scanning the history.
    """
    bronze_df = Dataset(spark, data_dir).stream("bronze_prices")
    return bars.latest_drawdown(
        bronze_df, folder or new_working_dir(spark, "drawdown")
    ).catch_up()


def sector_monthly_volume(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Aggregate volume by month and sector.

    The totals stay correct when a bar is duplicated or arrives weeks late.
    """
    dataset = Dataset(spark, data_dir)
    folder = folder or new_working_dir(spark, "sector-volume")
    return bars.sector_monthly_volume(
        dataset.stream("bronze_prices"), dataset.companies(), folder
    ).catch_up()


def volume_spikes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the high-volume signals that remain after all late bars are processed.

    A late bar changes subsequent rolling averages, so signals may be inserted, updated or deleted.
    """
    bronze_df = Dataset(spark, data_dir).stream("bronze_prices")
    return spikes.volume_spikes(
        bronze_df, folder or new_working_dir(spark, "spikes")
    ).catch_up()


def ticks_to_daily_bars(
    spark: SparkSession, data_dir: str, folder: str | None = None, today: date = AS_OF
) -> DataFrame:
    """Aggregate trades dated before `today` into daily bars.

    The output has the landing schema, so the live feed can replace the daily source.
    """
    ticks_df = Dataset(spark, data_dir).stream("intraday_ticks")
    return ticks.daily_bars(
        ticks_df, folder or new_working_dir(spark, "daily-bars"), today
    ).catch_up()


def five_minute_bars(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Aggregate trades into five-minute bars with a volume-weighted average price (VWAP).

    Intraday charts can read these instead of individual trades.
    """
    ticks_df = Dataset(spark, data_dir).stream("intraday_ticks")
    return ticks.intraday_bars(
        ticks_df, folder or new_working_dir(spark, "intraday-bars")
    ).catch_up()


def price_move_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the first trade per ticker and day that deviates more than 5% from the previous close.

    Each ticker gets at most one alert per day, however many trades follow.
    """
    dataset = Dataset(spark, data_dir)
    folder = folder or new_working_dir(spark, "alerts")
    return ticks.price_move_alerts(
        dataset.stream("intraday_ticks"), dataset.valid_rows(), folder
    ).catch_up()

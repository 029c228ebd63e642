"""Data quality audits that run on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barlake.audits import completeness, dimension, plausibility, validity
from barlake.defaults import AS_OF
from barlake.sources.dataset import Dataset
from barlake.sources.responses import (
    find_tickers_without_closes,
    compute_ticker_fetch_ranges,
    skipped_tickers,
)


def skipped_ticker_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List requested tickers whose response is missing some or all columns.

    A fetch skips these tickers and continues, so misspelled or delisted symbols show up here.
    """
    return skipped_tickers(Dataset(spark, data_dir).responses())


def blank_ticker_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List tickers whose response has all columns but no close prices.

    They are neither skipped nor written to landing, so this is the only sign that the source stopped pricing them.
    """
    return find_tickers_without_closes(Dataset(spark, data_dir).responses())


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bars and tickers per validation status.

    Shows which failure is the most common and whether it is limited to a few tickers.
    """
    return validity.validation_summary(Dataset(spark, data_dir).history())


def invalid_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date, ticker and status of every invalid bar.

    This is the full list to report to the data provider; a load only logs the first rows.
    """
    return validity.invalid_rows(Dataset(spark, data_dir).history())


def daily_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily rate of invalid bars and flag days above 10%.

    A few invalid bars are normal. Many on the same day indicate a failure at the source.
    """
    return validity.daily_alerts(Dataset(spark, data_dir).history())


def ticker_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tickers are listed, current, stale or have no valid bars.

    The views drop tickers silently, so use this to find out why one is missing.
    """
    dataset = Dataset(spark, data_dir)
    return completeness.ticker_coverage(dataset.history(), dataset.companies())


def missing_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive trading days without a valid bar for each ticker.

    A return computed across a gap spans more than one day. Weekends and holidays do not count as gaps.
    """
    return completeness.find_missing_day_gaps(Dataset(spark, data_dir).history())


def late_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving staged bars that a high-water mark load would skip, per ticker.

    The nightly job drops these silently. Use `plans.load_late_bars` to ingest them.
    """
    dataset = Dataset(spark, data_dir)
    return completeness.find_late_rows(dataset.history(), dataset.landing())


def ticker_fetch_ranges(
    spark: SparkSession, data_dir: str, run_date: date = AS_OF
) -> DataFrame:
    """Compute the next date range to fetch for each watchlist ticker.

    A per-ticker high-water mark lets new or lagging tickers backfill history that the global mark would skip.
    """
    dataset = Dataset(spark, data_dir)
    return compute_ticker_fetch_ranges(
        dataset.history(), dataset.watchlists(), run_date
    )


def price_jump_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect implausible close price moves and classify them as one-day spikes or level shifts.

    These bars pass validation but distort returns. A spike is a bad price; a shift is often a stock split.
    """
    return plausibility.detect_price_jumps(Dataset(spark, data_dir).bars("close"))


def frozen_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more bars in which a ticker's close is unchanged.

    A stale feed repeats its last price, which passes validation and understates volatility.
    """
    return plausibility.detect_stale_prices(Dataset(spark, data_dir).bars("close"))


def source_revision_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each nightly run received revised values for previously fetched bars.

    The higher the revision rate, the less reliable the first version stored in bronze.
    """
    return plausibility.revision_rates(Dataset(spark, data_dir).landing())


def ticks_outside_bar_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live trades priced outside the stored daily high-low range.

    Both feeds cover the same trades, so a mismatch means that one of them is wrong.
    """
    dataset = Dataset(spark, data_dir)
    return plausibility.count_ticks_outside_range(dataset.valid_rows(), dataset.ticks())


def dimension_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every attribute changed by a company update, with its old and new value.

    The upsert keeps no history, so use this to trace changes to a ticker's company name or sector.
    """
    dataset = Dataset(spark, data_dir)
    return dimension.build_change_log(dataset.companies(), dataset.company_updates())

"""Analytics views computed directly from the historical data in a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barlake.defaults import AS_OF
from barlake.gold import performance, prices, sectors, volume
from barlake.sources.dataset import Dataset


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's percentage change from the ticker's previous valid close.

    Invalid bars are skipped so that they do not corrupt the next return.
    """
    dataset = Dataset(spark, data_dir)
    return prices.daily_returns(dataset.bars("close"), dataset.companies())


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average of the close over each ticker's last 30 and 90 bars.

    The two averages smooth out daily noise and show the short-term and long-term trends.
    """
    dataset = Dataset(spark, data_dir)
    return prices.moving_average(dataset.bars("close"), dataset.companies())


def performance_summary(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the latest price and the year-to-date, one-month and three-month returns.

    The result has one row per company, including those that have stopped trading.
    """
    dataset = Dataset(spark, data_dir)
    return performance.performance_summary(
        dataset.valid_rows(), dataset.companies(), as_of
    )


def cumulative_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's percentage change from the ticker's first valid close.

    Rebasing every ticker to 0 makes stocks at different price levels comparable on one chart.
    """
    dataset = Dataset(spark, data_dir)
    return prices.cumulative_returns(dataset.bars("close"), dataset.companies())


def volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard deviation of the close over each ticker's last 30, 90 and 180 bars.

    Comparing the three windows shows whether volatility has recently risen or fallen.
    """
    dataset = Dataset(spark, data_dir)
    return prices.volatility(dataset.bars("close"), dataset.companies())


def drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's percentage drawdown from the ticker's running maximum close.

    This is the loss on a position bought at the peak.
    """
    dataset = Dataset(spark, data_dir)
    return prices.drawdown(dataset.bars("close"), dataset.companies())


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average and total volume per ticker and month.

    This tracks each ticker's liquidity over time.
    """
    dataset = Dataset(spark, data_dir)
    return volume.monthly_volume(dataset.bars("volume"), dataset.companies())


def volume_vs_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare volume with its 30-bar moving average and flag volume spikes.

    A price move on high volume is usually driven by news.
    """
    dataset = Dataset(spark, data_dir)
    return volume.volume_vs_price(dataset.bars("close", "volume"), dataset.companies())


def sector_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average close per sector and date, and its change since the sector's first date.

    This shows which sectors lead or lag the market.
    """
    dataset = Dataset(spark, data_dir)
    return sectors.sector_comparison(dataset.bars("close"), dataset.companies())


def best_worst_performers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Rank active tickers by 30-day return, and include their 90-day and 180-day returns.

    Stale tickers are excluded so that an old price is not mistaken for a current one.
    """
    dataset = Dataset(spark, data_dir)
    return performance.best_worst_performers(
        dataset.valid_rows(), dataset.companies(), as_of
    )

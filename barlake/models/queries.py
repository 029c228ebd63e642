"""Queries that fit the models to a directory of input tables. Test metrics are logged."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barlake.defaults import RECENT_AFTER, TEST_FROM
from barlake.models import factors, forecasts, garch, profiles, risk_parity, sectors
from barlake.sources.dataset import Dataset


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's loading on the dominant common factor of returns.

    Shows how much of the variation in returns the market explains, without relying on a benchmark.
    """
    return factors.market_factor(Dataset(spark, data_dir).valid_rows())


def watchlist_risk_parity(
    spark: SparkSession, data_dir: str, after: date = RECENT_AFTER
) -> DataFrame:
    """Compute risk parity weights for every watchlist from the returns after a given date.

    With equal weights, the most volatile member would dominate the watchlist's performance.
    """
    dataset = Dataset(spark, data_dir)
    return risk_parity.compute_risk_parity_weights(
        dataset.valid_rows(), dataset.watchlists(), after
    )


def risk_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers into five groups with similar return, volatility and drawdown.

    The clusters compare tickers by price behavior rather than by industry.
    """
    return profiles.cluster_risk_profiles(Dataset(spark, data_dir).bars("close"))


def volatility_forecast(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Return the predicted and realized volatility of the next 20 returns, for bars from `test_from` onward.

    The trailing volatility of the last 30 returns is included as a baseline.
    """
    return forecasts.volatility_forecast(
        Dataset(spark, data_dir).bars("close"), test_from
    ).rows


def volume_spike_forecast(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Predict the probability of a high-volume signal on the next bar, for bars from `test_from` onward.

    Large orders are best placed on days with high expected volume.
    """
    return forecasts.volume_spike_forecast(
        Dataset(spark, data_dir).bars("close", "volume"), test_from
    ).rows


def return_direction_forecast(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Predict the probability of a higher close on the next bar, from `test_from` through each ticker's latest bar.

    The test score measures whether the dashboard's indicators have any next-day predictive power.
    """
    bars = Dataset(spark, data_dir).bars("close", "volume")
    return forecasts.direction_forecast(bars, test_from, pending=True).rows


def sector_classifier(
    spark: SparkSession, data_dir: str, hold_out_before: str = "G"
) -> DataFrame:
    """Predict sectors for unlabelled tickers and for a holdout set of tickers that sort before `hold_out_before`.

    Tickers without a sector are missing from every sector report.
    """
    dataset = Dataset(spark, data_dir)
    return sectors.predict_sectors(
        dataset.bars("close"), dataset.companies(), col("ticker") < hold_out_before
    ).rows


def conditional_volatility_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GARCH(1,1) parameters and the next-day volatility forecast per ticker.

    Volatility clusters in time, so next-day risk depends on the last few days.
    """
    return garch.fit_garch(Dataset(spark, data_dir).valid_rows())

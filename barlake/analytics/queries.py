"""Market analytics queries over a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barlake.analytics import backtests, history, intraday, market, peers, trends
from barlake.defaults import MARKET_FUND, RECENT_AFTER
from barlake.sources.dataset import Dataset


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the open, high, low, close, volume and return per ticker and month.

    Serves long-range charts and month-end reports with about a twentieth of the daily rows.
    """
    return history.monthly_bars(Dataset(spark, data_dir).bars())


def forward_filled_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the last valid close over every trading day between a ticker's first and last bar.

    Portfolio valuation requires a price for every holding on every day.
    """
    dataset = Dataset(spark, data_dir)
    return history.forward_fill_closes(dataset.bars("close"), dataset.history())


def split_adjusted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust valid bars for splits inferred from their prices.

    Without adjustment, a two-for-one split appears as a 50% loss in returns and drawdowns.
    """
    return history.adjust_for_splits(Dataset(spark, data_dir).bars())


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which the 30-bar moving average crosses the 90-bar moving average.

    A crossover is a common trend reversal signal.
    """
    return trends.crossovers(Dataset(spark, data_dir).bars("close"))


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drawdown episode with its peak, trough and recovery.

    The duration of a drawdown matters as much as its depth.
    """
    return trends.drawdown_episodes(Dataset(spark, data_dir).bars("close"))


def yearly_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 52-week high and low close at each bar, flagging new highs and lows.

    Breakout screens look for closes outside the past year's range.
    """
    return trends.yearly_high_low(Dataset(spark, data_dir).bars("close"))


def exponential_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages of the close with spans of 30 and 90 bars.

    They react faster than simple moving averages and do not jump when an old bar leaves the window.
    """
    return trends.exponential_averages(Dataset(spark, data_dir).valid_rows())


def benchmark_beta(
    spark: SparkSession, data_dir: str, benchmark: str = MARKET_FUND
) -> DataFrame:
    """Compute beta, alpha and correlation against the benchmark, per ticker and year.

    Separates a ticker's systematic return from its idiosyncratic return.
    """
    return market.yearly_beta(Dataset(spark, data_dir).bars("close"), benchmark)


def sector_chained_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a compounded equal-weight index per sector, with daily advancers and decliners.

    Unlike an average of prices, the index does not jump when its constituents change.
    """
    dataset = Dataset(spark, data_dir)
    return market.sector_chained_index(dataset.bars("close"), dataset.companies())


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and top five losers of each day.

    Provides the headline list for a daily market report.
    """
    dataset = Dataset(spark, data_dir)
    return market.top_movers(dataset.bars("close"), dataset.companies())


def volume_spike_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five-bar forward returns after high-volume and normal-volume days, per sector.

    Tests whether the high-volume signal has predictive value.
    """
    dataset = Dataset(spark, data_dir)
    return market.spike_follow_through(
        dataset.bars("close", "volume"), dataset.companies()
    )


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traded value per month and currency, broken down by sector and industry.

    Shows where trading is concentrated, without summing across currencies.
    """
    dataset = Dataset(spark, data_dir)
    return market.turnover_rollup(dataset.bars("close", "volume"), dataset.companies())


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of each sector's daily returns.

    The low percentiles are the sector's one-day value at risk.
    """
    dataset = Dataset(spark, data_dir)
    return market.return_quantiles(dataset.bars("close"), dataset.companies())


def intraday_running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running volume, volume-weighted average price (VWAP) and drawdown at each trade.

    Running VWAP is the standard benchmark for execution quality.
    """
    return intraday.running_vwap(Dataset(spark, data_dir).ticks())


def approx_active_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trades and estimate distinct tickers per hour and per day.

    A sudden drop indicates a partial feed outage.
    """
    return intraday.active_tickers(Dataset(spark, data_dir).ticks())


def top_correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's five most correlated peers within its industry.

    These are candidates for comparison or hedging.
    """
    dataset = Dataset(spark, data_dir)
    return peers.top_peers(dataset.valid_rows(), dataset.companies())


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers connected by correlations of at least 0.8.

    Holding several tickers from one cluster provides little diversification.
    """
    return peers.correlation_clusters(Dataset(spark, data_dir).valid_rows())


def approx_correlated_pairs(
    spark: SparkSession, data_dir: str, after: date = RECENT_AFTER
) -> DataFrame:
    """Find pairs whose recent returns have a correlation of at least 0.85, without an all-pairs comparison.

    Scales to universes where the full correlation matrix is too expensive to compute.
    """
    return peers.find_correlated_pairs(Dataset(spark, data_dir).valid_rows(), after)


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tickers into quintiles by 30-day return each month and compute each quintile's next-month return.

    A ranking of top performers is only useful if their performance tends to persist.
    """
    return backtests.backtest_momentum(Dataset(spark, data_dir).bars("close"))


def value_at_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's one-day 99% value at risk from the preceding 250 returns, with the running breach rate.

    A breach rate well above 1% indicates that a ticker's history understates its risk.
    """
    return backtests.rolling_value_at_risk(Dataset(spark, data_dir).valid_rows())

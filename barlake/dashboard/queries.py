"""Dashboard queries that run on a directory of input tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barlake.dashboard import analysis, overview, risk
from barlake.defaults import AS_OF, DASHBOARD_TICKERS
from barlake.schemas import PRICE_COLUMNS
from barlake.sources.dataset import Dataset


def performer_leaderboard(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Rank active tickers by 30-day return, highest first.

    A condensed version of the performers view that shows the past month's top performers.
    """
    dataset = Dataset(spark, data_dir)
    return overview.leaderboard(dataset.valid_rows(), dataset.companies(), as_of)


def period_kpis(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute each ticker's mean return, Sharpe ratio and maximum drawdown over the last 30, 90 and 180 days.

    The risk metrics provide the context needed to compare returns.
    """
    dataset = Dataset(spark, data_dir)
    return overview.period_kpis(dataset.valid_rows(), dataset.companies(), as_of)


def period_kpi_cards(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the mean return, mean Sharpe ratio and maximum drawdown across all tickers for each period.

    These are the three KPI cards at the top of the overview page. Splits and bad prices are corrected and counted.
    """
    dataset = Dataset(spark, data_dir)
    return overview.kpi_cards(dataset.bars(*PRICE_COLUMNS), dataset.companies(), as_of)


def period_cumulative_returns(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute every ticker's cumulative returns from the start of each of the three periods.

    The overview chart must be rebased whenever a different period is selected.
    """
    dataset = Dataset(spark, data_dir)
    return overview.period_cumulative_returns(
        dataset.valid_rows(), dataset.companies(), as_of
    )


def ranked_performance_table(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Rank tickers by return for each of the three periods and include their maximum drawdown.

    All periods are in one table, so selecting a period only requires a filter.
    """
    dataset = Dataset(spark, data_dir)
    return overview.ranked_performance(dataset.valid_rows(), dataset.companies(), as_of)


def watchlist_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily equal-weight index for each watchlist.

    Used to compare a watchlist's overall performance with its members. Splits and bad prices do not affect the index.
    """
    dataset = Dataset(spark, data_dir)
    return overview.watchlist_performance(
        dataset.bars(*PRICE_COLUMNS), dataset.watchlists()
    )


def ticker_deep_dive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the close, moving averages, drawdown and volume signal for every bar.

    Computes the data for all three per-ticker charts on the analysis page in a single pass.
    """
    dataset = Dataset(spark, data_dir)
    return analysis.deep_dive(dataset.bars("close", "volume"), dataset.companies())


def last_ten_returns(
    spark: SparkSession, data_dir: str, ticker: str = DASHBOARD_TICKERS[0]
) -> DataFrame:
    """Return the ten most recent daily returns for a ticker.

    This lookup reads only that ticker's bars.
    """
    dataset = Dataset(spark, data_dir)
    return analysis.latest_returns(dataset.bars("close"), dataset.companies(), ticker)


def volatility_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tickers by the standard deviation of their last 30 closes.

    The risk page lists the most volatile tickers first, with longer windows for comparison.
    """
    dataset = Dataset(spark, data_dir)
    return risk.volatility_ranking(dataset.bars("close"), dataset.companies())


def sector_period_returns(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each sector's one-month, three-month and year-to-date returns.

    Shows whether the leading sector changes with the time horizon.
    """
    dataset = Dataset(spark, data_dir)
    return risk.sector_period_returns(dataset.valid_rows(), dataset.companies(), as_of)


def pair_correlation_lookup(
    spark: SparkSession,
    data_dir: str,
    one: str = DASHBOARD_TICKERS[0],
    other: str = DASHBOARD_TICKERS[1],
) -> DataFrame:
    """Compute the return correlation of two tickers, given in either order.

    The result matches the correlation view, but only the bars of these two tickers are read.
    """
    return risk.ticker_correlations(
        Dataset(spark, data_dir).bars("close"), [one, other]
    )


def correlation_heatmap(
    spark: SparkSession, data_dir: str, tickers: Sequence[str] = DASHBOARD_TICKERS
) -> DataFrame:
    """Build the correlation matrix for the dashboard's tickers.

    The matrix keeps its shape when a ticker has no bars, so the layout stays stable.
    """
    return risk.correlation_heatmap(Dataset(spark, data_dir).bars("close"), tickers)


def watchlist_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a long-format correlation matrix for each watchlist.

    The cost scales with the watchlist sizes rather than quadratically with the total number of tickers.
    """
    dataset = Dataset(spark, data_dir)
    return risk.watchlist_correlations(dataset.valid_rows(), dataset.watchlists())

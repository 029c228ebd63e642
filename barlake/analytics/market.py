"""Cross-sectional analytics: benchmark comparisons, sector aggregates and daily rankings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    expr,
    lead,
    lit,
    map_from_arrays,
    percentile_approx,
    row_number,
    struct,
    try_divide,
    var_pop,
    when,
    year,
)

from barlake.functions.dates import truncate_to_month
from barlake.functions.numeric import (
    pct_change,
    pearson,
    round_half_up,
    is_non_constant,
)
from barlake.gold.companies import with_company, with_sector
from barlake.operators.calendar import broadcast_daily
from barlake.operators.ranking import compute_medians
from barlake.operators.rolling import (
    ticker_window,
    returns,
    with_index_level,
    with_volume_signal,
)
from barlake.session import checkpoint

PERCENTILES = (1, 5, 50, 95, 99)


def yearly_beta(bars: DataFrame, benchmark: str) -> DataFrame:
    """Fit a least-squares regression of daily returns on the `benchmark` ticker's returns, per ticker and year."""
    is_benchmark = col("ticker") == benchmark
    market_returns = returns(bars.filter(is_benchmark)).selectExpr(
        "date", "daily_return AS market_return"
    )
    joined = returns(bars.filter(~is_benchmark)).join(
        broadcast_daily(market_returns), "date"
    )
    slope = try_divide(
        covar_pop("daily_return", "market_return"), var_pop("market_return")
    )
    beta = when(is_non_constant("market_return"), slope)
    return joined.groupBy("ticker", year("date").alias("calendar_year")).agg(
        count("*").alias("common_days"),
        beta.alias("beta"),
        (avg("daily_return") - beta * avg("market_return")).alias("alpha"),
        pearson("daily_return", "market_return").alias("correlation"),
    )


def sector_chained_index(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Compound mean daily returns into an equal-weight index per sector (base 100), with daily breadth."""
    daily_return = col("daily_return")
    sector_days = with_sector(returns(bars), companies).groupBy("sector", "date")
    breadth = sector_days.agg(
        count("*").alias("ticker_count"),
        count_if(daily_return > 0).alias("advancers"),
        count_if(daily_return < 0).alias("decliners"),
        avg(daily_return).alias("mean_return"),
    )
    return with_index_level(breadth, "sector")


def top_movers(bars: DataFrame, companies: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each day's top gainers and losers by rounded return, breaking ties by ascending ticker.

    Spark keeps only `top_n` rows per day and side in each task before the shuffle. Company names are joined last.
    """
    return_pct = col("daily_return_pct")
    daily_returns = with_company(returns(bars), companies).withColumn(
        "daily_return_pct", round_half_up(col("daily_return") * 100)
    )
    movers = daily_returns.filter(return_pct != 0).withColumn(
        "side", when(return_pct > 0, "gainer").otherwise("loser")
    )
    rank = row_number().over(
        Window.partitionBy("date", "side").orderBy(F.abs(return_pct).desc(), "ticker")
    )
    top_ranked = movers.withColumn("place", rank).filter(col("place") <= top_n)
    return with_company(top_ranked, companies, "company_name").select(
        "date", "side", "place", "ticker", "company_name", "daily_return_pct"
    )


def spike_follow_through(
    bars: DataFrame, companies: DataFrame, horizon: int = 5
) -> DataFrame:
    """Summarize forward returns over `horizon` bars per sector and volume signal. The median is exact."""
    signals = with_volume_signal(bars).withColumn(
        "later_close", lead("close", horizon).over(ticker_window())
    )
    forward_returns = checkpoint(
        with_company(
            signals.filter("later_close IS NOT NULL"), companies, "sector"
        ).select(
            struct("sector", "volume_signal").alias("group"),
            pct_change("later_close", "close").alias("move"),
        )
    )
    group_stats = forward_returns.groupBy("group").agg(
        count("*").alias("bar_count"),
        expr("count_if(move > 0) / count(*)").alias("up_share"),
        avg("move").alias("avg_move_pct"),
    )
    summary = group_stats.join(
        compute_medians(forward_returns, "move", "median_move_pct", by="group"), "group"
    )
    return summary.select("group.*", *summary.columns[1:])


def turnover_rollup(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Roll up monthly traded value per currency at the "industry", "sector" and "currency" levels.

    Values are never summed across currencies. Bars are pre-aggregated by ticker and month, so the row count
    equals the distinct ticker count.
    """
    ticker_months = bars.groupBy(
        "ticker", truncate_to_month("date").alias("month")
    ).agg(count("*").alias("bars"), F.sum(col("close") * col("volume")).alias("value"))
    group_keys = ["month", "currency", "sector", "industry"]
    enriched = with_company(ticker_months, companies, *group_keys[1:])
    rollup = enriched.groupingSets(
        [group_keys, group_keys[:3], group_keys[:2]], *group_keys
    ).agg(
        expr(
            "CASE grouping_id() WHEN 0 THEN 'industry' WHEN 1 THEN 'sector' ELSE 'currency' END"
        ).alias("level"),
        count("*").alias("ticker_count"),
        F.sum("bars").alias("bar_count"),
        F.sum("value").alias("turnover"),
    )
    return rollup.select(
        "month",
        "currency",
        "level",
        "sector",
        "industry",
        "ticker_count",
        "bar_count",
        "turnover",
    )


def return_quantiles(
    bars: DataFrame,
    companies: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate daily return percentiles per sector with a mergeable sketch. Rank error is at most 1/`accuracy`."""
    estimates = percentile_approx(
        "daily_return", [percentile / 100 for percentile in percentiles], accuracy
    )
    by_sector = with_sector(returns(bars), companies).groupBy("sector")
    sector_stats = by_sector.agg(
        count("*").alias("return_count"), estimates.alias("quantiles")
    )
    quantiles = explode(map_from_arrays(lit(list(percentiles)), "quantiles")).alias(
        "percentile", "daily_return"
    )
    return sector_stats.select("*", quantiles).select(
        "sector", "percentile", "return_count", "daily_return"
    )

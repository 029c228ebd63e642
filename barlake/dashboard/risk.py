"""Volatility ranking, sector returns and pairwise ticker correlations for the risk page."""

from collections.abc import Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    get,
    least,
    lit,
    row_number,
    stddev_samp,
    when,
)

from barlake.functions.dates import period_starts
from barlake.functions.numeric import pearson, round_half_up
from barlake.gold.companies import with_company
from barlake.gold.performance import period_returns
from barlake.gold.prices import VOLATILITY_WINDOWS
from barlake.gold.sectors import sector_levels
from barlake.operators.correlation import BLOCK_SIZE, map_tiles, mirrored
from barlake.operators.ranking import with_rank
from barlake.operators.rolling import returns
from barlake.operators.series import pack_returns
from barlake.operators.versions import deduplicate_bars
from barlake.session import checkpoint
from barlake.sources.frames import create_dataframe


def volatility_ranking(
    bars: DataFrame,
    companies: DataFrame,
    window_sizes: Sequence[int] = VOLATILITY_WINDOWS,
) -> DataFrame:
    """Compute each ticker's price volatility at its latest bar, ranked by the rounded value for the first window."""
    recency_window = Window.partitionBy("ticker").orderBy(desc("date"))
    recent_df = bars.withColumn("age", row_number().over(recency_window)).filter(
        col("age") <= max(window_sizes)
    )
    volatility_exprs = {
        f"volatility_{size}d": round_half_up(
            stddev_samp(when(col("age") <= size, col("close")))
        )
        for size in window_sizes
    }
    latest_df = recent_df.groupBy("ticker").agg(
        F.max("date").alias("date"),
        *(expr.alias(name) for name, expr in volatility_exprs.items()),
    )
    enriched_df = with_company(checkpoint(latest_df), companies, "sector").select(
        "ticker", "sector", "date", *volatility_exprs
    )
    return with_rank(enriched_df, f"volatility_{window_sizes[0]}d", "volatility_rank")


def sector_period_returns(
    bars: DataFrame, companies: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute the one-month, three-month and year-to-date change in each sector's mean close.

    Duplicate bars do not affect the result. Bars before the longest period only determine which sectors exist,
    so map-side aggregation collapses them into one null row per ticker before the shuffle.
    """
    earliest_start = least(*period_starts(as_of).values())
    masked_columns = {
        name: when(col("date") >= earliest_start, col(name))
        for name in ("date", "close")
    }
    levels_df = sector_levels(
        deduplicate_bars(bars.withColumns(masked_columns), "close"), companies
    )
    returns_df = levels_df.groupBy("sector").agg(*period_returns("level", as_of))
    return returns_df.select(
        "sector", "one_month_return_pct", "three_month_return_pct", "ytd_return_pct"
    )


def ticker_correlations(bars: DataFrame, tickers: Sequence[str]) -> DataFrame:
    """Compute the correlation view's rows for a small set of `tickers`, reading only their bars."""
    symbols = sorted(set(tickers))
    if len(symbols) < 2:
        raise ValueError("correlating takes at least two different tickers")
    return_exprs = (
        F.max(when(col("ticker") == symbol, col("daily_return"))) for symbol in symbols
    )
    daily_df = (
        returns(bars.filter(col("ticker").isin(symbols)))
        .groupBy("date")
        .agg(array(*return_exprs).alias("returns"))
    )
    index_pairs_sql = ", ".join(
        f"({i}, {j})" for i, j in combinations(range(len(symbols)), 2)
    )
    pairs_df = daily_df.selectExpr(
        "returns", f"inline(array({index_pairs_sql})) AS (a, b)"
    )
    complete_pairs_df = pairs_df.selectExpr(
        "a", "b", "returns[a] AS x", "returns[b] AS y"
    ).filter("x IS NOT NULL AND y IS NOT NULL")
    return (
        complete_pairs_df.groupBy("a", "b")
        .agg(round_half_up(pearson("x", "y"), 4).alias("correlation"))
        .select(
            get(lit(symbols), "a").alias("ticker_a"),
            get(lit(symbols), "b").alias("ticker_b"),
            "correlation",
        )
    )


def correlation_heatmap(bars: DataFrame, tickers: Sequence[str]) -> DataFrame:
    """Build a correlation matrix with one row and one lowercase column per ticker, including tickers with no bars."""
    pairs_df = mirrored(ticker_correlations(bars, tickers))
    cells_df = pairs_df.union(
        create_dataframe(
            bars.sparkSession,
            [(ticker, ticker, 1.0) for ticker in tickers],
            pairs_df.schema,
        )
    )
    pivot_exprs = (
        F.max(when(col("ticker_b") == ticker, col("correlation"))).alias(ticker.lower())
        for ticker in tickers
    )
    return cells_df.groupBy(col("ticker_a").alias("ticker")).agg(*pivot_exprs)


def watchlist_correlations(
    bars: DataFrame, watchlists: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute each watchlist's full correlation matrix in long format: n^2 rows for n members, with or without bars."""
    members_df = watchlists.select(
        col("watchlist_id").alias("group"), "ticker"
    ).distinct()
    pairs_df = map_tiles(
        pack_returns(bars),
        lambda tile: tile.pairs(tile.once(with_self=True)),
        members=members_df,
        popular_members=True,
        block_size=block_size,
    )
    correlations_df = pairs_df.withColumn(
        "correlation", F.expr("if(ticker_a = ticker_b, 1D, correlation)")
    )
    return mirrored(correlations_df).withColumnRenamed("group", "watchlist_id")

"""KPIs and rankings for each selectable period on the overview page.

Duplicate bars do not affect the results, except in the two cross-ticker aggregates, which clean the closes first.
"""

from collections.abc import Sequence
from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    first,
    inline,
    last,
    lead,
    lit,
    map_from_arrays,
    max_by,
    pmod,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
)

from barlake.analytics.history import clean_closes
from barlake.functions.dates import days_before
from barlake.functions.numeric import change, pct_change, round_half_up, is_non_constant
from barlake.gold.companies import with_company
from barlake.gold.performance import PERIOD_DAYS, best_worst_performers, close_as_of
from barlake.operators import rolling
from barlake.operators.ranking import with_rank
from barlake.operators.series import with_series
from barlake.operators.sizing import repartition_by_key
from barlake.operators.skew import find_hot_keys
from barlake.session import checkpoint

# Approximate number of watchlist members whose returns are aggregated in one task.
MEMBERS_PER_TASK = 2_500


def leaderboard(
    bars: DataFrame, companies: DataFrame, as_of: date | None = None, days: int = 30
) -> DataFrame:
    """Rank active tickers by their return over the last `days` days."""
    ranked_df = best_worst_performers(bars, companies, as_of, [days])
    return ranked_df.select(
        "ticker", "company_name", f"return_{days}d_pct", "rank_best"
    ).orderBy("rank_best")


def period_kpis(
    bars: DataFrame,
    companies: DataFrame,
    as_of: date | None = None,
    periods: Sequence[int] = PERIOD_DAYS,
) -> DataFrame:
    """Compute the mean return, Sharpe ratio and maximum drawdown for each ticker and period with at least one bar.

    The Sharpe ratio is daily and assumes a zero risk-free rate. A period's first return uses the last close
    before the period, but its drawdown only considers peaks within the period.
    """
    cutoffs = {days: days_before(as_of, days) for days in periods}
    closes_df = rolling.get_closes_since(
        bars.filter(col("date") <= days_before(as_of, 0)), cutoffs[max(periods)]
    )

    def build_period_metrics(days: int) -> Column:
        daily_return = when(col("date") > cutoffs[days], col("daily_return"))
        return struct(
            lit(days).alias("period_days"),
            count(daily_return).alias("return_count"),
            (avg(daily_return) * 100).alias("avg_return_pct"),
            when(
                is_non_constant(daily_return),
                try_divide(avg(daily_return), stddev_samp(daily_return)),
            ).alias("sharpe"),
            _max_drawdown(days).alias("max_drawdown_pct"),
        )

    by_ticker = _with_period_peaks(rolling.with_returns(closes_df), cutoffs).groupBy(
        "ticker"
    )
    wide_df = with_company(
        by_ticker.agg(array(*map(build_period_metrics, periods)).alias("periods")),
        companies,
    )
    return wide_df.select("ticker", inline("periods")).filter(
        "max_drawdown_pct IS NOT NULL"
    )


def kpi_cards(
    bars: DataFrame,
    companies: DataFrame,
    as_of: date | None = None,
    periods: Sequence[int] = PERIOD_DAYS,
) -> DataFrame:
    """Aggregate `period_kpis` across tickers into the mean return, mean Sharpe ratio and maximum drawdown per period.

    A single bad price could dominate all three, so they use `clean_closes`; `repaired_bars` counts the corrections.
    """
    closes_df = clean_closes(bars).withColumn(
        "next_date", lead("date").over(rolling.ticker_window())
    )
    recent_df = checkpoint(
        closes_df.filter(
            coalesce("next_date", "date") > days_before(as_of, max(periods))
        )
    )
    by_period = period_kpis(recent_df, companies, as_of, periods).groupBy("period_days")

    def count_in_period(days: int) -> Column:
        return count_if(
            (col("date") > days_before(as_of, days))
            & (col("date") <= days_before(as_of, 0))
        )

    period_counts = map_from_arrays(
        lit(list(periods)), array(*map(count_in_period, periods))
    )
    repaired_counts = (
        with_company(recent_df.filter("repaired"), companies)
        .agg(period_counts)
        .scalar()
    )
    return by_period.agg(
        count("*").alias("ticker_count"),
        avg("avg_return_pct").alias("avg_return_pct"),
        avg("sharpe").alias("avg_sharpe"),
        F.min("max_drawdown_pct").alias("max_drawdown_pct"),
    ).withColumn("repaired_bars", element_at(repaired_counts, col("period_days")))


def period_cumulative_returns(
    bars: DataFrame,
    companies: DataFrame,
    as_of: date | None = None,
    periods: Sequence[int] = PERIOD_DAYS,
) -> DataFrame:
    """Compute cumulative returns from the last close before each period, falling back to the ticker's first close."""
    cutoffs = {days: days_before(as_of, days) for days in periods}
    closes_df = rolling.get_closes_since(
        bars.filter(col("date") <= days_before(as_of, 0)), cutoffs[max(periods)]
    )

    def build_period_baseline(days: int) -> Column:
        cutoff_close = last(
            when(col("date") <= cutoffs[days], col("close")), ignorenulls=True
        )
        base_close = coalesce(
            cutoff_close.over(rolling.cumulative_window()),
            first("close").over(rolling.cumulative_window()),
        )
        return struct(
            lit(days).alias("period_days"),
            cutoffs[days].alias("cutoff"),
            base_close.alias("base"),
        )

    baselines_df = with_company(
        closes_df.withColumn("periods", array(*map(build_period_baseline, periods))),
        companies,
    )
    in_period_df = baselines_df.select(*closes_df.columns, inline("periods")).filter(
        "date > cutoff"
    )
    return in_period_df.select(
        "period_days",
        "ticker",
        "date",
        "close",
        round_half_up(pct_change("close", "base")).alias("cumulative_return_pct"),
    )


def ranked_performance(
    bars: DataFrame,
    companies: DataFrame,
    as_of: date | None = None,
    periods: Sequence[int] = PERIOD_DAYS,
) -> DataFrame:
    """Rank active tickers by return within each period and include their maximum drawdown."""
    cutoffs = {days: days_before(as_of, days) for days in periods}

    def build_period_metrics(days: int) -> Column:
        return struct(
            lit(days).alias("period_days"),
            change(max_by("close", "date"), close_as_of(cutoffs[days])).alias("gain"),
            _max_drawdown(days).alias("max_drawdown_pct"),
        )

    by_ticker = _with_period_peaks(
        rolling.get_closes_since(bars, cutoffs[max(periods)]), cutoffs
    ).groupBy("ticker")
    wide_df = checkpoint(
        by_ticker.agg(
            F.max("date").alias("last_date"),
            array(*map(build_period_metrics, periods)).alias("periods"),
        )
    )
    is_active = col("last_date") == wide_df.agg(F.max("last_date")).scalar()
    active_df = with_company(
        wide_df.filter(is_active), companies, "company_name", "sector"
    )
    long_df = active_df.select("ticker", "company_name", "sector", inline("periods"))
    return with_rank(
        long_df, "gain", "period_rank", by=["period_days"], nulls_first=True
    ).select(
        "period_days",
        "ticker",
        "company_name",
        "sector",
        round_half_up(col("gain") * 100).alias("return_pct"),
        round_half_up("max_drawdown_pct").alias("max_drawdown_pct"),
        "period_rank",
    )


def watchlist_performance(bars: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Average the available member returns per watchlist and date, and compound them into a base-100 index.

    Returns are computed from `clean_closes`, and `repaired_bars` counts the members whose bar was corrected.
    """
    returns_by_ticker = (
        rolling.with_returns(clean_closes(bars))
        .filter("prev_close IS NOT NULL")
        .groupBy("ticker")
    )
    series_df = returns_by_ticker.agg(
        collect_list(struct("date", "daily_return", "repaired")).alias("days")
    )
    memberships_df = watchlists.select("watchlist_id", "ticker").distinct()
    members_df = _partition_by_watchlist(
        with_series(memberships_df, series_df), memberships_df
    )
    by_watchlist_date = members_df.select("watchlist_id", inline("days")).groupBy(
        "watchlist_id", "date"
    )
    mean_returns_df = by_watchlist_date.agg(
        count("*").alias("ticker_count"),
        count_if("repaired").alias("repaired_bars"),
        avg("daily_return").alias("mean_return"),
    )
    return rolling.with_index_level(mean_returns_df, "watchlist_id")


def _partition_by_watchlist(members: DataFrame, memberships_df: DataFrame) -> DataFrame:
    """Repartition the packed series in `members` by watchlist, so each task aggregates only a few watchlists.

    Watchlists that are too large for one task are salted and partially aggregated first.
    """
    num_partitions = ceil(memberships_df.count() / MEMBERS_PER_TASK)
    hot_keys_df = find_hot_keys(memberships_df, ["watchlist_id"], MEMBERS_PER_TASK)
    if hot_keys_df is None:
        return repartition_by_key(members, num_partitions, "watchlist_id")
    salt = pmod(xxhash64("ticker"), coalesce("_pieces", lit(1)))
    return repartition_by_key(
        members.join(hot_keys_df, "watchlist_id", "left").withColumn("piece", salt),
        num_partitions,
        "watchlist_id",
        "piece",
    )


def _with_period_peaks(closes_df: DataFrame, cutoffs: dict[int, Column]) -> DataFrame:
    """Add `peak_<days>`, the running maximum close after each cutoff. It is null on or before the cutoff."""
    return closes_df.withColumns(
        {
            f"peak_{days}": F.max(when(col("date") > cutoff, col("close"))).over(
                rolling.cumulative_window()
            )
            for days, cutoff in cutoffs.items()
        }
    )


def _max_drawdown(days: int) -> Column:
    return F.min(pct_change("close", f"peak_{days}"))

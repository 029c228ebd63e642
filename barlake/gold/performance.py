"""Performance views with one row per ticker, relative to an as-of date that defaults to the query date.

Closes are selected by aggregation, so the bars are never sorted or shuffled and duplicates do not affect results.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_first, max_by, min_by, when

from barlake.functions.dates import days_before, period_starts
from barlake.functions.numeric import change, pct_change, round_half_up
from barlake.gold.companies import with_company
from barlake.operators.ranking import with_rank

PERIOD_DAYS = (30, 90, 180)


def period_returns(value_col: str, as_of: date | None) -> list[Column]:
    """Build aggregates for the percentage change in `value_col` from each calendar period's first row to the latest."""

    def return_since(start: Column) -> Column:
        base = min_by(value_col, when(col("date") >= start, col("date")))
        return round_half_up(pct_change(max_by(value_col, "date"), base))

    return [
        return_since(start).alias(f"{period}_return_pct")
        for period, start in period_starts(as_of).items()
    ]


def performance_summary(
    bars: DataFrame, companies: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute each ticker's latest price, even if stale, and its year-to-date, one-month and three-month returns."""
    summary = bars.groupBy("ticker").agg(
        round_half_up(max_by("close", "date")).alias("current_price"),
        *period_returns("close", as_of),
    )
    enriched = with_company(summary, companies, "company_name", "sector")
    return enriched.select("ticker", "company_name", "sector", *summary.columns[1:])


def best_worst_performers(
    bars: DataFrame,
    companies: DataFrame,
    as_of: date | None = None,
    periods: Sequence[int] = PERIOD_DAYS,
) -> DataFrame:
    """Rank the tickers that traded on the dataset's latest date by their return over the first of `periods`.

    A period's base price is the last close on or before its start. Tickers without enough history rank first.
    """
    cutoffs = {f"close_{days}d": days_before(as_of, days) for days in periods}
    # Pre-aggregate to the last close per interval between cutoffs, so the output rows and ranking share one scan.
    interval_index = sum(
        (col("date") > cutoff).cast("int") for cutoff in cutoffs.values()
    )
    interval_closes = bars.groupBy("ticker", interval_index).agg(
        F.max("date").alias("date"), max_by("close", "date").alias("close")
    )
    closes = interval_closes.groupBy("ticker").agg(
        F.max("date").alias("last_date"),
        max_by("close", "date").alias("latest_close"),
        *(close_as_of(cutoff).alias(name) for name, cutoff in cutoffs.items()),
    )
    active_tickers = with_company(
        closes.filter(col("last_date") == _last_date(interval_closes)),
        companies,
        "company_name",
        "sector",
    )
    ranked = with_rank(
        active_tickers,
        change("latest_close", f"close_{periods[0]}d"),
        "rank_best",
        nulls_first=True,
    )
    return ranked.select(
        "ticker",
        "company_name",
        "sector",
        *(round_half_up(name).alias(name) for name in ("latest_close", *cutoffs)),
        *(
            round_half_up(pct_change("latest_close", f"close_{days}d")).alias(
                f"return_{days}d_pct"
            )
            for days in periods
        ),
        "rank_best",
    ).orderBy(desc_nulls_first(f"return_{periods[0]}d_pct"))


def close_as_of(cutoff: Column) -> Column:
    """Build an aggregate for the last close on or before `cutoff`, regardless of age, or null if there is none."""
    return max_by("close", when(col("date") <= cutoff, col("date")))


def _last_date(interval_closes: DataFrame) -> Column:
    """Return the latest date across all tickers as a scalar subquery.

    The filter removes no rows. It gives the subquery the same shuffle as the outer query, so Spark reuses
    the exchange instead of rescanning the bars.
    """
    return (
        interval_closes.filter("ticker IS NOT NULL AND close IS NOT NULL")
        .agg(F.max("date"))
        .scalar()
    )

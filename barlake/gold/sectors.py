"""Views that compare sectors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, first

from barlake.functions.numeric import pct_change, round_half_up
from barlake.gold.companies import with_sector


def sector_levels(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute `level`, the unweighted average close per sector and date. The output is small even for large sectors."""
    return (
        with_sector(bars, companies)
        .groupBy("sector", "date")
        .agg(avg("close").alias("level"))
    )


def sector_comparison(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute each sector's daily average close and cumulative return, sorted by date and sector.

    Tickers entering or leaving a sector shift the average; `analytics.market.sector_chained_index` avoids this.
    """
    base = first("level").over(Window.partitionBy("sector").orderBy("date"))
    levels = sector_levels(bars, companies).withColumn("base", base)
    return levels.select(
        "date",
        "sector",
        round_half_up("level").alias("avg_close"),
        round_half_up(pct_change("level", "base")).alias("sector_return_pct"),
    ).orderBy("date", "sector")

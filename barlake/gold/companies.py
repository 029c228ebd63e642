"""Joins with the company dimension.

The dimension grows with the number of tickers, so no broadcast hint is used. Spark broadcasts it automatically
when it is small enough, and otherwise reuses the ticker partitioning from upstream window functions.
"""

from pyspark.sql import DataFrame


def with_company(df: DataFrame, companies: DataFrame, *attributes: str) -> DataFrame:
    """Inner join `companies` on ticker to add the given attribute columns."""
    return df.join(companies.select("ticker", *attributes), "ticker")


def with_sector(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add the `sector` column, dropping tickers with no known sector."""
    return with_company(df, companies.filter("sector IS NOT NULL"), "sector")

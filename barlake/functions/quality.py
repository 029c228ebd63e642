"""Data quality rules for bars and trades."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from barlake.schemas import PRICE_COLUMNS

VALID = "valid"

# Maps each status to its failure condition, in order of precedence. Comparisons with null never match,
# so a null high, low or volume is allowed. The open is not checked against the high-low range.
VALIDATION_RULES = {
    "invalid_null": "open IS NULL OR close IS NULL",
    "invalid_price": "open <= 0 OR close <= 0",
    "invalid_high_low": "high < low",
    "invalid_close_range": "close > high OR close < low",
    "invalid_volume": "volume <= 0",
}

# Inclusive bounds on the normal ratio of consecutive closes. Outliers are suspect but still valid.
NORMAL_PRICE_RATIO_BOUNDS = (0.55, 1.8)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN prices with null. Spark orders NaN above every number, which would break the validation rules."""
    return df.withColumns(
        {col_name: expr(f"nanvl({col_name}, NULL)") for col_name in PRICE_COLUMNS}
    )


def bar_status() -> Column:
    """Return the status of the first rule a bar fails, or "valid". NaNs must already be replaced with null."""
    cases = " ".join(
        f"WHEN {condition} THEN '{status}'"
        for status, condition in VALIDATION_RULES.items()
    )
    return expr(f"CASE {cases} ELSE '{VALID}' END")


def with_status(df: DataFrame) -> DataFrame:
    """Replace NaN prices in raw bars with null and add a validation `status` column."""
    return nan_to_null(df).withColumn("status", bar_status())


def is_valid() -> Column:
    """Return a predicate that is true where `status` is "valid"."""
    return col("status") == VALID


def valid_rows(df: DataFrame) -> DataFrame:
    """Return the raw bars that pass all validation rules, without deduplicating."""
    return nan_to_null(df).filter(bar_status() == VALID)


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Return the trades with a positive price and size, without deduplicating."""
    return ticks.filter("price > 0 AND NOT isnan(price) AND shares > 0")

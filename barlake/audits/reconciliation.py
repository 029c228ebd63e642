"""Reconciliation of the silver layer against bronze."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, count, isnull, xxhash64

from barlake.functions.quality import with_status, nan_to_null
from barlake.operators.versions import deduplicate_bars
from barlake.schemas import OHLCV_COLUMNS


def reconcile(bronze_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Return the deduplicated bronze count, the silver row count and whether all values match, per date.

    Each side is aggregated to a daily count and checksum, which avoids a row-level join. The validation status is
    recomputed, so dates loaded under different rules are also detected.
    """
    expected_df = _daily_checksums(
        with_status(deduplicate_bars(nan_to_null(bronze_df), *OHLCV_COLUMNS)), "bronze"
    )
    joined_df = expected_df.join(
        _daily_checksums(silver_df, "silver"), "date", "full"
    ).fillna(0)
    return joined_df.selectExpr(
        "date",
        "bronze_bars",
        "silver_bars",
        "bronze_bars = silver_bars AND bronze_sum = silver_sum AS agrees",
    )


def _daily_checksums(bars: DataFrame, layer: str) -> DataFrame:
    # xxhash64 ignores nulls, so include null indicators to capture which columns are null.
    row_hash = xxhash64("ticker", "status", *OHLCV_COLUMNS, *map(isnull, OHLCV_COLUMNS))
    return bars.groupBy("date").agg(
        count("*").alias(f"{layer}_bars"), bit_xor(row_hash).alias(f"{layer}_sum")
    )

"""Bitmaps of the dates on which a ticker has rows, with one bit per day.

Setting a bit is idempotent, so partial aggregation removes duplicates, and up to 64 days of a ticker
are shuffled as a single integer. Key-only queries therefore avoid a distinct over all rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    floor,
    lit,
    pmod,
)

from barlake.functions.dates import epoch_days, from_epoch_days

_DAYS_PER_WORD = 64


def build_day_bitmaps(df: DataFrame, *by: str, **aggregates: Column) -> DataFrame:
    """Compute the `day_bits` bitmap and any other `aggregates` per `ticker`, `by` columns and 64-day `word`."""
    grouped = df.groupBy("ticker", *by, _word_index().alias("word"))
    return grouped.agg(
        bit_or(_bit_mask()).alias("day_bits"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )


def day_count() -> Column:
    """Count the days in a row produced by `build_day_bitmaps`."""
    return bit_count("day_bits")


def explode_day_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Explode the output of `build_day_bitmaps` into one row per set bit, with its `date`."""
    bit_position = F.expr(f"explode(sequence(0, {_DAYS_PER_WORD - 1}))")
    set_bits = bitmaps.withColumn("place", bit_position).filter(
        "getbit(day_bits, place) = 1"
    )
    epoch_day = (col("word") * _DAYS_PER_WORD + col("place")).cast("int")
    return set_bits.withColumn("date", from_epoch_days(epoch_day)).drop(
        "word", "day_bits", "place"
    )


def with_exists_flag(df: DataFrame, bitmaps: DataFrame, output_col: str) -> DataFrame:
    """Add the boolean `output_col`, true if the row's ticker and date exist in the day `bitmaps`."""
    joined = df.withColumn("word", _word_index()).join(
        bitmaps, ["ticker", "word"], "left"
    )
    exists = coalesce(col("day_bits").bitwiseAND(_bit_mask()) != 0, lit(False))
    return joined.select(*df.columns, exists.alias(output_col))


def _word_index() -> Column:
    return floor(epoch_days("date") / _DAYS_PER_WORD)


def _bit_mask() -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(epoch_days("date"), _DAYS_PER_WORD)
    )

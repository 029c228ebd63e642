"""Skew-aware joins between rows and their per-group aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from barlake.operators.skew import broadcast_if_small
from barlake.session import checkpoint

MAX_BROADCAST_BYTES = 32 << 20

MIN_SLICE_ROWS = 100
MAX_SLICE_ROWS = 20_000


def max_rows_per_slice(spark: SparkSession, total_rows: int) -> int:
    """Return the row limit for one slice of a group: the mean rows per shuffle partition, clamped to fixed bounds."""
    rows_per_partition = total_rows // int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return min(max(rows_per_partition, MIN_SLICE_ROWS), MAX_SLICE_ROWS)


class GroupSizes:
    """A checkpointed lookup table with one row per `key` and the group's row count in `members`.

    `row_bytes` is a SQL expression estimating the size of a row. The table is broadcast only if the total is at most
    `MAX_BROADCAST_BYTES`.
    """

    def __init__(self, table: DataFrame, key: Sequence[str], row_bytes: str = "64"):
        self._table = checkpoint(table)
        self._key = list(key)
        total_bytes, total_rows = self._table.selectExpr(
            f"sum({row_bytes})", "sum(members)"
        ).first()
        self.slices = ceil(
            col("members") / max_rows_per_slice(table.sparkSession, total_rows or 0)
        )
        self.is_broadcast = (total_bytes or 0) <= MAX_BROADCAST_BYTES
        if not self.is_broadcast:
            hot_keys = self._table.filter(self.slices > 1).groupBy(
                xxhash64(*key).alias("_hash")
            )
            self._hot = broadcast_if_small(
                hot_keys.agg(F.max(self.slices).alias("_slices"))
            )

    def join(self, df: DataFrame, salt_col: str, how: str = "left") -> DataFrame:
        """Join the group columns onto `df` and add `_slice`, a salt derived from the hash of `salt_col`.

        A shuffle join uses both the group key and the salt as join keys, which spreads large groups across tasks.
        """
        salt_hash = xxhash64(salt_col)
        if self.is_broadcast:
            joined = df.join(broadcast(self._table), self._key, how)
            return joined.withColumn("_slice", pmod(salt_hash, self.slices))
        num_slices = coalesce("_slices", lit(1))
        all_salts = explode(sequence(lit(0), num_slices - 1))
        salted = self._with_slices(df).select(
            *df.columns, pmod(salt_hash, num_slices).alias("_slice")
        )
        replicated = self._with_slices(self._table).select(
            *self._table.columns, all_salts.alias("_slice")
        )
        return salted.join(replicated.hint("shuffle_hash"), [*self._key, "_slice"], how)

    def by_slicing(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into non-skewed (unmatched or single-slice) and skewed (multi-slice) rows. Shuffle joins only."""
        flagged = self._with_slices(df)
        non_skewed = flagged.filter("_slices IS NULL")
        skewed = flagged.filter("_slices IS NOT NULL")
        return non_skewed.select(*df.columns), skewed.select(*df.columns)

    def _with_slices(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_hash", xxhash64(*self._key)).join(
            self._hot, "_hash", "left"
        )

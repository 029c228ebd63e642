"""Join helpers that guard against oversized broadcasts and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from barlake.session import checkpoint

# Broadcast threshold for narrow rows, about 30 MB. Larger tables use a shuffle join.
MAX_BROADCAST_ROWS = 500_000

# A key with more rows than this is hot, and is split into groups of about this size.
HOT_KEY_ROWS = 250_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize the narrow `df` and add a broadcast hint if its row count is within the threshold."""
    materialized = checkpoint(df)
    return with_broadcast_hint(materialized, materialized.count())


def find_hot_keys(df: DataFrame, key: Sequence[str], max_rows: int) -> DataFrame | None:
    """Return the keys with more than `max_rows` rows and their split count `_pieces`, or None if there are none.

    Partial aggregation keeps the shuffle small. The result is ready to be joined to `df`.
    """
    num_splits = ceil(F.count("*") / max_rows).alias("_pieces")
    splits_per_key = df.groupBy(*key).agg(num_splits)
    hot_keys = checkpoint(splits_per_key.filter("_pieces > 1"))
    count = hot_keys.count()
    return with_broadcast_hint(hot_keys, count) if count else None


def join_salted(
    many: DataFrame,
    one: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    max_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Perform a salted inner or left join, limiting each task to about `max_rows` rows of `many` per join key.

    A hot key's rows in `many` are salted by hash, and its row in `one` is replicated for each salt value.
    """
    hot_keys = find_hot_keys(many, key, max_rows)
    if hot_keys is None:
        return many.join(one, list(key), how)
    num_salts = coalesce("_pieces", lit(1))
    # Including the partition ID in the hash spreads even exact duplicates and stays deterministic across task retries.
    row_salt = pmod(F.hash(*many.columns, spark_partition_id()), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted = many.join(hot_keys, list(key), "left").select(
        *many.columns, row_salt.alias("_salt")
    )
    replicated = one.join(hot_keys, list(key), "left").select(
        *one.columns, all_salts.alias("_salt")
    )
    return salted.join(replicated, [*key, "_salt"], how).drop("_salt")


def with_broadcast_hint(df: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to `df` if `count`, its number of narrow rows or elements, is within the threshold."""
    return broadcast(df) if count <= MAX_BROADCAST_ROWS else df

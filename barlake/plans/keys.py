"""Enforce unique (ticker, date) keys. Parquet has no unique constraint, so batches are checked before commit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from barlake.operators.day_sets import build_day_bitmaps, with_exists_flag
from barlake.schemas import BAR_KEY
from barlake.session import checkpoint
from barlake.sources.table import Table


class DuplicateKeyError(ValueError):
    """The entire batch was rejected. `keys` lists the (ticker, date) keys that would have been duplicated."""

    def __init__(self, table: Table, keys: DataFrame):
        super().__init__(
            f"the batch would store a ticker and date twice in {table.path}; nothing was stored"
        )
        self.keys = keys


def with_stored_flag(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Add an `already_stored` column that is true if the row's ticker and date are in `existing`."""
    return with_exists_flag(batch, build_day_bitmaps(existing), "already_stored")


def find_duplicate_keys(batch: DataFrame) -> DataFrame:
    """Return the keys that occur more than once in `batch`, with their row count as `batch_rows`."""
    return _count_rows_per_key(batch).filter("batch_rows > 1")


def key_conflicts(table: Table, batch: DataFrame) -> DataFrame:
    """Return the keys of `batch` that are duplicated or `already_stored`. If empty, the batch is safe to append."""
    existing = table.read_from(batch.agg(F.min("date")).first()[0])
    return with_stored_flag(_count_rows_per_key(batch), existing).filter(
        "batch_rows > 1 OR already_stored"
    )


def append_unique(table: Table, batch: DataFrame) -> DataFrame:
    """Append `batch` and return the appended rows, or raise DuplicateKeyError before anything is written."""
    conflicts = checkpoint(key_conflicts(table, batch))
    if not conflicts.isEmpty():
        raise DuplicateKeyError(table, conflicts)
    return table.append(table.stage(batch))


def _count_rows_per_key(batch: DataFrame) -> DataFrame:
    return batch.groupBy(*BAR_KEY).agg(count("*").alias("batch_rows"))

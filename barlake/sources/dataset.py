"""Read a directory of input tables, each a Parquet file or directory named `<table>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barlake import schemas
from barlake.functions import quality
from barlake.operators.versions import deduplicate_bars
from barlake.sources.folder import Folder

TABLE_SCHEMAS = {
    "bronze_prices": schemas.BAR_SCHEMA,
    "landing_prices": schemas.FETCHED_BAR_SCHEMA,
    "fetch_responses": schemas.RESPONSE_SCHEMA,
    "dim_ticker": schemas.COMPANY_SCHEMA,
    "ticker_updates": schemas.COMPANY_UPDATE_SCHEMA,
    "watchlist_members": schemas.WATCHLIST_MEMBER_SCHEMA,
    "intraday_ticks": schemas.TICK_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    """Reads the tables in a directory using their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def find(self, table: str) -> str | None:
        """Return the table's path, or None if it does not exist."""
        return (
            self.path(table)
            if Folder(self.spark, self.folder).exists(f"{table}.parquet")
            else None
        )

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))

    def stream(self, table: str, batch_bytes: int = 64 << 30) -> DataFrame:
        """Read the table as a file stream, in micro-batches of about `batch_bytes`."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[table]).option(
            "maxBytesPerTrigger", batch_bytes
        )
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        return reader.parquet(f"{self.folder}/{{{table}.parquet}}")

    def history(self) -> DataFrame:
        """Return the raw bronze bars, without validation or deduplication."""
        return self.read("bronze_prices")

    def valid_rows(self) -> DataFrame:
        """Return the valid bars without deduplicating, which avoids a shuffle when duplicates are harmless."""
        return quality.valid_rows(self.history())

    def bars(self, *value_columns: str) -> DataFrame:
        """Return the valid bars deduplicated by ticker and date, with `value_columns` (all OHLCV columns by default)."""
        return deduplicate_bars(
            self.valid_rows(), *(value_columns or schemas.OHLCV_COLUMNS)
        )

    def landing(self) -> DataFrame:
        return self.read("landing_prices")

    def responses(self) -> DataFrame:
        return self.read("fetch_responses")

    def companies(self) -> DataFrame:
        return self.read("dim_ticker")

    def company_updates(self) -> DataFrame:
        return self.read("ticker_updates")

    def watchlists(self) -> DataFrame:
        return self.read("watchlist_members")

    def ticks(self) -> DataFrame:
        """Return the valid ticks, including duplicates."""
        return quality.filter_valid_ticks(self.read("intraday_ticks"))

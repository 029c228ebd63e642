"""The landing, bronze, silver and dimension layers, stored under one root folder."""

import re
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, to_date
from pyspark.sql.types import StructType

from barlake import schemas
from barlake.functions.quality import is_valid
from barlake.sources import catalog
from barlake.sources.folder import Folder
from barlake.sources.table import PartitionedTable, Table

# Catalog table name for each layer.
TABLE_NAMES = {
    "landing": "landing_stock_prices",
    "bronze": "bronze_stock_prices",
    "silver": "silver_stock_prices",
    "dimension": "dim_ticker",
}

# Folder with an empty marker file for each database the warehouse has been published to.
_PUBLISHED_MARKER = "_published"


class Warehouse:
    """Layered storage: landing holds the latest fetch, bronze all raw bars, silver deduplicated bars with a status.

    A new warehouse can set `buckets` to bucket silver by ticker, which avoids shuffling the bars in the gold
    views. Every load then writes one file per bucket, so this is only worthwhile for a large ticker universe.

    `database` is the catalog database for the tables and views. It defaults to one the warehouse was already
    published to, or else to a name derived from the root path, so warehouses sharing a catalog do not collide.

    Two report tables are also stored: `invalid_rows`, partitioned by silver load, and `skipped_tickers`, by fetch day.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        buckets: int | None = None,
        database: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.root = self.folder.path
        self.landing = self._layer("landing", schemas.BAR_SCHEMA)
        self.bronze = self._layer("bronze", schemas.BAR_SCHEMA)
        self.silver = self._layer("silver", schemas.SILVER_SCHEMA, buckets)
        self.dimension = self._layer("dimension", schemas.COMPANY_SCHEMA)

        reports_dir = f"{self.root}/reports"
        self.invalid_rows = PartitionedTable(
            spark,
            f"{reports_dir}/invalid_rows",
            schemas.INVALID_ROW_SCHEMA,
            col("load"),
        )
        self.skipped_tickers = PartitionedTable(
            spark,
            f"{reports_dir}/skipped_tickers",
            schemas.SKIPPED_TICKER_SCHEMA,
            to_date("run_day"),
        )

        default_database = f"barlake_{sha256(self.root.encode()).hexdigest()[:16]}"
        self.database = database or next(
            iter(self.folder.names(_PUBLISHED_MARKER)), default_database
        )
        if not re.fullmatch(r"[A-Za-z_]\w*", self.database, re.ASCII):
            raise ValueError(f"{self.database!r} is not a plain database name")

    def layers(self) -> dict[str, Table]:
        return {
            "landing": self.landing,
            "bronze": self.bronze,
            "silver": self.silver,
            "dimension": self.dimension,
        }

    def start_from(
        self, history: str | None = None, companies: str | None = None
    ) -> "Warehouse":
        """Seed bronze and the dimension from existing Parquet data, skipping any that is already populated.

        The history is registered in place. The company list is copied.
        """
        if history and not self.bronze.locations():
            self.bronze.adopt(history)
        if companies and not self.dimension.locations():
            self.dimension.replace(
                self.dimension.stage(
                    self.spark.read.schema(schemas.COMPANY_SCHEMA).parquet(companies)
                )
            )
        return self

    def bars(self) -> DataFrame:
        """Return the valid bars currently in silver, the input to every report and model."""
        return self.silver.read().filter(is_valid()).select(*schemas.BAR_SCHEMA.names)

    def companies(self) -> DataFrame:
        return self.dimension.read()

    def catalog_name(self, name: str) -> str:
        """Return the database-qualified name of a warehouse table or view."""
        return f"{self.database}.{name}"

    def published(self, name: str) -> DataFrame:
        """Read a warehouse table or view from the catalog."""
        return self.spark.table(self.catalog_name(name)).drop(catalog.PARTITION_COLUMN)

    def publish_tables(self) -> None:
        """Register the four layers in the catalog under `TABLE_NAMES`. Subsequent loads keep them in sync."""
        location = catalog.quote_sql_string(f"{self.root}/catalog")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {location}"
        )
        for table in self.layers().values():
            table.create()
        with ThreadPoolExecutor() as pool:
            list(pool.map(partial(self._show, database=self.database), self.layers()))
        if not self.folder.exists(f"{_PUBLISHED_MARKER}/{self.database}"):
            self.folder.create_text(f"{_PUBLISHED_MARKER}/{self.database}", "")

    def summary(self) -> DataFrame:
        """Return each layer's row count, ticker count and latest date, computed from its data files."""
        return reduce(
            DataFrame.union,
            (
                _summarize_layer(layer, table.read())
                for layer, table in self.layers().items()
            ),
        )

    def _layer(
        self, layer: str, schema: StructType, buckets: int | None = None
    ) -> Table:
        return Table(
            self.spark,
            f"{self.root}/{layer}",
            schema,
            buckets,
            on_change=partial(self._changed, layer),
        )

    def _changed(self, layer: str) -> None:
        for database in filter(
            self.spark.catalog.databaseExists, self.folder.names(_PUBLISHED_MARKER)
        ):
            self._show(layer, database)

    def _show(self, layer: str, database: str) -> None:
        is_full_refresh = layer in ("landing", "dimension")
        catalog.sync_catalog_table(
            self.layers()[layer], f"{database}.{TABLE_NAMES[layer]}", is_full_refresh
        )


def _summarize_layer(layer: str, df: DataFrame) -> DataFrame:
    latest_date = (
        F.max("date") if "date" in df.columns else lit(None).cast("timestamp_ntz")
    )
    return df.agg(
        lit(layer).alias("layer"),
        count("*").alias("row_count"),
        count_distinct("ticker").alias("ticker_count"),
        latest_date.alias("latest_date"),
    )

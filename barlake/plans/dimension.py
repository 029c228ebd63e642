"""The company dimension, maintained by an SCD Type 1 upsert."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, expr, max_by, struct

from barlake.plans.loads import LoadResult
from barlake.schemas import COMPANY_ATTRIBUTES, COMPANY_UPDATE_SCHEMA
from barlake.sources.frames import create_dataframe
from barlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Seed data: ticker, name, sector, industry and currency.
SEED_COMPANIES = (
    ("MSFT", "Microsoft", "Technology", "Software", "USD"),
    ("GOOGL", "Alphabet", "Technology", "Internet Services", "USD"),
    ("AMZN", "Amazon", "Consumer", "E-Commerce", "USD"),
    ("NVDA", "Nvidia", "Technology", "Semiconductors", "USD"),
    ("META", "Meta Platforms", "Technology", "Social Media", "USD"),
    ("SPOT", "Spotify", "Consumer", "Music Streaming", "USD"),
    ("TSLA", "Tesla", "Consumer", "Electric Vehicles", "USD"),
    ("JPM", "JPMorgan Chase", "Finance", "Banking", "USD"),
    ("V", "Visa", "Finance", "Payment Processing", "USD"),
)
SEED_TICKERS = tuple(ticker for ticker, *_ in SEED_COMPANIES)


@dataclass(frozen=True)
class UpsertResult(LoadResult):
    """The full dimension after the upsert, with counts of incoming tickers and of those inserted or changed."""

    sent_count: int
    changed_count: int


def build_seed_companies(spark: SparkSession) -> DataFrame:
    """Return the seed companies as update records, for a warehouse that has no company feed."""
    return create_dataframe(
        spark,
        [(*company, update_id) for update_id, company in enumerate(SEED_COMPANIES)],
        COMPANY_UPDATE_SCHEMA,
    )


def load_dimension(warehouse: Warehouse, updates: DataFrame) -> UpsertResult:
    """Upsert all attributes of each ticker's highest `update_id`, including nulls. Rows are never deleted.

    If the updates change nothing, the stored table is left unchanged.
    """
    dimension = warehouse.dimension
    dimension.create()
    attributes = struct(*COMPANY_ATTRIBUTES)
    latest_updates = updates.groupBy("ticker").agg(
        max_by(attributes, "update_id").alias("sent")
    )
    joined = (
        dimension.read()
        .select("ticker", attributes.alias("stored"))
        .join(latest_updates, "ticker", "full")
    )
    merged = joined.withColumn("current", coalesce("sent", "stored")).select(
        "*", "current.*"
    )
    staged = dimension.stage(
        merged,
        sent=count("sent"),
        changed=expr("count_if(current IS DISTINCT FROM stored)"),
    )
    if staged.seen["changed"]:
        dimension.replace(staged)
    else:
        dimension.discard(staged)

    result = UpsertResult(
        dimension.read(), staged.row_count, staged.seen["sent"], staged.seen["changed"]
    )
    log.info(
        "dimension: loaded %d tickers, changed %d, holds %d",
        result.sent_count,
        result.changed_count,
        result.row_count,
    )
    return result

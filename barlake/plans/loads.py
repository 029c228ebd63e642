"""The load steps from raw responses to silver.

Each step derives its starting point from the stored tables, writes atomically, and is safe to rerun at
any time. Counts are observed during the write, so reporting them needs no extra scan. All invalid rows and
skipped tickers are written to the warehouse's report tables, and their count and location are logged.
"""

import logging
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit

from barlake.functions.dates import days_before, timestamp
from barlake.functions.quality import bar_status, is_valid, nan_to_null
from barlake.operators.rolling import ticker_window
from barlake.operators.sizing import scale_shuffle_partitions
from barlake.operators.versions import deduplicate_bars, get_earliest_records
from barlake.plans.keys import DuplicateKeyError, find_duplicate_keys, with_stored_flag
from barlake.schemas import (
    BAR_SCHEMA,
    BAR_KEY,
    OHLCV_COLUMNS,
    FETCH_ORDER,
    SILVER_SCHEMA,
    SKIPPED_TICKER_SCHEMA,
)
from barlake.sources.frames import create_empty_dataframe
from barlake.sources.responses import (
    compute_fetch_range,
    parse_response_bars,
    skipped_tickers,
)
from barlake.sources.table import PartitionedTable
from barlake.sources.warehouse import Warehouse
from barlake.sources.wide import wide_to_long

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The rows written by a load step, and their count."""

    rows: DataFrame
    row_count: int


@dataclass(frozen=True)
class FetchResult(LoadResult):
    """A load result with the requested tickers that were skipped, and their missing metrics."""

    skipped_tickers: DataFrame


@dataclass(frozen=True)
class InsertResult(LoadResult):
    """A load result with the count of duplicate or already stored input rows, and the earliest input date."""

    skipped_count: int
    first_date: datetime | None


@dataclass(frozen=True)
class ValidationResult(LoadResult):
    """A load result with the count of rows that passed the data quality rules."""

    valid_count: int

    @property
    def invalid_count(self) -> int:
        return self.row_count - self.valid_count

    @property
    def invalid_rows(self) -> DataFrame:
        return self.rows.filter(~is_valid()).select("date", "ticker", "status")


def fetch(warehouse: Warehouse, responses: DataFrame, run_date: date) -> FetchResult:
    """Overwrite landing with the bars in `responses` for the completed days that are not yet in bronze."""
    fetch_range = compute_fetch_range(warehouse.bronze.mark(), run_date)
    if fetch_range.start >= fetch_range.end:
        log.info("fetch: bronze has every finished day, landing stays as it is")
        return FetchResult(
            create_empty_dataframe(warehouse.spark, BAR_SCHEMA),
            0,
            create_empty_dataframe(warehouse.spark, SKIPPED_TICKER_SCHEMA),
        )
    log.info(
        "fetch: taking the days from %s to before %s",
        fetch_range.start.date(),
        fetch_range.end.date(),
    )
    skipped = skipped_tickers(responses).withColumn("run_day", days_before(run_date, 0))
    report_args = (
        warehouse.skipped_tickers,
        f"{run_date:%Y-%m-%d}",
        skipped,
        "fetch: %d tickers lack columns",
    )
    with ThreadPoolExecutor(1) as pool:
        report_future = pool.submit(_write_report, *report_args)
        landing_result = _write_landing(
            warehouse, parse_response_bars(responses, fetch_range)
        )
    return FetchResult(
        landing_result.rows, landing_result.row_count, report_future.result()
    )


def fetch_wide(
    warehouse: Warehouse, wide_df: DataFrame, tickers: Iterable[str], run_date: date
) -> LoadResult:
    """Load landing like `fetch`, but from a saved wide-format file."""
    start, end = map(timestamp, compute_fetch_range(warehouse.bronze.mark(), run_date))
    return _write_landing(
        warehouse,
        wide_to_long(wide_df, tickers).filter(
            (col("date") >= start) & (col("date") < end)
        ),
    )


def load_bronze(warehouse: Warehouse) -> LoadResult:
    """Append the landing rows dated after bronze's high-water mark, without validation or deduplication.

    All tickers share one high-water mark, so late-arriving bars and a new ticker's history are skipped; use
    `load_late_bars` to include them.
    """
    bronze = warehouse.bronze
    high_water_mark = warehouse.bronze.mark()
    if not warehouse.landing.has_rows_after(high_water_mark):
        log.info("bronze: landing has no new rows")
        return LoadResult(create_empty_dataframe(warehouse.spark, BAR_SCHEMA), 0)
    staged = bronze.stage(nan_to_null(warehouse.landing.read_after(high_water_mark)))
    appended = bronze.append(staged)
    log.info("bronze: appended %d rows", staged.row_count)
    return LoadResult(appended, staged.row_count)


def insert_new_bars(warehouse: Warehouse, batch: DataFrame) -> InsertResult:
    """Insert one bar for each (ticker, date) key of `batch` that is missing from bronze, regardless of its age.

    Duplicates resolve to the earliest fetched version. If the batch has no fetch columns, the lowest OHLCV
    values are kept, so that task retries are deterministic.
    """
    bronze = warehouse.bronze
    input_count, first_date = batch.agg(count("*"), F.min("date")).first()
    order = FETCH_ORDER if set(FETCH_ORDER) <= set(batch.columns) else OHLCV_COLUMNS
    deduplicated = get_earliest_records(nan_to_null(batch), BAR_KEY, order)
    staged = bronze.stage(
        with_stored_flag(deduplicated, bronze.read_from(first_date)).filter(
            "NOT already_stored"
        )
    )
    result = InsertResult(
        bronze.append(staged),
        staged.row_count,
        input_count - staged.row_count,
        first_date,
    )
    log.info(
        "bronze: inserted %d rows, skipped %d", result.row_count, result.skipped_count
    )
    return result


def load_silver(
    warehouse: Warehouse, loaded_at: datetime, before: date | None = None
) -> ValidationResult:
    """Validate and append the bronze rows after silver's high-water mark. Invalid rows are flagged, not dropped.

    `before` is an exclusive end date, for loading a long history in stages. Exact duplicates are loaded once.
    Conflicting versions of a bar raise DuplicateKeyError, and nothing is committed.
    """
    warehouse.silver.create()
    high_water_mark = warehouse.silver.mark()
    if not warehouse.bronze.has_rows_after(high_water_mark):
        log.info("silver: bronze has no new rows")
        return ValidationResult(
            create_empty_dataframe(warehouse.spark, SILVER_SCHEMA), 0, 0
        )
    batch = warehouse.bronze.read_after(high_water_mark)
    if before:
        batch = batch.filter(col("date") < timestamp(before))
    return _append_validated(warehouse, batch, loaded_at)


def load_late_bars(
    warehouse: Warehouse, batch: DataFrame, loaded_at: datetime
) -> ValidationResult:
    """Load the new bars of `batch` into bronze and silver, including late arrivals behind the high-water marks.

    Silver is reconciled against bronze from the batch's first date on, so a rerun completes an interrupted load.
    """
    first_date = insert_new_bars(warehouse, batch).first_date
    silver = warehouse.silver
    silver.create()
    high_water_mark = silver.mark()
    start_date = high_water_mark and min(high_water_mark, first_date or high_water_mark)
    missing_bars = with_stored_flag(
        warehouse.bronze.read_from(start_date), silver.read_from(start_date)
    ).filter("NOT already_stored")
    return _append_validated(warehouse, missing_bars, loaded_at)


def _write_landing(warehouse: Warehouse, bars: DataFrame) -> LoadResult:
    staged = warehouse.landing.stage(bars)
    if not staged.row_count:
        warehouse.landing.discard(staged)
        log.info("fetch: no new bars, landing stays as it is")
        return LoadResult(bars.limit(0), 0)
    landing_df = warehouse.landing.replace(staged)
    log.info("fetch: landing now holds %d rows", staged.row_count)
    return LoadResult(landing_df, staged.row_count)


def _append_validated(
    warehouse: Warehouse, batch: DataFrame, loaded_at: datetime
) -> ValidationResult:
    """Deduplicate and validate `batch`, then append it to silver. Its keys must not already exist in silver.

    Files are clustered by ticker and sorted by date, which helps readers with data skipping and pre-aggregation.
    """
    silver = warehouse.silver
    bars = nan_to_null(batch)
    with scale_shuffle_partitions(bars, silver.buckets()):
        validated = deduplicate_bars(bars, *OHLCV_COLUMNS).withColumns(
            {
                "load_date": timestamp(loaded_at),
                "status": bar_status(),
                "repeats_key": col("date") == lag("date").over(ticker_window()),
            }
        )
        staged = silver.stage(
            validated, valid=count_if(is_valid()), repeats=count_if("repeats_key")
        )
    if staged.seen["repeats"]:
        silver.discard(staged)
        raise DuplicateKeyError(
            silver, find_duplicate_keys(deduplicate_bars(bars, *OHLCV_COLUMNS))
        )

    # Write the report before the commit. After a failure in between, the next load reuses the ID and overwrites it.
    load_id = staged.version + 1
    if (
        staged.seen["valid"] < staged.row_count
        or str(load_id) in warehouse.invalid_rows.partitions()
    ):
        invalid_rows = (
            silver.read_staged(staged)
            .filter(~is_valid())
            .withColumn("load", lit(load_id))
        )
        _write_report(
            warehouse.invalid_rows,
            str(load_id),
            invalid_rows,
            "silver: %d rows are invalid",
        )

    result = ValidationResult(
        silver.append(staged), staged.row_count, staged.seen["valid"]
    )
    log.info(
        "silver: appended %d valid and %d invalid rows",
        result.valid_count,
        result.invalid_count,
    )
    return result


def _write_report(
    report: PartitionedTable, partition: str, finding: DataFrame, message: str
) -> DataFrame:
    """Write `finding` as one partition of `report` and return it. Log the row count and location if non-empty."""
    observation = Observation()
    location = report.write_partition(
        partition, finding.observe(observation, count("*").alias("rows"))
    )
    if observation.get["rows"]:
        log.warning(f"{message}, all listed in %s", observation.get["rows"], location)
    return report.read_partitions({partition})

"""Entry points that run the load jobs on a directory of input tables.

The input is never modified. Each job writes its tables under `root`, which defaults to a new directory in the
cluster's shared storage. Jobs that publish use `database`, which defaults to a name derived from the root.
"""

import logging
from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barlake.defaults import AS_OF, HISTORY_RUN, REFRESH_RUN, WIDE_FILE_TICKERS
from barlake.functions.dates import timestamp
from barlake.plans import backlog, compaction, keys, loads, revisions, views
from barlake.plans.dimension import load_dimension
from barlake.plans.drill import run_recovery_drill
from barlake.plans.refresh import refresh
from barlake.plans.restatement import RestatedMetrics
from barlake.plans.stored_metrics import StoredMetrics
from barlake.session import checkpoint, new_working_dir
from barlake.sources import wide
from barlake.sources.dataset import Dataset
from barlake.sources.frames import create_dataframe
from barlake.sources.warehouse import TABLE_NAMES, Warehouse

log = logging.getLogger(__name__)


def wide_to_long(
    spark: SparkSession, data_dir: str, tickers: Iterable[str] = WIDE_FILE_TICKERS
) -> DataFrame:
    """Unpivot the saved wide-format price file to one row per ticker and day.

    Price sources deliver five columns per ticker, while downstream steps expect one bar per row.
    """
    return wide.wide_to_long(
        wide.read_wide(spark, Dataset(spark, data_dir).path("wide_prices")), tickers
    )


def fetch_to_landing(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_at: datetime = REFRESH_RUN,
) -> DataFrame:
    """Load the new bars from the raw responses into landing. Returns the landing table.

    Only completed days are loaded, so a bar that is still changing never reaches the append-only history.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = _open_warehouse(dataset, root)
    loads.fetch(warehouse, dataset.responses(), run_at.date())
    return warehouse.landing.read()


def first_run_backfill(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_at: datetime = REFRESH_RUN,
) -> DataFrame:
    """Backfill an empty warehouse with two years of bars from the raw responses. Returns the silver table.

    Missing tables are treated as a first run, so a new warehouse needs no separate setup.
    """
    warehouse = _create_warehouse(spark, root)
    loads.fetch(warehouse, Dataset(spark, data_dir).responses(), run_at.date())
    loads.load_bronze(warehouse)
    loads.load_silver(warehouse, run_at)
    return warehouse.silver.read()


def load_bronze(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append the staged rows dated after the history's high-water mark. Returns the appended rows.

    Bronze keeps raw bars, including invalid rows and duplicates, so that downstream layers can always be rebuilt.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = _open_warehouse(dataset, root)
    warehouse.landing.adopt(dataset.path("landing_prices"))
    return loads.load_bronze(warehouse).rows


def load_bronze_insert_ignore(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Insert the staged bars with a new (ticker, date) key, including late arrivals. Returns the inserted rows.

    Unlike the load by high-water mark, this also fills historical gaps and loads a new ticker's history.
    """
    dataset = Dataset(spark, data_dir)
    return loads.insert_new_bars(_open_warehouse(dataset, root), dataset.landing()).rows


def load_silver(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_at: datetime = HISTORY_RUN,
) -> DataFrame:
    """Validate the full history and load it into silver. Returns the silver table.

    Invalid bars are flagged with a status instead of being dropped, so the source data remains auditable.
    """
    warehouse = _open_warehouse(Dataset(spark, data_dir), root)
    loads.load_silver(warehouse, run_at)
    return warehouse.silver.read()


def load_silver_incremental(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    runs: Iterable[tuple[datetime, date | None]] = (
        (datetime(2025, 7, 1, 22), date(2025, 6, 30)),
        (HISTORY_RUN, None),
    ),
) -> DataFrame:
    """Load silver incrementally in `runs`, given as (run time, exclusive end date). Returns the silver table.

    Each run validates only the days after the high-water mark, and `load_date` identifies the run that loaded a row.
    """
    warehouse = _open_warehouse(Dataset(spark, data_dir), root)
    for run_at, end_date in runs:
        loads.load_silver(warehouse, run_at, end_date)
    return warehouse.silver.read()


def load_late_bars(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_at: datetime = REFRESH_RUN,
) -> DataFrame:
    """Load the history, then the staged bars missing from it, including late arrivals. Returns the new silver rows.

    This propagates late-arriving bars to the views, whereas the daily job would skip them.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = _open_warehouse(dataset, root)
    loads.load_silver(warehouse, HISTORY_RUN)
    return loads.load_late_bars(warehouse, dataset.landing(), run_at).rows


def load_dimensions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the company updates into the company dimension. Returns the dimension.

    The latest update of a ticker overwrites all its attributes, so the views show current names and sectors.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = _create_warehouse(spark, root).start_from(
        companies=dataset.find("dim_ticker")
    )
    return load_dimension(warehouse, dataset.company_updates()).rows


def silver_key_check(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Try to append the staged rows to the history, enforcing unique keys. Returns the conflicting keys.

    A duplicate bar would distort every subsequent window, so a single conflict rejects the entire batch.
    """
    dataset = Dataset(spark, data_dir)
    target = _open_warehouse(dataset, root).bronze
    try:
        keys.append_unique(target, dataset.landing())
    except keys.DuplicateKeyError as error:
        log.warning("%s", error)
        return error.keys
    return keys.key_conflicts(target, dataset.landing().limit(0))


def publish_gold_views(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: date = AS_OF,
    database: str | None = None,
) -> DataFrame:
    """Load silver and publish the gold views over it. Returns each view's row count.

    The counts serve as a health check. The correlation view is too large to count and reports null.
    """
    warehouse = _open_warehouse_with_companies(Dataset(spark, data_dir), root, database)
    loads.load_silver(warehouse, HISTORY_RUN)
    return views.count_view_rows(warehouse, views.publish_views(warehouse, as_of))


def publish_shared_warehouse(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    database: str | None = None,
    as_of: date = AS_OF,
    run_at: datetime = REFRESH_RUN,
) -> DataFrame:
    """Publish the layers and all twelve views, then load the next batch. Returns a summary of each catalog object.

    A separate session queries them by name and counts rows before and after the load, with no republish in between.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = _open_warehouse_with_companies(dataset, root, database)
    loads.load_silver(warehouse, HISTORY_RUN)
    object_names = [
        *TABLE_NAMES.values(),
        *views.publish_views(warehouse, as_of, full_matrix=True),
    ]
    reader_session = spark.newSession()

    def snapshot_catalog() -> DataFrame:
        catalog_df = views.inspect_catalog(
            reader_session, warehouse.database, object_names
        )
        return create_dataframe(spark, catalog_df.collect(), catalog_df.schema)

    counts_before = snapshot_catalog().selectExpr(
        "object_name", "row_count AS rows_before"
    )
    loads.fetch(warehouse, dataset.responses(), run_at.date())
    loads.load_bronze(warehouse)
    loads.load_silver(warehouse, run_at)
    load_dimension(warehouse, dataset.company_updates())
    comparison = snapshot_catalog().join(counts_before, "object_name")
    return comparison.selectExpr(
        "object_name",
        "kind",
        "column_names",
        "rows_before",
        "row_count rows_after",
        "latest_date",
    )


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_at: datetime = REFRESH_RUN,
    database: str | None = None,
) -> DataFrame:
    """Run every step from raw responses to published views. Returns the performance summary.

    This is the daily job. It is idempotent and stops at the first step that fails.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = _open_warehouse_with_companies(dataset, root, database)
    refresh(warehouse, dataset.responses(), dataset.company_updates(), run_at)
    return warehouse.published("gold_performance_summary")


def resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_at: datetime = REFRESH_RUN,
) -> DataFrame:
    """Run a recovery drill: fail a refresh during the silver write, then rerun it twice. Returns layer counts.

    The counts match those of one uninterrupted refresh, which shows that no row was lost or duplicated.
    """
    dataset = Dataset(spark, data_dir)
    return run_recovery_drill(
        _open_warehouse_with_companies(dataset, root),
        dataset.responses(),
        dataset.company_updates(),
        run_at,
    )


def scheduled_runs_catch_up(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the staged rows in one run per fetch day. Returns the log of what each run added.

    After an outage, this brings the warehouse to the state that the missed daily runs would have produced.
    """
    dataset = Dataset(spark, data_dir)
    return backlog.catch_up(_open_warehouse(dataset, root), dataset.landing())


def merge_revised_bars(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge late and corrected staged bars into a copy of the history. Returns the inserts and updates.

    Sources revise their bars, but bronze is append-only, so corrections are applied to the copy.
    """
    dataset = Dataset(spark, data_dir)
    target = revisions.open_corrected_history(
        spark, root or new_working_dir(spark, "corrected")
    )
    return revisions.merge_revisions(target, dataset.landing(), dataset.history())


def refresh_stored_gold(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    new_from: date = date(2025, 7, 1),
) -> DataFrame:
    """Materialize metrics for the bars before `new_from`, then add the rest incrementally. Returns the added rows.

    Intended for consumers who cannot wait for a view to scan the full history on every read.
    """
    bars = Dataset(spark, data_dir).valid_rows()
    metrics = StoredMetrics(spark, root or new_working_dir(spark, "metrics"))
    metrics.extend(bars.filter(col("date") < timestamp(new_from)))
    return metrics.extend(bars).drop("close")


def restate_gold_after_revisions(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_at: datetime = REFRESH_RUN,
) -> DataFrame:
    """Merge late and corrected staged bars into silver and restate the stored metrics. Returns the changed rows.

    One corrected close can alter years of published metrics, and consumers need to know which ones changed.
    """
    dataset = Dataset(spark, data_dir)
    metrics = RestatedMetrics(
        spark, root or new_working_dir(spark, "restated")
    ).start_from(dataset.history(), HISTORY_RUN)
    metrics.merge(dataset.landing(), run_at)
    return metrics.restate()


def compact_silver(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load silver incrementally, then compact it. Returns monthly row statistics and file counts before and after.

    Every load adds small single-day files. Without compaction, opening files becomes the main cost of a read.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = _open_warehouse(dataset, root)
    loads.load_silver(warehouse, HISTORY_RUN)
    backlog.catch_up(warehouse, dataset.landing())
    counts_before = checkpoint(
        compaction.summarize_files_by_month(warehouse.silver.read()).selectExpr(
            "month", "files AS files_before"
        )
    )
    compaction.compact(warehouse.silver)
    comparison = compaction.summarize_files_by_month(warehouse.silver.read()).join(
        counts_before, "month"
    )
    return comparison.withColumn("files_after", col("files")).drop("files")


def _create_warehouse(
    spark: SparkSession, root: str | None, database: str | None = None
) -> Warehouse:
    return Warehouse(
        spark, root or new_working_dir(spark, "warehouse"), database=database
    )


def _open_warehouse(
    dataset: Dataset, root: str | None, database: str | None = None
) -> Warehouse:
    """Open a warehouse seeded with the dataset's price history, if it has one."""
    return _create_warehouse(dataset.spark, root, database).start_from(
        history=dataset.find("bronze_prices")
    )


def _open_warehouse_with_companies(
    dataset: Dataset, root: str | None, database: str | None = None
) -> Warehouse:
    return _open_warehouse(dataset, root, database).start_from(
        companies=dataset.find("dim_ticker")
    )

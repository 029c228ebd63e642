"""Replay daily runs whose data was fetched but never loaded."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, count_if, struct, to_date

from barlake.functions.quality import is_valid, with_status
from barlake.operators.versions import get_latest_records
from barlake.plans.loads import load_bronze, load_silver
from barlake.schemas import BAR_KEY, FETCH_ORDER, LONG, TIME, struct_of
from barlake.sources.folder import Folder
from barlake.sources.frames import create_dataframe
from barlake.sources.table import Table
from barlake.sources.warehouse import Warehouse

RUN_LOG_SCHEMA = struct_of(
    run_day=TIME, batch_rows=LONG, appended_rows=LONG, valid_rows=LONG, mark=TIME
)


def catch_up(warehouse: Warehouse, fetched_bars: DataFrame) -> DataFrame:
    """Replay one run per calendar day of `fetched_at`, oldest first, and return the stored run log.

    Each run lands that day's latest version of each bar, loads bronze and silver as the original run would have,
    and appends a log entry. Safe to retry after a failure: logged days are skipped and an unfinished run is
    completed, so the tables and the log match those of an uninterrupted replay.
    """
    spark = warehouse.spark
    landing = warehouse.landing
    run_log = Table(spark, f"{warehouse.root}/run_log", RUN_LOG_SCHEMA)
    backlog = Folder(spark, f"{warehouse.root}/backlog")
    completed_days = [row["run_day"].date() for row in run_log.read().collect()]
    pending_bars = fetched_bars.withColumn("run_day", to_date("fetched_at")).filter(
        ~col("run_day").isin(completed_days)
    )

    # Read and shuffle the backlog only once. Each run then uses its own partition as landing.
    staging_name = backlog.new_data_folder()
    staging_path = f"{backlog.path}/{staging_name}"
    try:
        get_latest_records(
            pending_bars, ("run_day", *BAR_KEY), FETCH_ORDER
        ).write.partitionBy("run_day").parquet(staging_path)
        schedule = _build_run_schedule(
            spark.read.schema(pending_bars.schema).parquet(staging_path)
        )
        if schedule:
            # Sync silver with bronze first, so that each run validates only its own rows.
            load_silver(warehouse, schedule[0].run_at)
        for run in schedule:
            log_entry = _replay_run(
                warehouse,
                run,
                f"{staging_path}/run_day={run.run_day}",
                _first_mark(warehouse, run.run_day),
            )
            run_log.append(
                run_log.stage(create_dataframe(spark, [log_entry], RUN_LOG_SCHEMA))
            )
    finally:
        if any(location.startswith(staging_path) for location in landing.locations()):
            landing.replace(landing.stage(landing.read()))
        backlog.remove_if_own(staging_name)
    return run_log.read()


def _build_run_schedule(batches: DataFrame) -> list[Row]:
    """Return the runs in chronological order, each with its run time and its total and valid row counts per date."""
    last_fetched_at = F.max("fetched_at").alias("fetched_at")
    grouped = with_status(batches).groupBy("run_day", "date")
    daily_counts = grouped.agg(
        last_fetched_at, count("*").alias("bars"), count_if(is_valid()).alias("valid")
    )
    runs = daily_counts.groupBy("run_day").agg(
        last_fetched_at, collect_list(struct("date", "bars", "valid")).alias("days")
    )
    return sorted(runs.withColumnRenamed("fetched_at", "run_at").collect())


def _first_mark(warehouse: Warehouse, run_day: date) -> datetime:
    """Return bronze's high-water mark as recorded when the run first started. It may have advanced before a retry."""
    marker_path = f"run_log/_begun/{run_day}"
    if not warehouse.folder.exists(marker_path):
        warehouse.folder.create_text(
            marker_path, (warehouse.bronze.mark() or datetime.min).isoformat()
        )
    return datetime.fromisoformat(warehouse.folder.read_text(marker_path))


def _replay_run(
    warehouse: Warehouse, run: Row, batch_path: str, mark: datetime
) -> tuple:
    warehouse.landing.adopt(batch_path, max(day.date for day in run.days))
    load_bronze(warehouse)
    load_silver(warehouse, run.run_at)
    new_days = [day for day in run.days if day.date > mark]
    counts = (
        sum(day.bars for day in run.days),
        sum(day.bars for day in new_days),
        sum(day.valid for day in new_days),
    )
    return datetime.combine(run.run_day, time.min), *counts, warehouse.bronze.mark()

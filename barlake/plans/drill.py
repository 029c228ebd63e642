"""A recovery drill that verifies on real storage that an interrupted refresh is safe to rerun."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from barlake.plans.refresh import RefreshError, refresh
from barlake.sources.table import StagedWrite, Table
from barlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class _FailBeforeCommitTable(Table):
    """A table that injects a failure after the data files are written but before they are committed."""

    def append(self, staged: StagedWrite) -> DataFrame:
        raise InterruptedError("stopped for the recovery drill")


def run_recovery_drill(
    warehouse: Warehouse,
    responses: DataFrame,
    company_updates: DataFrame,
    run_at: datetime,
) -> DataFrame:
    """Interrupt a refresh during the silver write, retry it, and run it once more. Returns the counts per layer."""
    if simulate_silver_failure(warehouse, responses, company_updates, run_at):
        log.info("drill: stopped while writing silver, restarting")
    else:
        log.warning("drill: silver had nothing to load, so there was no write to stop")
    for _ in ("restart", "repeat"):
        refresh(_reopen_warehouse(warehouse), responses, company_updates, run_at)
    return warehouse.summary()


def simulate_silver_failure(
    warehouse: Warehouse,
    responses: DataFrame,
    company_updates: DataFrame,
    run_at: datetime,
) -> bool:
    """Run a refresh that fails between writing and committing silver's files. Returns False if it wrote none."""
    failing_warehouse = _reopen_warehouse(warehouse)
    failing_warehouse.silver = _FailBeforeCommitTable(
        warehouse.spark, warehouse.silver.path, warehouse.silver.schema
    )
    try:
        refresh(failing_warehouse, responses, company_updates, run_at)
    except RefreshError as error:
        if isinstance(error.__cause__, InterruptedError):
            return True
        raise
    return False


def _reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    return Warehouse(
        warehouse.spark, warehouse.root, warehouse.silver.buckets(), warehouse.database
    )

"""The daily refresh: fetch, bronze, silver, dimension and gold, in that order."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from barlake.plans import loads
from barlake.plans.dimension import UpsertResult, load_dimension
from barlake.plans.views import publish_views
from barlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class RefreshError(RuntimeError):
    """The refresh failed at `step`. Earlier steps are committed, and a rerun completes the job."""

    def __init__(self, step: str):
        super().__init__(f"the refresh stopped at the {step} step")
        self.step = step


@dataclass(frozen=True)
class RefreshResult:
    """The result of each step."""

    fetched: loads.FetchResult
    bronze: loads.LoadResult
    silver: loads.ValidationResult
    dimension: UpsertResult
    views: list[str]


def refresh(
    warehouse: Warehouse,
    responses: DataFrame,
    company_updates: DataFrame,
    run_at: datetime,
    full_matrix: bool = False,
) -> RefreshResult:
    """Update every layer and publish the views as of `run_at`. Raises RefreshError if a step fails."""
    start_time = time.monotonic()
    with _step("fetch"):
        fetched = loads.fetch(warehouse, responses, run_at.date())
    with _step("bronze"):
        bronze = loads.load_bronze(warehouse)
    with _step("silver"):
        silver = loads.load_silver(warehouse, run_at)
    with _step("dimension"):
        dimension = load_dimension(warehouse, company_updates)
    with _step("gold"):
        views = publish_views(warehouse, run_at.date(), full_matrix)
    log.info("refresh: finished after %.1f s", time.monotonic() - start_time)
    return RefreshResult(fetched, bronze, silver, dimension, views)


@contextmanager
def _step(name: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        log.error("refresh: the %s step failed, no later step runs: %s", name, error)
        raise RefreshError(name) from error

"""Command-line interface for the daily refresh, its individual steps, ad hoc SQL and the built-in queries."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date, datetime
from inspect import getdoc, signature
from pkgutil import resolve_name

from pyspark.sql import DataFrame

from barlake import schemas
from barlake.audits.reconciliation import reconcile
from barlake.gold.statements import build_view_statements
from barlake.plans import loads, views
from barlake.plans.backfill import backfill
from barlake.plans.compaction import CompactionMismatchError, compact
from barlake.plans.dimension import SEED_TICKERS, load_dimension, build_seed_companies
from barlake.plans.keys import DuplicateKeyError
from barlake.plans.refresh import RefreshError, refresh
from barlake.ready_made import Query, discover_queries
from barlake.session import build_session
from barlake.sources.download import download
from barlake.sources.frames import create_dataframe
from barlake.sources.responses import compute_fetch_range
from barlake.sources.warehouse import TABLE_NAMES, Warehouse
from barlake.sources.wide import read_wide

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if a load failed or was rejected."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barlake").setLevel(logging.INFO)
    try:
        options.run(options)
    except (RefreshError, DuplicateKeyError, CompactionMismatchError):
        log.exception("the command failed")
        return 1
    return 0


def _run_refresh(options: Namespace) -> None:
    """Run fetch, bronze, silver, dimension and gold in order, stopping at the first failure."""
    warehouse = _open_warehouse(options)
    responses_df = _load_responses(warehouse, options)
    updates_df = _load_company_updates(warehouse, options)
    refresh(warehouse, responses_df, updates_df, options.run_at, options.full_matrix)


def _run_fetch(options: Namespace) -> None:
    """Overwrite landing with the bars for completed days that are not yet in bronze."""
    warehouse = _open_warehouse(options)
    loads.fetch(warehouse, _load_responses(warehouse, options), options.run_at.date())


def _run_fetch_wide(options: Namespace) -> None:
    """Run the fetch step from a saved wide-format Parquet or CSV file."""
    warehouse = _open_warehouse(options)
    loads.fetch_wide(
        warehouse,
        read_wide(warehouse.spark, options.file),
        options.tickers,
        options.run_at.date(),
    )


def _run_bronze(options: Namespace) -> None:
    """Append landing rows newer than the bronze high-water mark."""
    loads.load_bronze(_open_warehouse(options))


def _run_silver(options: Namespace) -> None:
    """Validate and append bronze rows newer than the silver high-water mark."""
    loads.load_silver(_open_warehouse(options), options.run_at)


def _run_late_bars(options: Namespace) -> None:
    """Load bars missing from bronze and silver from a Parquet file, regardless of their date."""
    warehouse = _open_warehouse(options)
    loads.load_late_bars(
        warehouse, warehouse.spark.read.parquet(options.file), options.run_at
    )


def _run_backfill(options: Namespace) -> None:
    """Download the missing history of new and lagging tickers into bronze and silver."""
    warehouse = _open_warehouse(options)
    backfill(
        warehouse, _load_tickers(warehouse, options), options.source, options.run_at
    )


def _run_dimension(options: Namespace) -> None:
    """Upsert company rows into the dimension table."""
    warehouse = _open_warehouse(options)
    load_dimension(warehouse, _load_company_updates(warehouse, options))


def _run_gold(options: Namespace) -> None:
    """Publish the layers and the gold views in the catalog, and show the views' row counts."""
    warehouse = _open_warehouse(options)
    _write_or_show(
        views.count_view_rows(
            warehouse,
            views.publish_views(warehouse, options.as_of, options.full_matrix),
        ),
        options,
    )


def _run_sql(options: Namespace) -> None:
    """Run a SQL statement over the gold views and the four layers."""
    warehouse = _open_warehouse(options)
    # Use temporary views in an isolated session so that other readers are unaffected.
    session = warehouse.spark.newSession()
    for layer, table in Warehouse(session, warehouse.root).layers().items():
        table.read().createTempView(TABLE_NAMES[layer])
    for name, statement in build_view_statements(
        TABLE_NAMES["silver"], TABLE_NAMES["dimension"], options.as_of
    ).items():
        session.sql(statement).createTempView(name)
    _write_or_show(session.sql(options.statement), options)


def _run_report(options: Namespace) -> None:
    """Show the invalid rows from all loads, or the tickers skipped during fetches."""
    warehouse = _open_warehouse(options)
    reports = {
        "invalid-rows": warehouse.invalid_rows,
        "skipped-tickers": warehouse.skipped_tickers,
    }
    _write_or_show(reports[options.report].read(), options)


def _run_compact(options: Namespace) -> None:
    """Compact the small files left by silver loads into a few files per month."""
    compact(_open_warehouse(options).silver)


def _run_status(options: Namespace) -> None:
    """Show the row count, ticker count and latest date of each layer."""
    _write_or_show(_open_warehouse(options).summary(), options)


def _run_verify(options: Namespace) -> None:
    """Reconcile silver against bronze and show the dates that do not match."""
    warehouse = _open_warehouse(options)
    reconciliation_df = reconcile(warehouse.bronze.read(), warehouse.silver.read())
    _write_or_show(reconciliation_df.filter("NOT agrees").orderBy("date"), options)


def _run_query(options: Namespace) -> None:
    """Run a built-in query on a directory of input tables."""
    query = discover_queries()[options.name]
    query_kwargs = dict(
        _parse_query_argument(query, setting) for setting in options.set
    )
    _write_or_show(
        query(build_session(options.master), options.tables, **query_kwargs), options
    )


def _run_list(options: Namespace) -> None:
    """List the built-in queries."""
    for name, query in discover_queries().items():
        print(f"{name:42}{getdoc(query).splitlines()[0]}")


def _parse_query_argument(query: Query, setting: str) -> tuple[str, object]:
    """Parse a NAME=VALUE setting, inferring the value's type from the query parameter's default."""
    name, _, raw_value = setting.partition("=")
    defaults = {
        key: param.default
        for key, param in list(signature(query).parameters.items())[2:]
    }
    match defaults.get(name, NotImplemented):
        case date() as default:
            return name, type(default).fromisoformat(raw_value)
        case (str(), *_):
            return name, raw_value.split(",")
        case str() | None:
            return name, raw_value
    raise SystemExit(
        f"{name} cannot be set here; the query's arguments are: {', '.join(defaults) or 'none'}"
    )


def _open_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(
        build_session(options.master),
        options.warehouse,
        options.buckets,
        options.database,
    )


def _load_tickers(warehouse: Warehouse, options: Namespace) -> DataFrame:
    if options.watchlists:
        return warehouse.spark.read.parquet(options.watchlists)
    return create_dataframe(
        warehouse.spark, zip(options.tickers), schemas.struct_of(ticker=schemas.TEXT)
    )


def _load_responses(warehouse: Warehouse, options: Namespace) -> DataFrame:
    if options.responses:
        return warehouse.spark.read.schema(schemas.RESPONSE_SCHEMA).parquet(
            options.responses
        )
    fetch_range = compute_fetch_range(warehouse.bronze.mark(), options.run_at.date())
    return download(
        _load_tickers(warehouse, options), fetch_range, options.source, options.run_at
    )


def _load_company_updates(warehouse: Warehouse, options: Namespace) -> DataFrame:
    if options.companies:
        return warehouse.spark.read.schema(schemas.COMPANY_UPDATE_SCHEMA).parquet(
            options.companies
        )
    return build_seed_companies(warehouse.spark)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.format(options.format).option("header", True).save(options.output)
    else:
        df.show(options.show, truncate=False)


# Argument definitions shared by the subcommands.
_ARGUMENTS = {
    "warehouse": {"help": "root folder of the warehouse"},
    "file": {"help": "file or folder to read"},
    "statement": {"help": "Spark SQL text"},
    "name": {
        "choices": discover_queries(),
        "metavar": "name",
        "help": "see the list command",
    },
    "report": {"choices": ("invalid-rows", "skipped-tickers")},
    "tables": {"help": "folder of input tables"},
    "source": {
        "type": resolve_name,
        "help": "MODULE:FUNCTION that asks the price source",
    },
    "--source": {
        "type": resolve_name,
        "help": "MODULE:FUNCTION that asks the price source",
    },
    "--responses": {"metavar": "PATH", "help": "Parquet table of saved raw responses"},
    "--tickers": {
        "nargs": "+",
        "default": SEED_TICKERS,
        "help": "default: the starter list",
    },
    "--watchlists": {
        "metavar": "PATH",
        "help": "Parquet table whose tickers replace --tickers",
    },
    "--companies": {
        "metavar": "PATH",
        "help": "Parquet table of updates; default: the starter list",
    },
    "--buckets": {"type": int, "help": "bucket a new silver table by ticker"},
    "--database": {
        "metavar": "NAME",
        "help": "catalog database to publish in; the warehouse remembers it",
    },
    "--full-matrix": {
        "action": "store_true",
        "help": "also publish gold_correlation_full",
    },
    "--run-at": {
        "type": datetime.fromisoformat,
        "metavar": "TIME",
        "help": "default: now",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "metavar": "DAY",
        "help": "day that periods end on; default: today",
    },
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "such as as_of=2025-06-30",
    },
    "--output": {
        "metavar": "PATH",
        "help": "write the whole result to this new folder",
    },
    "--format": {
        "default": "parquet",
        "choices": ("parquet", "csv", "json"),
        "help": "format of --output",
    },
    "--show": {
        "type": int,
        "default": 20,
        "metavar": "ROWS",
        "help": "rows to print without --output",
    },
}

_SOURCE_OPTIONS = ("--responses", "--source")
_FETCH_OPTIONS = (*_SOURCE_OPTIONS, "--tickers", "--watchlists", "--run-at")
_PUBLISH_OPTIONS = ("--database", "--full-matrix")
_OUTPUT_OPTIONS = ("--output", "--format", "--show")

_COMMANDS = {
    "refresh": (
        _run_refresh,
        "warehouse",
        *_FETCH_OPTIONS,
        "--companies",
        "--buckets",
        *_PUBLISH_OPTIONS,
    ),
    "fetch": (_run_fetch, "warehouse", *_FETCH_OPTIONS),
    "fetch-wide": (_run_fetch_wide, "warehouse", "file", "--tickers", "--run-at"),
    "bronze": (_run_bronze, "warehouse"),
    "silver": (_run_silver, "warehouse", "--buckets", "--run-at"),
    "dimension": (_run_dimension, "warehouse", "--companies"),
    "gold": (_run_gold, "warehouse", "--as-of", *_PUBLISH_OPTIONS, *_OUTPUT_OPTIONS),
    "late-bars": (_run_late_bars, "warehouse", "file", "--buckets", "--run-at"),
    "backfill": (
        _run_backfill,
        "warehouse",
        "source",
        "--tickers",
        "--watchlists",
        "--run-at",
    ),
    "sql": (_run_sql, "warehouse", "statement", "--as-of", *_OUTPUT_OPTIONS),
    "report": (_run_report, "warehouse", "report", *_OUTPUT_OPTIONS),
    "compact": (_run_compact, "warehouse"),
    "status": (_run_status, "warehouse", *_OUTPUT_OPTIONS),
    "verify": (_run_verify, "warehouse", *_OUTPUT_OPTIONS),
    "query": (_run_query, "name", "tables", "--set", *_OUTPUT_OPTIONS),
    "list": (_run_list,),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="barlake", description="Daily price bars on Spark.")
    parser.add_argument(
        "--master",
        help="Spark master, such as local[*]; default: as spark-submit decides",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, *arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        source_group = (
            subparser.add_mutually_exclusive_group(required=True)
            if _SOURCE_OPTIONS[0] in arguments
            else None
        )
        for argument in arguments:
            (source_group if argument in _SOURCE_OPTIONS else subparser).add_argument(
                argument, **_ARGUMENTS[argument]
            )
        subparser.set_defaults(
            run=handler, run_at=datetime.now(), buckets=None, database=None
        )
    return parser

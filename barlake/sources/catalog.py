"""Register stored tables as external tables in the Spark catalog.

Each data directory maps to one catalog partition. Spark resolves partitions at query planning time, so every
session that shares the catalog sees subsequent loads, both in the table and in views over it.
"""

from hashlib import sha256
from uuid import uuid4

from barlake.sources.table import Table

# Partition column used only for the storage layout.
PARTITION_COLUMN = "part"


def sync_catalog_table(table: Table, name: str, full_refresh: bool) -> None:
    """Sync the catalog table `name` with the current data directories of `table`, creating it if needed.

    Appends are published in one step, as are updates to a `full_refresh` (overwrite-only) table. After a compaction
    the catalog entry is swapped, so readers may briefly find the table missing but never see duplicate or missing rows.
    """
    spark = table.spark
    table.make_flat()
    target_partitions = {
        "all" if full_refresh else sha256(path.encode()).hexdigest()[:16]: path
        for path in table.locations()
    }
    if not spark.catalog.tableExists(name):
        _create_external_table(table, name, target_partitions)
        return
    if spark.catalog.getTable(name).description != _table_comment(table):
        raise ValueError(
            f"the catalog has a table {name} that does not belong to {table.path}"
        )
    existing_partitions = {
        row[0].removeprefix(f"{PARTITION_COLUMN}=")
        for row in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }
    if existing_partitions - set(target_partitions):
        _create_external_table(table, name, target_partitions)
    elif full_refresh and existing_partitions:
        spark.sql(
            f"ALTER TABLE {name} PARTITION ({PARTITION_COLUMN} = 'all') SET LOCATION {quote_sql_string(target_partitions['all'])}"
        )
    else:
        _add_partitions(
            table,
            name,
            {
                key: path
                for key, path in target_partitions.items()
                if key not in existing_partitions
            },
        )


def quote_sql_string(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _create_external_table(table: Table, name: str, partitions: dict[str, str]) -> None:
    """Create the table under a staging name and rename it, so readers never see a partial table.

    Dropping the previous external table does not delete its files.
    """
    spark = table.spark
    staging_name = f"{name}_{uuid4().hex}"
    columns = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in table.schema
    )
    bucket_clause = (
        f"CLUSTERED BY (ticker) INTO {num_buckets} BUCKETS"
        if (num_buckets := table.buckets())
        else ""
    )
    spark.sql(
        f"CREATE TABLE {staging_name} ({columns}, {PARTITION_COLUMN} STRING) USING parquet PARTITIONED BY ({PARTITION_COLUMN}) {bucket_clause} "
        f"LOCATION {quote_sql_string(table.path)} COMMENT {quote_sql_string(_table_comment(table))}"
    )
    _add_partitions(table, staging_name, partitions)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {staging_name} RENAME TO {name}")


def _add_partitions(table: Table, name: str, partitions: dict[str, str]) -> None:
    if partitions:
        partition_specs = " ".join(
            f"PARTITION ({PARTITION_COLUMN} = '{key}') LOCATION {quote_sql_string(path)}"
            for key, path in partitions.items()
        )
        table.spark.sql(f"ALTER TABLE {name} ADD {partition_specs}")


def _table_comment(table: Table) -> str:
    return f"Kept by barlake at {table.path}"

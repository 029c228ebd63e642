"""Reference SQL definitions for validating query results with DuckDB.

Each package stores its definitions in its `sql` directory. They expect the input tables as views and may
use the relations in `sources/sql/shared_relations.sql`. They are not run by any Spark job.
"""

from importlib.resources import files


def load_sql_statement(package: str, name: str) -> str:
    """Load `<package>/sql/<name>.sql` as a complete statement, including the shared relations."""
    return f"{_read_sql_file('sources', 'shared_relations')}SELECT * FROM (\n{_read_sql_file(package, name)})"


def _read_sql_file(package: str, name: str) -> str:
    return (
        files("barlake")
        .joinpath(package, "sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )

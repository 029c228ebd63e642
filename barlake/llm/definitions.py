"""Reference SQL for validating the corpus queries with DuckDB against a `documents` view."""

from importlib.resources import files


def definition(name: str) -> str:
    """Load the SQL statement from `sql/<name>.sql`."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")

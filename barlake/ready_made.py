"""Discover the built-in queries, which are functions that take a SparkSession and an input directory."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("plans", "gold", "dashboard", "audits", "analytics", "streaming", "models")


def discover_queries() -> dict[str, Query]:
    """The public functions of each package's `queries` module, by names such as `gold.drawdown`."""
    modules = {
        package: import_module(f"barlake.{package}.queries") for package in PACKAGES
    }
    return {
        f"{package}.{name}": member
        for package, module in modules.items()
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

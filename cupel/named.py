"""Discovery of named queries: the public functions in each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_PACKAGES = "plans bronze identity desk crm workforce quality ml streaming".split()


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries by name. Each takes a SparkSession and the input data directory."""
    modules = [import_module(f"cupel.{package}.queries") for package in _PACKAGES]
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }

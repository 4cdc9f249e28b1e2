"""Catalog of built-in queries, keyed by name.

Each query takes a SparkSession and a directory of extracts and returns a DataFrame. Any additional
parameters, such as the as-of time, have defaults.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_PACKAGES = (
    "plans.bronze",
    "plans.silver",
    "plans.gold",
    "plans.models",
    "plans.boards",
    "plans.alerts",
    "plans.quality",
    "plans.audit",
    "plans.evolution",
    "plans.investigation",
    "plans.payments",
    "plans.sketches",
    "plans.learning",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    modules = [import_module(f"tallylake.{package}.queries") for package in _PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

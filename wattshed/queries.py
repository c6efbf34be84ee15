"""Query registry for the command line.

A query is a public function in one of the modules below that takes a SparkSession and a ``folder``
(or a ``source``, which may also be a `Feeds`) and returns a DataFrame.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

QUERY_MODULES = {
    "quality": ("links", "master_data", "arrivals", "sessions", "meters"),
    "reports": ("energy", "revenue", "occupancy", "outages", "access", "estimates"),
    "streaming": ("sessions", "authorizations", "meters", "outages", "pages"),
    "models": ("energy", "demand", "segments", "outages", "curves"),
}


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions keyed by name, in `QUERY_MODULES` order."""
    module_paths = [
        f"wattshed.{package}.{name}"
        for package, names in QUERY_MODULES.items()
        for name in names
    ]
    return {
        name: function
        for module in map(import_module, module_paths)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2]
        in (["spark", "folder"], ["spark", "source"])
    }

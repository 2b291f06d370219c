"""Query discovery. A query is a public function that takes (spark, warehouse) in a package's `queries` module."""

import importlib
import inspect
from collections.abc import Callable, Iterable

_PACKAGES = (
    "analytics",
    "functions",
    "jobs",
    "models",
    "operators",
    "plans",
    "quality",
    "sources",
    "streaming",
)


def discover_queries(packages: Iterable[str]) -> dict[str, Callable]:
    """Return the queries defined in the given packages, keyed by name."""
    return {
        name: function
        for module in (
            importlib.import_module(f"{package}.queries") for package in packages
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_warehouse_queries() -> dict[str, Callable]:
    """Return all of the library's queries, keyed by name."""
    return discover_queries(f"spokeline.{package}" for package in _PACKAGES)

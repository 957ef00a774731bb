"""Discover the predefined queries by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from dealsift.queries import (
    archive,
    cleaning,
    dashboard,
    loading,
    market,
    quality,
    scoring,
    scraping,
    search,
    streams,
)

MODULES = (
    scraping,
    cleaning,
    scoring,
    loading,
    archive,
    search,
    dashboard,
    market,
    quality,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

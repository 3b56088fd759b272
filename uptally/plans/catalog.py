"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from uptally.plans import (
    accounts,
    analyses,
    databases,
    forge,
    landing,
    lines,
    reports,
    rest,
    signals,
    streams,
)


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries that read from a directory of raw tables."""
    return public_functions(
        reports, landing, analyses, lines, forge, signals, rest, accounts, streams
    )


def database_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs that take a JDBC URL instead of a data directory."""
    return public_functions(databases)


def public_functions(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }

"""Registry of built-in queries for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reviewlytics.queries import (
    cleaning,
    ingest,
    reports,
    runs,
    sentiment,
    streams,
    terms,
    topics,
    trends,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingest,
    cleaning,
    sentiment,
    terms,
    topics,
    warehouse,
    reports,
    trends,
    runs,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.getmodule(member) is module and not name.startswith("_")
    }

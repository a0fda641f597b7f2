"""Registry of built-in queries, keyed by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trendloom.plans import (
    dashboard,
    hashtags,
    ingest,
    leaderboards,
    models,
    noise,
    reports,
    similarity,
    topic,
    windows,
)

MODULES = (
    ingest,
    topic,
    hashtags,
    leaderboards,
    windows,
    noise,
    similarity,
    models,
    reports,
    dashboard,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

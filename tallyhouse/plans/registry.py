"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import (
    dimensions,
    facts,
    features,
    fraud,
    ingestion,
    measures,
    quality,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    ingestion,
    dimensions,
    facts,
    measures,
    quality,
    features,
    reports,
    fraud,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

"""Named queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries run the library's jobs and analyses on the directory's tables with standard settings. The
data directory is read-only: queries that run jobs write to a new workspace in the shared directory.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from downrange.plans import (
    loading,
    market,
    maturation,
    modelling,
    source,
    streams,
    vehicles,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: query
        for module in (
            source,
            loading,
            vehicles,
            modelling,
            market,
            maturation,
            streams,
        )
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }

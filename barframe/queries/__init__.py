"""Predefined queries over a data directory with default settings, as functions of ``(spark, data_dir)``.

Queries that write tables put them in a new directory under ``spark.checkpoint.dir``. Where a query
can be expressed in plain SQL, the adjacent ``NAME_SQL`` constant holds a DuckDB reference
implementation. That SQL favours clarity over speed, and the tests validate the query against it.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barframe.queries import (
    indicators,
    intraday,
    learning,
    loading,
    market,
    periods,
    profiles,
    rankings,
    reports,
    requests,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    loading,
    reports,
    profiles,
    indicators,
    periods,
    rankings,
    requests,
    intraday,
    market,
    streams,
    learning,
)


def get_all_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)

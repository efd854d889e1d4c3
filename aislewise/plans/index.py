"""Discovery of named queries and their reference SQL."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aislewise.plans import (
    activity,
    categories,
    enrichment,
    funnel,
    ingestion,
    live_tables,
    named_sources,
    properties,
    ratings,
    saved_model,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    funnel,
    activity,
    properties,
    categories,
    enrichment,
    ratings,
    ingestion,
    live_tables,
    named_sources,
    saved_model,
    training,
)


def get_named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB SQL for a query's expected result, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)

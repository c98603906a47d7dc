"""Discovery and lookup of the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridpulse.queries import (
    city,
    deliveries,
    diagnostics,
    exports,
    features,
    forecasts,
    landing,
    overview,
    scoring,
)

QUERY_MODULES = (
    landing,
    deliveries,
    exports,
    overview,
    city,
    diagnostics,
    features,
    forecasts,
    scoring,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_equivalent_sql(query: Callable) -> str | None:
    """Return the query's matching ``*_SQL`` constant, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)

"""Registry for looking up built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from desklens.queries import (
    agents,
    changes,
    customers,
    features,
    marts,
    models,
    quality,
    scores,
    sla,
    staging,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    staging,
    marts,
    quality,
    sla,
    agents,
    customers,
    features,
    scores,
    changes,
    streams,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name and in module order."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }

"""Registry of all built-in queries, keyed by function name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ordermason.queries import (
    churn,
    cycle,
    features,
    feeds,
    live,
    models,
    monitoring,
    quality,
    retention,
    revenue,
)

_MODULES = (
    feeds,
    models,
    cycle,
    quality,
    revenue,
    retention,
    features,
    churn,
    live,
    monitoring,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

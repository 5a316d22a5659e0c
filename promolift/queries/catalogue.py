"""Query discovery by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from promolift.queries import (
    distributions,
    events,
    forecasts,
    imports,
    lift,
    live,
    members,
    offers,
    planning,
    receipts,
    refreshes,
    reports,
    studies,
    targeting,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

_TOPIC_MODULES = (
    imports,
    events,
    lift,
    receipts,
    offers,
    members,
    distributions,
    reports,
    forecasts,
    training,
    targeting,
    planning,
    refreshes,
    live,
    studies,
)


def discover_queries() -> dict[str, Query]:
    """Return every public function defined in the topic modules, keyed by name."""
    return {
        name: function
        for module in _TOPIC_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

"""Registry of the predefined queries from all packages, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from scalehouse.analytics import queries as analytics
from scalehouse.monitoring import queries as monitoring
from scalehouse.plans import queries as plans
from scalehouse.quality import queries as quality
from scalehouse.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the ``queries`` modules by name. Each takes a session and a data directory."""
    return {
        name: function
        for module in (plans, streaming, monitoring, quality, analytics)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

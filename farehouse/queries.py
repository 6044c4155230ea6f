"""Registry of named queries. Each takes a session and snapshot directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farehouse.models import queries as models
from farehouse.plans import queries as plans
from farehouse.quality import queries as quality
from farehouse.reports import queries as reports
from farehouse.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    return {
        name: function
        for module in (plans, quality, reports, models, streaming)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

"""Discover the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from forecourt.queries import (
    customers,
    estimates,
    intake,
    payments,
    reports,
    scoring,
    segments,
    steps,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    reports,
    training,
    scoring,
    segments,
    customers,
    intake,
    payments,
    streams,
    estimates,
)


def discover_queries() -> dict[str, Query]:
    """Return this package's public functions with the signature ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in (*_QUERY_MODULES, steps)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }

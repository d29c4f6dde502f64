"""Discover the named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from pulseloom.plans import (
    energy,
    heart,
    ingestion,
    logs,
    metrics,
    outliers,
    rollups,
    sensors,
    uploads,
)

MODULES = (uploads, ingestion, energy, heart, rollups, outliers, sensors, metrics, logs)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

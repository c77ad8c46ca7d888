"""Predefined queries. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Queries that depend on an `issue_date`, a `cutoff` or a `seed` take it as an additional argument. All other settings
use the library defaults. Queries that write output use a new directory under `spark.checkpoint.dir`; to
choose the directory or the settings, call `tarncast.jobs` or `tarncast.streaming`.
Queries that can be expressed in plain SQL have a reference definition in `sql/<module>/<query>.sql`.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tarncast.plans import forecasts, models, readings, skill, streams, weather


def get_query_catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (readings, weather, models, forecasts, skill, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

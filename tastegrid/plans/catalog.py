"""Registry for looking up analyses by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tastegrid.plans import (
    baseline,
    dataset,
    deployed,
    evaluation,
    experiments,
    learned,
    neighborhoods,
    preparation,
    serving,
    streams,
)

_PLAN_MODULES = (
    dataset,
    preparation,
    baseline,
    neighborhoods,
    learned,
    deployed,
    evaluation,
    experiments,
    serving,
    streams,
)


def analyses() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

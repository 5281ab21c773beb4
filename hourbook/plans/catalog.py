"""Catalog of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "sync",
    "calendar",
    "tracker",
    "reconciliation",
    "schedule",
    "examples",
    "training",
    "scoring",
    "streams",
)


def catalog(
    areas: Sequence[str] = AREAS,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each area's `queries` module, keyed by name."""
    modules = [import_module(f"hourbook.plans.{area}.queries") for area in areas]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

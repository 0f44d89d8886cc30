"""Predefined queries. Each takes a SparkSession and a data folder, uses default settings and returns a flat DataFrame.

Queries that run a job or produce additional reports write to the given ``output`` folder, which defaults to a new
folder under ``spark.checkpoint.dir``. The ``sql/`` directory holds DuckDB SQL reference implementations of most
queries, for independent verification.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from menuledger.queries import (
    advice,
    estate,
    intake,
    live,
    profit,
    quality,
    reports,
    what_if,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined query functions, keyed by name."""
    return {
        name: function
        for module in (reports, intake, profit, what_if, advice, quality, live, estate)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

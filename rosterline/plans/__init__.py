"""Runnable jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Input tables are never modified. Jobs write under their `output` directory, which defaults to a new one in the
shared checkpoint directory. Rerun a job with the same `output` to resume it or to write a new version.

Each module has a companion `_sql` module with equivalent DuckDB queries, used as references in the tests.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

AREAS = (
    "producer",
    "ingest",
    "profiles",
    "dashboards",
    "live",
    "system",
    "quality",
    "upkeep",
    "subjects",
    "protection",
    "consent",
    "identity",
    "estimates",
    "learning",
)


def get_area_jobs(area: str) -> dict[str, Callable[..., DataFrame]]:
    """Return an area's jobs (the public functions defined in its module), keyed by name."""
    module = importlib.import_module(f"{__name__}.{area}")
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by name."""
    return {name: job for area in AREAS for name, job in get_area_jobs(area).items()}

"""Discovery of the jobs and live tables that the CLI can run by name.

A built-in job is any public function in the package that takes `(spark, data_dir)`, and a live
table is any concrete subclass of `LiveTable`. Neither needs explicit registration.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from moodline.streaming.job import LiveTable

Job = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "moodline.plans",
    "moodline.streaming",
    "moodline.reports",
    "moodline.learning",
)


def jobs() -> dict[str, Job]:
    """Return the jobs by name. Each reads its tables from `data_dir` and returns a DataFrame."""
    return {
        name: job
        for name, job in _discover_definitions(inspect.isfunction)
        if _is_job(job)
    }


def live_tables() -> dict[str, type[LiveTable]]:
    """Return the live table classes keyed by snake_case name, e.g. 'trending_hashtags'."""
    return {
        re.sub("(?<=.)(?=[A-Z])", "_", name).lower(): table_cls
        for name, table_cls in _discover_definitions(inspect.isclass)
        if issubclass(table_cls, LiveTable) and not inspect.isabstract(table_cls)
    }


def _discover_definitions(
    predicate: Callable[[object], bool],
) -> Iterator[tuple[str, Callable]]:
    for package in map(importlib.import_module, _PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, member in inspect.getmembers(
                importlib.import_module(module.name), predicate
            ):
                if member.__module__ == module.name and not name.startswith("_"):
                    yield name, member


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]

"""Job discovery. Jobs are public functions that take ``(spark, tables)`` and return a DataFrame."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from skyledger import plans, streaming

Job = Callable[..., DataFrame]


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "tables"] and not function.__name__.startswith("_")


def all_jobs() -> dict[str, Job]:
    """Return all batch and streaming jobs keyed by name, in module order."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                defined_in_module = (
                    inspect.isfunction(member) and member.__module__ == module_info.name
                )
                if defined_in_module and _is_job(member):
                    jobs[name] = member
    return jobs

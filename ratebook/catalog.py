"""Registry of jobs that can be run by name from the command line."""

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "ratebook.report",
    "ratebook.loading",
    "ratebook.plans",
    "ratebook.streaming",
    "ratebook.models",
)

Job = TypeVar("Job", bound=Callable[..., DataFrame])

_jobs: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register a `(spark, source, ...)` function under its name and return it unchanged."""
    _jobs[function.__name__] = function
    return function


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for package in map(importlib.import_module, JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(_jobs)

"""Registry of runnable jobs: the public functions of each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "cleaning",
    "profiling",
    "analytics",
    "warehouse",
    "reporting",
    "models",
    "streaming",
    "plans",
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. Each takes a session and a data directory; the rest is optional."""
    modules = (import_module(f"tillhouse.{package}.queries") for package in PACKAGES)
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }

"""Registry of jobs that can be run by name from the command line."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_jobs: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function taking ``(spark, data_dir)`` as a command-line job and return it unchanged."""
    _jobs[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Discover all batch and streaming jobs and return them keyed by name."""
    for package in map(
        importlib.import_module, ("shoalkit.plans", "shoalkit.streaming")
    ):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))

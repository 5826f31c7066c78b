"""Registry of batch jobs by subject area and name. Each job takes a SparkSession and a directory of raw tables."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from estate_analytics import plans

Job = Callable[..., DataFrame]


def jobs_by_subject() -> dict[str, dict[str, Job]]:
    """Discover the public functions in each subject area's ``jobs`` module."""
    subjects = {}
    for package in pkgutil.iter_modules(plans.__path__):
        if package.ispkg:
            module = importlib.import_module(f"{plans.__name__}.{package.name}.jobs")
            subjects[package.name] = {
                name: job
                for name, job in inspect.getmembers(module, inspect.isfunction)
                if job.__module__ == module.__name__ and not name.startswith("_")
            }
    return subjects


def all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {
        name: job for jobs in jobs_by_subject().values() for name, job in jobs.items()
    }

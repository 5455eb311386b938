"""Built-in jobs. Each takes a session and a directory of Parquet tables, and returns a DataFrame.

Jobs that publish block until delivery completes and read their result from the journal. The
``sql/`` directory defines each job's expected result as a DuckDB query. The tests compare job
output against these queries, which are excluded from the installed package.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]


def job(function: Job) -> Job:
    """Mark a function as a job, making it available from the CLI."""
    function.is_job = True
    return function


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's jobs, keyed by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: function for name, function in functions if hasattr(function, "is_job")
    }


def discover_jobs() -> dict[str, Job]:
    """Import every module in this package and return all jobs, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(__path__, prefix=f"{__name__}."):
        jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs

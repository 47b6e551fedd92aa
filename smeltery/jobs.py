"""Registry of the library's jobs, keyed by name.

A job is a public function that takes ``(spark, folder)`` plus optional parameters and returns a DataFrame.
"""

import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = ("plans", "quality", "incremental", "marts", "streaming", "models")


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:2] == ["spark", "folder"]
        and signature.return_annotation is DataFrame
    )


@cache
def all_jobs() -> dict[str, Job]:
    """Discover the jobs in ``JOB_PACKAGES`` and return them keyed by name."""
    jobs = {}
    for package in (import_module(f"smeltery.{name}") for name in JOB_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                if (
                    function.__module__ == module_info.name
                    and not name.startswith("_")
                    and _is_job(function)
                ):
                    jobs[name] = function
    return jobs

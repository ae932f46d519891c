"""Discovery of the jobs that run on an archive."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from verdictflow import analytics, plans, streaming


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all batch, streaming and analytics jobs, keyed by name."""
    jobs_by_name = {}
    for package in (plans, streaming, analytics):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs_by_name |= discover_jobs(importlib.import_module(module_info.name))
    return jobs_by_name


def discover_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return public functions whose first parameters are ``spark`` and ``data_dir``, by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }

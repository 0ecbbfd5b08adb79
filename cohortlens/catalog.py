"""Discovery of the reports, batch jobs and streaming queries that run on a data directory."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from cohortlens import jobs, plans, streaming


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose only required parameters are ``spark`` and ``data_dir``, keyed by name."""
    queries = {}
    for package in (plans, jobs, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in vars(
                importlib.import_module(module_info.name)
            ).items():
                if (
                    inspect.isfunction(function)
                    and function.__module__ == module_info.name
                    and _is_query(function)
                ):
                    queries[name] = function
    return queries


def _is_query(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")

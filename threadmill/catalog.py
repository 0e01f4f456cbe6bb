"""Query and job discovery, based on the naming convention described in :mod:`threadmill.plans`."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterator
from importlib import import_module
from pkgutil import walk_packages

from pyspark.sql import DataFrame

from threadmill import plans, streaming
from threadmill.runtime.counters import Report


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions whose first parameters are ``(spark, tables)``, keyed by name."""
    return {
        name: func
        for name, func in sorted(_iter_functions())
        if _get_parameter_names(func)[:2] == ["spark", "tables"]
    }


def discover_jobs() -> dict[str, Callable[..., Report]]:
    """Return all public ``<name>_job`` functions, keyed by ``<name>``."""
    return {
        name.removesuffix("_job"): func
        for name, func in sorted(_iter_functions())
        if name.endswith("_job")
    }


def _get_parameter_names(func: Callable) -> list[str]:
    return list(inspect.signature(func).parameters)


def _iter_functions() -> Iterator[tuple[str, Callable]]:
    for package in (plans, streaming):
        for module_info in walk_packages(package.__path__, f"{package.__name__}."):
            for name, func in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                if func.__module__ == module_info.name and not name.startswith("_"):
                    yield name, func

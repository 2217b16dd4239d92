"""Discover jobs whose only required arguments are a Spark session and the raw data directory."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from factmill import jobs


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return job functions keyed by name, in definition order within each module."""
    return {
        name: member
        for module in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}.")
        for name, member in vars(importlib.import_module(module.name)).items()
        if inspect.isfunction(member)
        and member.__module__ == module.name
        and _is_job(member)
    }


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        p.name for p in signature.parameters.values() if p.default is p.empty
    ]
    return (
        required_params == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )

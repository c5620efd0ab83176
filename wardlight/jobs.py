"""Job discovery."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "warehouse",
    "facilities",
    "quality",
    "reports",
    "continuity",
    "streaming",
    "models",
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions in the job packages that take ``(spark, source)``, keyed by name."""
    jobs = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"wardlight.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, func in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                is_public_definition = (
                    func.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public_definition and list(inspect.signature(func).parameters)[
                    :2
                ] == ["spark", "source"]:
                    jobs[name] = func
    return jobs

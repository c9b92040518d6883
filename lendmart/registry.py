"""Job registry, built from the public functions of each package's ``jobs`` module."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

PACKAGES = (
    "plans",
    "ingest",
    "quality",
    "mart",
    "changes",
    "streaming",
    "analytics",
    "models",
)


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in `PACKAGES` order and then definition order."""
    modules = [
        importlib.import_module(f"lendmart.{package}.jobs") for package in PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

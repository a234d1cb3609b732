"""Query registry. Each query is a public function in a package's `queries` module."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

AREAS = (
    "ingest",
    "regions",
    "traffic",
    "dashboard",
    "tracks",
    "networks",
    "plans",
    "streaming",
    "models",
)


def get_queries(*packages: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the query functions of the given packages (all by default), keyed by name."""
    modules = [
        importlib.import_module(f"skytally.{package}.queries")
        for package in packages or AREAS
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

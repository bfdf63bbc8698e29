"""Query discovery, so that the CLI and schedulers can look up queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from functools import cache
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tillhouse import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def _import_submodules(*packages: ModuleType) -> Iterator[ModuleType]:
    for package in packages:
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            yield importlib.import_module(module.name)


@cache
def all_queries() -> dict[str, Query]:
    """Return the functions in `plans` and `streaming` that take only `spark` and the raw tables' `location`, by name."""
    return {
        name: function
        for module in _import_submodules(plans, streaming)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters) == ["spark", "location"]
    }


def get_docstring_summary(function: Callable) -> str:
    """Return the first line of the function's docstring."""
    return inspect.getdoc(function).splitlines()[0]

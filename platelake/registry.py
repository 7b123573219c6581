"""Discovery of the queries that run on a dataset directory."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "sources",
    "operators",
    "plans",
    "quality",
    "serving",
    "analytics",
    "vehicles",
    "models",
    "streaming",
)


def dataset_queries() -> dict[str, Query]:
    """Return public functions in `queries` modules that take `spark` and `data_dir`, by name."""
    modules = [
        importlib.import_module(f"platelake.{package}.queries") for package in PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }

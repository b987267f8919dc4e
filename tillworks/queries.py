"""Discover queries: public functions in the job packages whose parameters are exactly ``(spark, data_dir)``."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "plans",
    "intake",
    "quality",
    "incremental",
    "streaming",
    "analytics",
    "models",
)
# Input readers that match the query signature but are not queries themselves.
_READERS = {"read_sales"}


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    queries = {}
    for package_name in PACKAGES:
        package = import_module(f"{__package__}.{package_name}")
        for module_info in iter_modules(package.__path__, f"{package.__name__}."):
            for function_name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                is_public_definition = (
                    function.__module__ == module_info.name
                    and not function_name.startswith("_")
                )
                has_query_signature = list(inspect.signature(function).parameters) == [
                    "spark",
                    "data_dir",
                ]
                if (
                    is_public_definition
                    and has_query_signature
                    and function_name not in _READERS
                ):
                    queries[function_name] = function
    return queries

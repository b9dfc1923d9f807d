"""Predefined plans that run against a snapshot folder. Each takes ``(spark, folder)`` and returns a DataFrame.

Report plans read the snapshot directly. Job plans execute the job in a fresh workspace under
``spark.checkpoint.dir`` and read back its output. The snapshot itself is never modified.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession


def get_all_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all plan functions, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_duckdb_queries() -> dict[str, str]:
    """Return DuckDB queries over the snapshot tables, keyed by plan name, to cross-check plans expressible in SQL."""
    files = (resources.files(__name__) / "sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text()
        for file in sorted(files, key=str)
    }

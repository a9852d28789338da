"""Predefined queries over a folder of Parquet tables.

Each is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write tables also
take ``out_dir``. It defaults to a new folder under ``spark.checkpoint.dir``, leaving ``data_dir``
unchanged; pass ``data_dir`` itself to make the changes visible to later queries.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, and the tests compare
their results.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

QUERY_MODULES = (
    "intake",
    "documents",
    "scoring",
    "model",
    "backlog",
    "dashboards",
    "portal",
    "samples",
    "decisions",
    "audit",
    "backtests",
    "learning",
    "streams",
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all query modules, keyed by name."""
    modules = (
        import_module(f"{__name__}.{module_name}") for module_name in QUERY_MODULES
    )
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }

"""Every job and report, ready to run on a folder that holds an export of the staffing tables.

Each function takes a session and that folder, which it never changes: jobs write to a working
copy in the shared checkpoint folder. Beside each module, a `_sql` module states the same results
as plain DuckDB SQL, which the tests compare them with.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = [
    "jobs",
    "detection",
    "freshness",
    "changes",
    "health",
    "maintenance",
    "profiling",
    "downstream",
    "streams",
]


def all_queries() -> dict[str, Query]:
    """The queries of all areas, by name."""
    modules = [import_module(f"{__name__}.{area}") for area in AREAS]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }

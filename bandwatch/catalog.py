"""Query discovery and loading of the reference SQL that defines each query's expected result."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from bandwatch import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all batch and streaming functions with the signature ``(spark, data_dir)``, keyed by name."""
    modules = [
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def load_sql(name: str) -> str | None:
    """Return the DuckDB SQL in ``<name>.sql``, or None if the file does not exist.

    Each ``{{other}}`` placeholder is expanded to the contents of ``other.sql`` as a subquery.
    """
    if name not in _find_sql_files():
        return None
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", sql)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {file.stem: file for file in Path(__file__).parent.rglob("*.sql")}

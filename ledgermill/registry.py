"""Discover the built-in queries and the DuckDB reference SQL used to verify them.

Each package defines its queries in `queries.py`, with one file per result in `sql`. The SQL reads
input tables by name, and a first line of `-- uses: a, b` includes other SQL files as CTEs.
"""

from __future__ import annotations

import importlib
import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "operators.mart",
    "operators.quality",
    "operators.measures",
    "operators.reports",
    "operators.planning",
    "operators.estimation",
    "plans",
    "streaming",
)

USES_PATTERN = re.compile(r"\A-- uses: (.+)\n")


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions by name. Each takes a session and an input directory."""
    modules = (
        importlib.import_module(f"ledgermill.{package}.queries") for package in PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_sql_statements(*extra_dirs: Path) -> dict[str, str]:
    """Return a self-contained statement for each SQL file in this library and in `extra_dirs`."""
    directories = (Path(__file__).parent, *extra_dirs)
    files = (
        file for directory in directories for file in sorted(directory.rglob("*.sql"))
    )
    sql_by_name = {file.stem: file.read_text(encoding="utf-8") for file in files}
    return {name: _inline_dependencies(name, sql_by_name) for name in sql_by_name}


def _inline_dependencies(name: str, sql_by_name: dict[str, str]) -> str:
    ctes = (
        f"{cte_name} AS (\n{USES_PATTERN.sub('', sql_by_name[cte_name])})"
        for cte_name in _resolve_dependencies(name, sql_by_name)
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(name: str, sql_by_name: dict[str, str]) -> list[str]:
    """Return `name` and its transitive dependencies in topological order, dependencies first."""
    header = USES_PATTERN.match(sql_by_name[name])
    direct_deps = header[1].split(", ") if header else []
    return list(
        dict.fromkeys(
            [
                *(
                    resolved
                    for dep in direct_deps
                    for resolved in _resolve_dependencies(dep, sql_by_name)
                ),
                name,
            ]
        )
    )

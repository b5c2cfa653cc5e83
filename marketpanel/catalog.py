"""Registry of built-in queries and the reference SQL that defines their expected results."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = ("plans", "operators", "quality", "research", "models", "streaming")
_USES_LINE_PATTERN = re.compile(r"^-- uses:(.*)", re.MULTILINE)
_DEPENDENCY_PATTERN = re.compile(r"(\w+)(?:\((.*?)\) AS (\w+))?")
_REPLACEMENT_PATTERN = re.compile(r"(\w+) = (\w+)")


def queries() -> dict[str, Query]:
    """Return the public functions of all `queries` modules, keyed by name.

    Each takes a session and the input directory.
    """
    modules = [
        import_module(f"marketpanel.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


@cache
def sql_files() -> dict[str, str]:
    """Return the contents of every `<package>/sql/<name>.sql` file, keyed by name."""
    root = resources.files("marketpanel")
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in ("sources", *_QUERY_PACKAGES)
        for file in (root / package / "sql").iterdir()
    }


def build_reference_sql(name: str, **overrides: str) -> str:
    """Build a single DuckDB statement over the input tables from the SQL file `name`.

    A file declares its dependencies in `-- uses: a, b` lines, and each becomes a CTE. The form
    `a(b = c) AS d` defines `d` as `a` with the table or file `b` replaced by the file `c`.
    `overrides` applies the same substitution to this statement.
    """
    ctes = {
        table: build_reference_sql(sql_name) for table, sql_name in overrides.items()
    }

    def add_cte(sql_name: str) -> None:
        if sql_name in ctes:
            return
        sql = sql_files()[sql_name]
        for dependency, replacements, alias in _DEPENDENCY_PATTERN.findall(
            " ".join(_USES_LINE_PATTERN.findall(sql))
        ):
            if alias:
                ctes[alias] = build_reference_sql(
                    dependency, **dict(_REPLACEMENT_PATTERN.findall(replacements))
                )
            else:
                add_cte(dependency)
        ctes[sql_name] = sql

    add_cte(name)
    definitions = ",\n".join(f"{table} AS (\n{sql}\n)" for table, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM {name}"

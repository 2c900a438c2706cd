"""DuckDB SQL reference implementations used to test the queries.

Each ``<name>.sql`` file is stored next to the query's code and contains one SELECT over the landing
tables. Dependencies listed on its ``-- uses:`` line are prepended as common table expressions.
The SQL adds 1e-9 before rounding so halfway values round up despite floating-point summation error.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


def names() -> list[str]:
    """Return the sorted names of all queries and helper CTEs that have a SQL file."""
    return sorted(_find_sql_files())


def statement(name: str) -> str:
    """Build a self-contained SQL statement for a query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_sql_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def _load_sql_with_dependencies(name: str) -> dict[str, str]:
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    for dependency in " ".join(
        re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE)
    ).split():
        ctes |= _load_sql_with_dependencies(dependency)
    return ctes | {name: sql}

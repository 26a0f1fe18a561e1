"""Reference implementations of the queries in DuckDB SQL.

Each ``sql/<query>.sql`` is stored next to the code it specifies and favours clarity over scalability:
it computes the pairs and combinations that the Spark plans avoid. The tests compare both results. A file
can reference another file, or a shared definition in ``plans/sql/terms``, as a table.
A reference in braces is inlined as a subquery, so it sees any tables that the referencing file redefines.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")
_INLINE_SUBQUERY_PATTERN = re.compile(r"(?<=FROM )\{(\w+)\}")


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL specification."""
    return sorted(path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql"))


def build_sql_statement(name: str) -> str:
    """Build one SQL statement with the query's dependencies as CTEs, over views named after the source tables."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for path in _PACKAGE_DIR.glob("*/sql/**/*.sql")
    }
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            sql_by_name.keys()
            & set(_TABLE_REFERENCE_PATTERN.findall(sql_by_name[current]))
        )
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        ]
    ctes = ",\n".join(
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    ctes = _INLINE_SUBQUERY_PATTERN.sub(
        lambda match: f"({build_sql_statement(match[1])})", ctes
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"

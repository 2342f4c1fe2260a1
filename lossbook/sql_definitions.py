"""Reference implementations of the queries, in DuckDB SQL over the input tables.

Each definition is a ``sql/<name>.sql`` file next to the code it validates, written for clarity
rather than scale. A definition may reference another definition as a table.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


def has(name: str) -> bool:
    """Return whether a SQL definition named ``name`` exists."""
    return name in _load_definitions()


def sql_for(name: str) -> str:
    """Build a single SQL statement for ``name``, including all its dependencies as CTEs."""
    dependencies: dict[str, list[str]] = {}
    unvisited = [name]
    while unvisited:
        current = unvisited.pop()
        tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_definitions()[current])
        dependencies[current] = [table for table in tables if has(table)]
        unvisited.extend(
            table for table in dependencies[current] if table not in dependencies
        )
    ctes = [
        f"{cte} AS (\n{_load_definitions()[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


@cache
def _load_definitions() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}

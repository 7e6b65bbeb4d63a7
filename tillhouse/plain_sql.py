"""DuckDB reference queries for validating job output.

The statements are in the ``sql`` folder beside each job. They favour clarity over scalability and
share no code with the Spark implementation. A ``-- uses:`` line lists a statement's dependencies.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in files}


def _get_dependencies(name: str) -> list[str]:
    return [
        dep
        for line in _USES_PATTERN.findall(_load_statements()[name])
        for dep in line.split(", ")
    ]


def list_statement_names() -> list[str]:
    """Return the names of all statements, including those used only as dependencies."""
    return sorted(_load_statements())


def build_statement(name: str) -> str:
    """Build a query with its dependencies as CTEs, over views named after the input tables."""
    dependencies, unvisited = {}, [name]
    while unvisited:
        current = unvisited.pop()
        dependencies[current] = _get_dependencies(current)
        unvisited += dependencies[current]
    cte_names = TopologicalSorter(dependencies).static_order()
    ctes = (
        f"{cte_name} AS (\n{_load_statements()[cte_name]})" for cte_name in cte_names
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

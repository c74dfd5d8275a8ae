"""Reference implementations of the queries in plain SQL for DuckDB.

The statements are stored in each package's ``sql`` directory. They are written for clarity, not
for scale, and the tests compare the Spark jobs against them. A first line of ``-- uses: a, b``
declares dependencies on other statements, which can then be read as tables.
"""

from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PREFIX = "-- uses:"


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _get_dependencies(name: str) -> dict[str, list[str]]:
    first_line = _load_statements()[name].partition("\n")[0]
    declared = (
        first_line.removeprefix(_USES_PREFIX)
        if first_line.startswith(_USES_PREFIX)
        else ""
    )
    graph = {name: declared.replace(",", " ").split()}
    for dependency in graph[name]:
        graph |= _get_dependencies(dependency)
    return graph


def sql_names() -> set[str]:
    """Return the names of all statements."""
    return set(_load_statements())


def equivalent_sql(name: str) -> str:
    """Build a statement with its dependencies as CTEs, to run against views of the input tables."""
    cte_names = TopologicalSorter(_get_dependencies(name)).static_order()
    ctes = (f"{cte} AS MATERIALIZED (\n{_load_statements()[cte]})" for cte in cte_names)
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

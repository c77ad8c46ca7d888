"""Reference SQL definitions of the queries, in DuckDB's dialect, used to validate the Spark plans.

`sql/<module>/<query>.sql` contains one SELECT over the input tables, written for clarity rather than
scalability. Its first line may list other SQL files to include as CTEs, each with an optional table binding:

    -- uses: target_sites, logistic_fits(cases = daily_cases)
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in Path(__file__).with_name("sql").glob("*/*.sql")
}
_DEPENDENCY_PREFIX = "-- uses: "
_QUERY_REFERENCE_PATTERN = re.compile(r"(\w+)(?:\((\w+) = (\w+)\))?")


def list_defined_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL definition."""
    return sorted(
        name for name, path in _SQL_FILES.items() if path.parent.name != "shared"
    )


def build_query_sql(name: str) -> str:
    """Build a self-contained SQL statement for a query, inlining its dependencies as CTEs."""
    return _expand_definition(name, {})


def _expand_definition(name: str, bindings: Mapping[str, str]) -> str:
    if name in bindings:
        return bindings[name]
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    if not sql.startswith(_DEPENDENCY_PREFIX):
        return sql
    header, _, select_sql = sql.removeprefix(_DEPENDENCY_PREFIX).partition("\n")
    ctes: dict[str, str] = {}
    for dependency, table, source in _QUERY_REFERENCE_PATTERN.findall(header):
        new_bindings = {table: _expand_definition(source, bindings)} if table else {}
        ctes |= new_bindings | {
            dependency: _expand_definition(dependency, {**bindings, **new_bindings})
        }
    cte_sql = ",\n".join(f"{table} AS (\n{query})" for table, query in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{select_sql})\n"

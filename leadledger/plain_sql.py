"""Reference implementations of each query in plain DuckDB SQL, not optimized for scale.

The statements live in the `sql` directory of the query's package, and the tests compare Spark's results against them.
A statement declares its dependencies in a comment such as `-- uses: valid_sales, customer_owners`. An entry like
`distinct_touches as touches` substitutes a statement for the named table or statement in all subsequent entries.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_plain_sql(name: str) -> bool:
    return name in _find_sql_files()


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    directives = (
        line.removeprefix(_USES_DIRECTIVE)
        for line in sql.splitlines()
        if line.startswith(_USES_DIRECTIVE)
    )
    for entry in (
        entry.strip() for directive in directives for entry in directive.split(",")
    ):
        dependency, _, alias = entry.partition(" as ")
        if alias:
            ctes[alias] = load_plain_sql(dependency)
        elif dependency not in ctes:
            _collect_dependencies(dependency, ctes)
    ctes[name] = sql


def load_plain_sql(name: str) -> str:
    """Return the SQL for `name` with its dependencies as CTEs. It expects views named after the input tables."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"

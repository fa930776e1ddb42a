"""Reference queries in deliberately simple DuckDB SQL, used to test the results of the Spark jobs.

Each statement reads the input tables as views. A ``-- uses: a, b`` directive includes ``parts/a.sql``
and ``parts/b.sql`` as CTEs. If two parts share a file name, the first one referenced takes precedence,
which lets a statement override a CTE and run the standard steps on different input.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.*)\n", re.MULTILINE)


def names() -> set[str]:
    """Return the names of the queries that have a reference SQL statement."""
    return {path.stem for path in _SQL_DIR.glob("*.sql")}


def statement(name: str) -> str:
    """Build a query's self-contained SQL statement, with its dependencies as CTEs."""
    dependencies, sql = _parse_sql_file(_SQL_DIR / f"{name}.sql")
    ctes = _resolve_dependencies({}, dependencies)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{sql})" if ctes else sql


def _parse_sql_file(path: Path) -> tuple[list[str], str]:
    sql = path.read_text(encoding="utf-8")
    return [
        dependency
        for line in _USES_PATTERN.findall(sql)
        for dependency in line.split(", ")
    ], _USES_PATTERN.sub("", sql)


def _resolve_dependencies(
    ctes: dict[str, str], dependencies: list[str]
) -> dict[str, str]:
    for dependency in dependencies:
        nested_dependencies, body = _parse_sql_file(
            _SQL_DIR / "parts" / f"{dependency}.sql"
        )
        _resolve_dependencies(ctes, nested_dependencies).setdefault(
            Path(dependency).name, body
        )
    return ctes

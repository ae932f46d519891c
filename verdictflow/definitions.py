"""Reference SQL definitions of the jobs, used as documentation and as test oracles.

Each ``sql`` directory holds one DuckDB query per file, over views named after the archive's tables.
The queries are written for clarity and would not scale. A ``-- uses: a, b`` line declares the
files whose results a query depends on.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> list[str]:
    """Return the sorted names of all jobs and shared steps that have a SQL definition."""
    return sorted(_find_sql_files())


def load(name: str) -> str:
    """Load a definition as a self-contained query, with its dependencies inlined as CTEs."""
    sql_by_name: dict[str, str] = {}

    def load_with_dependencies(query_name: str) -> None:
        sql = _find_sql_files()[query_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                load_with_dependencies(dependency)
        sql_by_name.setdefault(query_name, sql)

    load_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"

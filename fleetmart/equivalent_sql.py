"""Reference SQL for cross-checking query results on a second engine.

Each `sql/<query>.sql` is stored next to the query's code and written for DuckDB over views named after the input
tables. A statement can reference business terms in `sql/terms/<term>.sql`, and other statements, as tables.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_STATEMENTS = "*/sql/*.sql"
_STATEMENTS_AND_TERMS = "*/sql/**/*.sql"


def _read(folder: Path, pattern: str) -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8").strip()
        for path in sorted(folder.glob(pattern))
    }


def _build_standalone_query(name: str, sql_by_name: dict[str, str]) -> str:
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            sql_by_name.keys()
            & re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql_by_name[current])
        )
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        ]
    ctes = ",\n".join(
        f"{cte} AS (\n{sql_by_name[cte]}\n)"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def load_statements(folder: Path = _SQL_DIR) -> dict[str, str]:
    """Return the statements under `folder`, keyed by query name, with their dependencies inlined as CTEs."""
    sql_by_name = _read(_SQL_DIR, _STATEMENTS_AND_TERMS) | _read(
        folder, _STATEMENTS_AND_TERMS
    )
    return {
        name: _build_standalone_query(name, sql_by_name)
        for name in _read(folder, _STATEMENTS)
    }


def get_term_sql(name: str) -> str:
    """Return the standalone SQL query for a business term, such as `trips`."""
    return _build_standalone_query(name, _read(_SQL_DIR, _STATEMENTS_AND_TERMS))

"""Reference SQL that defines the expected query results independently of Spark.

The SQL targets DuckDB, favours clarity over speed, and reads views named after the input tables. A
statement may also reference any view defined in the ``views`` directory.
"""

import re
from pathlib import Path

_QUERIES_DIR = Path(__file__).parent
_VIEWS_DIR = _QUERIES_DIR / "views"


def load_expected_sql() -> dict[str, str]:
    """Load a self-contained SQL statement for each query that has one, keyed by query name."""
    sql_files = (
        file
        for file in sorted(_QUERIES_DIR.glob("*/*.sql"))
        if file.parent != _VIEWS_DIR
    )
    return {
        file.stem: with_views(file.read_text(encoding="utf-8")) for file in sql_files
    }


def with_views(statement: str) -> str:
    """Return the statement with its view dependencies inlined as CTEs."""
    ctes = [
        f"{name} AS (\n{view_sql})"
        for name, view_sql in _resolve_view_dependencies(statement).items()
    ]
    if not ctes:
        return statement
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})"


def _resolve_view_dependencies(statement: str) -> dict[str, str]:
    """Recursively load the SQL of the views a statement references, in dependency order."""
    dependencies = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", statement):
        if (file := _VIEWS_DIR / f"{name}.sql").exists():
            view_sql = file.read_text(encoding="utf-8")
            dependencies.update(
                {**_resolve_view_dependencies(view_sql), name: view_sql}
            )
    return dependencies

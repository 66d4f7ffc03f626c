"""Reference implementations of the queries in DuckDB SQL, used to verify the Spark results.

``sql/<query>.sql`` references the input tables by name. It may also reference the views in
``sql/shared``, which are prepended as common table expressions (CTEs).
"""

import re
from importlib import resources
from importlib.resources.abc import Traversable

_SQL_DIR = resources.files(__package__) / "sql"


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(_load_sql_files(_SQL_DIR))


def get_query_sql(name: str) -> str:
    """Return a query's SQL, with the shared views it depends on prepended as CTEs."""
    body = _load_sql_files(_SQL_DIR)[name]
    views = _resolve_view_dependencies(body, _load_sql_files(_SQL_DIR / "shared"))
    if not views:
        return body
    ctes = ",\n".join(f"{view} AS (\n{sql})" for view, sql in views.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{body})"


def _load_sql_files(folder: Traversable) -> dict[str, str]:
    files = (file for file in folder.iterdir() if file.name.endswith(".sql"))
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def _resolve_view_dependencies(
    sql: str, shared_views: dict[str, str]
) -> dict[str, str]:
    """Return the shared views that ``sql`` transitively depends on, in topological order."""
    resolved: dict[str, str] = {}
    for view in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
        if view in shared_views:
            resolved |= _resolve_view_dependencies(shared_views[view], shared_views) | {
                view: shared_views[view]
            }
    return resolved

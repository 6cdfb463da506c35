"""DataFrame -> DataFrame operators, grouped by layer.

``sql/`` holds independent reference SQL (DuckDB dialect) for the operators
whose result a single statement can state; the tests compare each job with
its statement over the same tables.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The reference SQL statement for job ``name``, or None if it has none."""
    path = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return path.read_text(encoding="utf-8") if path.is_file() else None


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))

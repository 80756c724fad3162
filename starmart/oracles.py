"""Reference SQL (DuckDB) for the queries whose result SQL can state.

``plans/sql/cleaned_facts.sql`` restates the cleaning pipeline as named
steps; each other file there is one query's result over those steps. The
SQL reads the input tables as views named after them.
"""

from __future__ import annotations

from importlib import resources

BASE = "cleaned_facts.sql"


def _sql_files() -> dict[str, str]:
    folder = resources.files("starmart.plans").joinpath("sql")
    return {p.name: p.read_text(encoding="utf-8") for p in folder.iterdir() if p.name.endswith(".sql")}


def reference_sql() -> dict[str, str]:
    """Query name -> a complete DuckDB statement."""
    files = _sql_files()
    base = files.pop(BASE)
    return {name[: -len(".sql")]: f"WITH\n{base}\n{body}" for name, body in sorted(files.items())}

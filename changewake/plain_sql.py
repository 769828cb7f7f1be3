"""Reference implementations of the predefined queries in plain SQL for DuckDB.

Each statement is stored in the ``sql`` folder of its query's package and reads the landing folder's
inputs as views of the same name. The statements share no code with the Spark jobs, so the tests use
them as an independent check.
"""

from __future__ import annotations

from importlib.resources import files


def load_statement(package: str, name: str) -> str:
    """Load ``<package>/sql/<name>.sql`` and prepend the shared SQL definitions."""
    root = files("changewake")
    shared_definitions = (root / "shared_definitions.sql").read_text(encoding="utf-8")
    query = (root / package / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    return f"{shared_definitions}\nSELECT * FROM (\n{query})"

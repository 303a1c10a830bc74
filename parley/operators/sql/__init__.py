"""Reference SQL (DuckDB dialect) stating what some queries return, for tests.

Each file is named after the query it states and reads the tables as
views under their own names.  Timestamps are compared in UTC.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()

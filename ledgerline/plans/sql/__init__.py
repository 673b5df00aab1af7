"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``<query>.sql`` file computes the same rows as the query of that name,
over views named after the stored tables. The test suite runs both and
compares them; the SQL is a specification, not an execution path.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))

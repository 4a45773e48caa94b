"""Reference SQL for queries whose result plain SQL can state.

Each file computes, in DuckDB's dialect over views named after the tables, what
the Spark job of the same name returns; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))

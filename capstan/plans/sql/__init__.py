"""DuckDB SQL stating what each job returns for the default run day.

Each ``<job>.sql`` reads the operational tables as views named after them.
The tests compare every job with its statement.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    """Jobs that have a SQL statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    """The SQL statement of job ``name``."""
    return (_HERE / f"{name}.sql").read_text()

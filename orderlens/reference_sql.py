"""Reference SQL that states what a query returns, for checking the Spark jobs.

Each ``<query>.sql`` file lies beside the module that implements the query.
It is written for DuckDB over the tables registered as views under their own
names, with the jobs' defaults: the latest order year, revenue, states.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent
_FOLDERS = ("operators", "plans", "sources", "streaming")


def reference_sql_files() -> dict[str, Path]:
    """Query name to its SQL file."""
    out: dict[str, Path] = {}
    for folder in _FOLDERS:
        for path in sorted((_ROOT / folder).glob("*.sql")):
            out[path.stem] = path
    return out


def reference_sql(name: str) -> str:
    """The SQL text for query ``name``; KeyError when it has none."""
    return reference_sql_files()[name].read_text()

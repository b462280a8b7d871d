"""Reference SQL (DuckDB dialect) stating the results of the SQL-expressible jobs.

Each ``<name>.sql`` file beside the job modules reads the input tables as
views named after them and returns the same rows as the job of that name
with default parameters.  Tests compare the Spark jobs with these.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))

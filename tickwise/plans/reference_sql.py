"""SQL statements of what some jobs compute, kept beside the jobs as ``<job>.sql``.

Each statement reads the tables as views named after them and returns the
job's columns; the tests run it on DuckDB and compare it with the job.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))

"""SQL statements of the jobs whose result SQL can state exactly.

Each ``<job>.sql`` beside the operators computes the job's rows over the raw
extract tables (registered as views under their table names), written for
DuckDB. They serve as an independent statement of each job's result.
"""

from __future__ import annotations

from importlib import resources
from typing import Optional


def result_sql(job: str) -> Optional[str]:
    """The SQL of ``job``, or None when its result is not fixed enough for SQL."""
    path = resources.files("firmlake.operators").joinpath(f"{job}.sql")
    if not path.is_file():
        return None
    return path.read_text(encoding="utf-8")


def jobs_with_sql() -> list:
    root = resources.files("firmlake.operators")
    return sorted(p.name[: -len(".sql")] for p in root.iterdir() if p.name.endswith(".sql"))

"""Reference SQL that states a job's result independently of its Spark plan.

Each ``sql/<job>.sql`` file is plain SQL over the job's tables, registered as
views under their own names, written for an embedded SQL engine (DuckDB
dialect). The test suite runs both and compares them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(job: str) -> str:
    """The reference SQL of ``job``."""
    return (SQL_DIR / f"{job}.sql").read_text()


def jobs_with_reference_sql() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))

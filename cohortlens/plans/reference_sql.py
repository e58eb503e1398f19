"""Reference SQL for the jobs, one `.sql` file per job in `plans/sql/`.

Each file states in plain SQL (DuckDB dialect, tables as views under their own names) what the
job of the same name returns. The test suite runs both and compares the results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict:
    """{job name: SQL text} for every job with a reference statement."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

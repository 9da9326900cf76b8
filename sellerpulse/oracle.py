"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each statement reads the raw tables as views named after them. The SQL lives
in ``sql/`` beside this module, one file per job, named for the job; tests
compare each job with its statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL, for every ``sql/<job>.sql`` file."""
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

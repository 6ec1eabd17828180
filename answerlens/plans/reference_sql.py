"""Reference SQL statements that state what some reports return.

Each ``sql/<name>.sql`` file is written for DuckDB over the input tables
registered as views under their own names, and states the expected rows of
the report of the same name.  The test suite compares the two.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def statements() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

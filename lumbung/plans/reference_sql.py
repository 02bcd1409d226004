"""Reference SQL (DuckDB dialect) stating what some jobs return, over the source tables registered
as views under their own names. Tests compare the Spark jobs with these statements."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_statements() -> dict[str, str]:
    """Job name -> SQL text, for every ``<job>.sql`` file beside this module."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

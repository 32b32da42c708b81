"""Reference SQL for checking queries: one DuckDB query per file in ``sql/``.

Each file states a query's result over the line tables, registered as views
under their table names. The tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_sql(name: str) -> str:
    """Text of ``sql/<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")

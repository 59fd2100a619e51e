"""Reference SQL for queries whose result is fully determined.

Each ``sql/<query>.sql`` states, in plain SQL over views named like the input
tables, what the query of the same name returns.  The tests run both and
compare the rows; the SQL is a specification, not an execution path.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """The reference SQL text of one query."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_names() -> list[str]:
    """Names of all queries with reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))

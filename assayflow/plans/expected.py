"""Expected results written as DuckDB SQL, one ``sql/<job>.sql`` file per job.

Each file states what its job returns over the lab tables registered as views under
their own names; the test suite runs both and compares the rows as multisets.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def expected_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def expected_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))

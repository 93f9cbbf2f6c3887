"""SQL statements that state, for DuckDB, what some jobs return.

Each ``sql/<job>.sql`` file reads the catalogue tables as views named after
the tables and returns the same columns as the Spark job of that name. They
serve as independent checks of the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()

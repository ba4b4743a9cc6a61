"""DuckDB SQL stating what some queries return, read from the ``.sql`` files
beside this module (one per query, named after it).  Tests compare the Spark
queries with these over the same tables."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

"""DuckDB SQL stating what some jobs return, kept beside the jobs as their tests.

Each ``<job>.sql`` file in this folder is a query over views named like the
tables; the tests run it in DuckDB over the same parquet files and compare
the rows with the Spark job's result.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name to its SQL statement, for every job that has one."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}

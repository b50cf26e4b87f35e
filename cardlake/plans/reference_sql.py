"""DuckDB SQL stating what the simpler reports return, used to test them.

Each ``sql/<report>.sql`` file reads the tables as views named after them
(``stored_transactions``, ``feature_snapshots``, ...). Ratios are rounded half
away from zero with integer arithmetic, independently of Spark's decimals.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_queries() -> dict[str, str]:
    """Report name to DuckDB SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

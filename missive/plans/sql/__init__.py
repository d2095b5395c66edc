"""DuckDB statements of what some jobs return, used to test the Spark jobs.

Each ``<job>.sql`` reads the input tables as views named after the tables.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def statements() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}

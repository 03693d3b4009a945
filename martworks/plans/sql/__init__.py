"""Reference SQL (DuckDB dialect) that states what some queries return.

Each ``<query>.sql`` file reads the raw tables as views under their own names.
Tests run them in DuckDB and compare the result with the Spark query.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file beside this module."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
